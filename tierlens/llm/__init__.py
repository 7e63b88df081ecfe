"""Training-corpus operators: filtering, near-duplicates, personal data, mixing, packing and token files."""
