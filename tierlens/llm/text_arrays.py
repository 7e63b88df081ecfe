"""Vectorized views of Arrow text columns: bytes, words and 64-bit word fingerprints.

Words are runs of bytes other than the six ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return).  Texts are worked through in
spans of about a megabyte, so memory does not follow the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPAN_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1

IS_BLANK = np.zeros(256, dtype=bool)
IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: One random 64-bit value for each byte value, from a fixed seed.
_BYTE_VALUES = np.random.default_rng(20_240_229).integers(0, 1 << 64, 256, dtype=np.uint64)


def _powers(factor: int, count: int) -> np.ndarray:
    out = np.full(count, factor, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_FACTOR, SPAN_BYTES + 1)
_DOWN = _powers(pow(_FACTOR, -1, 1 << 64), SPAN_BYTES + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of an Arrow column, and each text's first position (and the end)."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def text_groups(offsets: np.ndarray, most: int = SPAN_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that hold `most` bytes together, or one longer text."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, min(last, count)
        first = min(last, count)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in `data`, and for each text the number of its first word (and the end)."""
    inner = np.empty(len(data) + 2, dtype=np.int8)
    inner[0] = inner[-1] = 0
    inner[1:-1] = ~IS_BLANK[data]
    edge = inner[1:] - inner[:-1]
    starts, ends = edge[:-1] == 1, edge[1:] == -1
    border = offsets[1:-1]
    border = border[(border > 0) & (border < len(data))]
    both = border[(inner[border] == 1) & (inner[border + 1] == 1)]
    starts[both] = True
    ends[both - 1] = True
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each span; equal bytes give equal values, wherever they stand.

    Spans are in order and don't overlap.  One of more than SPAN_BYTES is
    folded together from its parts.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        base = int(starts[done])
        if ends[done] - base > SPAN_BYTES:
            cuts = np.arange(base, int(ends[done]), SPAN_BYTES)
            parts = fingerprints(data, cuts, np.append(cuts[1:], ends[done]))
            value = 0
            for part in parts.tolist():
                value = (value * _FACTOR + part) & _MASK
            out[done] = value
            done += 1
            continue
        last = int(np.searchsorted(ends, base + SPAN_BYTES, side="right"))
        length = int(ends[last - 1]) - base
        total = np.empty(length + 1, dtype=np.uint64)
        total[0] = 0
        np.cumsum(_BYTE_VALUES[data[base : base + length]] * _UP[:length], out=total[1:])
        low, high = starts[done:last] - base, ends[done:last] - base
        out[done:last] = mix((total[high] - total[low]) * _DOWN[low] + (high - low).astype(np.uint64))
        done = last
    return out
