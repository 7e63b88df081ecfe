"""Token alignment against a plain version; all texts are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tierlens.llm.token_alignment import align_documents, link_counts, link_support
from tierlens.llm.tokens import tokenizer_file

PATHS = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _token_ends(tokens):
    out, end = [], 0
    for token in tokens:
        end += len(token)
        out.append(end)
    return out


def _plain(texts):
    """Per text: n_a, n_b, groups, links, n_best and count_sum, by loops over single tokens."""
    a_tokenizer = Tokenizer.from_file(tokenizer_file(PATHS[0]))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(model_file=tokenizer_file(PATHS[1]))
    found = []
    for text in texts:
        groups = []
        if text:
            a = a_tokenizer.encode(" " + text, add_special_tokens=False)
            b = b_tokenizer.encode(text)
            b_bytes = [bytes([int(p[3:5], 16)]) if b_tokenizer.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b_tokenizer.id_to_piece(i)) for i in b)]
            # A byte-level token has one character for each of its bytes.
            a_ends, b_ends = _token_ends(a.tokens), _token_ends(b_bytes)
            if b"".join(b_bytes) == (" " + text).encode():
                i = j = 0
                for end in sorted(set(a_ends) & set(b_ends)):
                    to_a, to_b = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
                    groups.append((a.ids[i:to_a], b[j:to_b]))
                    i, j = to_a, to_b
        found.append(groups)
    counts = Counter((a[-1], b[-1]) for groups in found for a, b in groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    out = []
    for groups in found:
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), text, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)))
    return out


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    words = "river Stone light's garden, été 12 345 naïve paper don't window_pane \n\n \t  日本 🙂 ▁ x=1; İ ﬁ ½".split(" ")
    out = [" ".join(r.choice(words) for _ in range(r.randrange(1, 60))) for _ in range(60)]
    return out + [None, "", " ", "  a  b   c\n", "<|endoftext|> <s> </s> <unk> <0x41>", out[0], "▁", "\x00\x01", "é ́", "long " * 20_000, "y" * 3_000]


def test_alignment_equals_a_plain_version(spark, texts):
    frame = spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, id string, links int").repartition(3)
    aligned = align_documents(frame, *map(tokenizer_file, PATHS)).cache()
    supported = link_support(aligned, link_counts(aligned), ["doc_id", "n_first", "n_second", "groups"])
    found = {r.doc_id: (r.n_first, r.n_second, r.groups, r.n_links, r.n_best, r.count_sum) for r in supported.collect()}
    assert found == dict(enumerate(_plain(texts)))


def test_linked_tokens_end_alike_and_empty_tables(spark, texts):
    frame = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("doc_id", F.lit(1))
    counts = link_counts(align_documents(frame, *map(tokenizer_file, PATHS))).collect()
    model = SentencePieceProcessor(model_file=tokenizer_file(PATHS[1]))
    plain = [(r.first, model.id_to_piece(r.second)) for r in counts if not model.is_byte(r.second)]
    tokenizer = Tokenizer.from_file(tokenizer_file(PATHS[0]))
    for first, piece in plain:
        a, b = tokenizer.decode([first]), piece.replace("▁", " ")
        assert "�" in a or a.endswith(b) or b.endswith(a)
    empty = align_documents(frame.limit(0), *map(tokenizer_file, PATHS))
    assert link_support(empty, link_counts(empty), ["doc_id"]).count() == 0
