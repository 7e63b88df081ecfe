"""Importance resampling against a plain version; all texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tierlens.llm.importance_sampling import importance_ranks, resample

SCHEMA = "doc_id bigint, text string, id string, features string, range int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _expected(docs, target):
    found = {i: _features(text) for i, text in docs}
    corpus, wanted = Counter(b for _, f in found.values() for b in f), Counter(b for text in target for b in _features(text)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    rows = {}
    for i, (_, buckets) in found.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    long = sorted((i for i, (n, _) in found.items() if n >= 20), key=lambda i: (-rows[i][2], i))
    rank = {i: r for r, i in enumerate(long[: 5 * len(long) // 100], 1)}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


@pytest.fixture(scope="module")
def texts():
    r = random.Random(8)
    words = "river Stone light garden SEVEN été 12 naïve paper don't window_pane".split()
    out = [" ".join(r.choice(words) + r.choice(["", ",", "\n", "--", "　"]) for _ in range(r.randrange(1, 90))) for _ in range(150)]
    return out + [None, "", " \t\0 ", "one", "...", out[0], "x" * 300_000, "tide " * 60_000, " lead and trail ", "\x7f a\x7fb"]


def test_ranks_equal_a_plain_version(spark, texts):
    docs = list(enumerate(texts))
    target = ["The garden light, seven times.", "river stone river stone", None]
    frame = spark.createDataFrame([(i, t, "a", "b", 1) for i, t in docs], SCHEMA).repartition(3)
    ranked = importance_ranks(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: tuple(r)[1:] for r in ranked.collect()} == _expected(docs, target)


def test_repeated_rows_and_empty_tables(spark, texts):
    schema = "doc_id bigint, text string"
    empty = spark.createDataFrame([], schema)
    docs = spark.createDataFrame([(7, texts[0] + " more words" * 20)] * 40, schema)
    ranks = [r["rank"] for r in importance_ranks(docs, empty).collect()]
    assert sorted(r for r in ranks if r) == [1, 2] and len(ranks) == 40
    assert importance_ranks(empty, docs).count() == 0
    assert importance_ranks(empty, empty).count() == 0


def test_resampling_prefers_documents_like_the_target(spark):
    r = random.Random(3)
    river = "river boat water bridge current bank shore".split()
    stone = "stone wall brick mortar quarry slab pillar".split()
    docs = [(i, " ".join(r.choice(river if i % 4 == 0 else stone) for _ in range(60))) for i in range(200)]
    target = spark.createDataFrame([(" ".join(r.choice(river) for _ in range(400)),)], "text string")
    drawn = resample(spark.createDataFrame(docs, "doc_id bigint, text string"), target).collect()
    assert len(drawn) == 10 and all(row.doc_id % 4 == 0 for row in drawn)
