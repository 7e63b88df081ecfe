"""Packing by a grouping genetic algorithm; all texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tierlens.llm import genetic_packing
from tierlens.llm.genetic_packing import best_fit, crossover, evolve, fit_documents
from tierlens.llm.tokens import tokenizer_file

FILE = "word_bpe_49k.json"


def _sizes(packing):
    return Counter(n for held in packing for n in held)


def test_crossover_keeps_every_document_once():
    r = random.Random(1)
    lengths = Counter(r.randrange(1, 100) for _ in range(500))
    order = list(lengths.elements())
    parents = []
    for _ in range(2):
        r.shuffle(order)
        parents.append(best_fit([], order, 100))
    foreign = [[100], [60, 40], [50, 50]]
    for donor in (*parents, foreign, []):
        child = crossover(parents[0], donor, lengths, 100, 0.5, r)
        assert _sizes(child) == lengths and max(map(sum, child)) <= 100


def test_evolution_is_never_worse_than_best_fit():
    # Made so that whole triples fill a bin, but falling best fit breaks them up.
    r = random.Random(7)
    lengths = Counter()
    for _ in range(40):
        a = r.randrange(380, 500)
        b = r.randrange(250, (1000 - a) // 2 + 1)
        lengths.update([a, b, 1000 - a - b])
    plain = best_fit([], sorted(lengths.elements(), reverse=True), 1000)
    known = [[[a, 1000 - a] for a in range(100, 500)]]
    evolved = evolve(lengths, known, 1000, 3)
    assert _sizes(evolved) == lengths and 40 <= len(evolved) <= len(plain)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(2)
    words = "river Stone light's garden, seven été 12 345 naïve don't <|endoftext|> window_pane".split(" ")
    texts = [" ".join(r.choice(words) for _ in range(r.choice([3, 40, 300, 900, 2500]))) for _ in range(120)]
    texts += [None, "", " \n", "tide " * 2047, "tide " * 2048, "tide " * 4095, texts[0]]
    return [(i, t, "a", i) for i, t in enumerate(texts)] + [(0, texts[0], "a", 0)]


@pytest.mark.parametrize("island", [30, 16_384])
def test_pieces_cover_every_token_once(spark, rows, island, monkeypatch):
    monkeypatch.setattr(genetic_packing, "ISLAND_DOCUMENTS", island)
    tokenizer = Tokenizer.from_file(tokenizer_file(FILE))
    tokenizer.encode_special_tokens = True
    expected = {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in rows}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, id string, row bigint").repartition(3)
    pieces = fit_documents(docs, tokenizer_file(FILE)).collect()
    copies, found, filled = Counter(r[0] for r in rows), Counter(), {}
    for p in pieces:
        ids = expected[p.doc_id]
        assert np.frombuffer(p.ids, "<u4").tolist() == ids[p.start : p.start + p.length]
        assert p.start == 2048 * p.piece and p.length == min(2048, len(ids) - p.start)
        found[p.doc_id] += p.length
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert found == {i: copies[i] * len(ids) for i, ids in expected.items()}
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(p.length for p in pieces)
    assert len(filled) <= -(-total // 2048) * 1.02 + 130 // island + 1


def test_empty_table(spark):
    assert fit_documents(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer_file(FILE)).count() == 0
