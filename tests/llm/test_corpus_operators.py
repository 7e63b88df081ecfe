"""Corpus operators on small tables, against plain versions; all texts are made up for the tests."""

import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierlens.llm import mixing, near_duplicates, packing, personal_data, quality_ratings, token_files, toxicity, url_filters, vector_search
from tierlens.llm.components import connected_components
from tierlens.llm.tokens import tokenizer_file
from tierlens.operators.sizing import scratch_path

SCHEMA = "doc_id bigint, text string, lang string, source string, ids string, component string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sentence(random_, size):
    return " ".join(random_.choice("river stone light garden seven under bright table quiet motion paper window".split()) + random_.choice(["", "s", "ed", "ing"]) for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    """Odd rows besides usual ones: null, empty, blank, long, repeated and nearly repeated texts, null columns."""
    r = random.Random(4)
    texts = [_sentence(r, r.randrange(1, 200)) for _ in range(40)]
    texts += [None, "", " \n\t", "one", texts[0], texts[0].upper(), texts[1] + " more", _sentence(r, 20_000), "a  b\n\n c  d　e 'tis it's  ", "ééà, ñ. x\n y", "<|endoftext|> 12 345"]
    out = [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 4}", "x", "y") for i, t in enumerate(texts)]
    return out + [out[2]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def expected_ids(rows):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return {r[0]: t.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in rows}


def test_token_files_give_back_every_id(spark, docs, empty, rows, expected_ids):
    folder = scratch_path(spark, "test-files")
    token_files.write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"))
    read = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in read] == sorted(r[0] for r in rows)
    start = 0
    for r in read:
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, expected_ids[r.doc_id])
        start += r.n_tokens
    folder = scratch_path(spark, "test-files")
    token_files.write_token_files(empty, folder, tokenizer_file("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, folder).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.sort(np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144]))
    for longest in (4, 5, 20):
        lengths = token_files.code_lengths(counts, longest)
        assert lengths.max() <= longest and sum(2.0**-x for x in lengths) == 1
    assert token_files.code_lengths(counts)[0] == 11


def test_packing_covers_every_token_once(docs, empty, rows, expected_ids):
    pieces = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    found, filled = Counter(), {}
    for p in pieces:
        assert np.frombuffer(p.ids, "<u4").tolist() == expected_ids[p.doc_id][p.start : p.start + p.length]
        found[p.doc_id] += p.length
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    copies = Counter(r[0] for r in rows)
    assert found == {i: copies[i] * len(ids) for i, ids in expected_ids.items()}
    for number, parts in filled.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 1024 or number == max(filled)
    assert packing.pack_documents(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_round_robin_serves_each_quantum_once_in_proportion():
    quanta = np.array([400, 0, 100, 7, 1])
    order = packing.RoundRobin(quanta, 4)
    queue = np.repeat(np.arange(5), quanta)
    places = order.places(queue, np.concatenate([np.arange(n) for n in quanta]))
    assert sorted(places) == list(range(quanta.sum()))
    served = queue[np.argsort(places)]
    for end in range(4, len(served), 4):
        assert np.all(np.abs(np.bincount(served[:end], minlength=5) - end * quanta / quanta.sum()) < 4)


def _groups(rows, words, percent):
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j : j + words]) for j in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for i, x in sets.items():
            for j, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(docs, empty, rows, words):
    found = near_duplicates.near_duplicates(docs, words=words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(rows, words, 80)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_changed_copies_of_one_text_match_all_pairs(spark):
    """Copies with 0 to 19 changes each lie on both sides of the threshold, also from each other."""
    r = random.Random(6)
    original = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(60):
        copy = list(original)
        for j in r.sample(range(150), r.randrange(20)):
            copy[j] = f"new{i}x{j}"
        rows.append((i, " ".join(copy)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), words=2).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == _groups(rows, 2, 80)


def test_short_texts_at_the_threshold_are_linked(spark):
    """Pairs of texts with four and five shingles, four of them common."""
    r = random.Random(7)
    rows = []
    for i in range(0, 6000, 2):
        words = [f"w{r.randrange(10**9)}" for _ in range(6)]
        rows += [(i, " ".join(words[:5])), (i + 1, " ".join(words))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), words=2).collect()
    assert [x.doc_id for x in found if x.component_id != x.doc_id // 2 * 2] == []


def test_one_document_of_each_group_stays(docs, rows):
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in _groups(rows, 5, 80).values()})


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (7, 7)], "a int, b int")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(31)} | {40: 40, 50: 40}


def _kneser_ney(texts, known):
    """P(last word | two before) from the word lists `texts`, as a function of the three words; `known` are the language's words."""
    levels = [Counter(g for t in texts for g in zip([0, 0, *t], [0, *t], t))]
    for _ in range(2):
        levels.append(Counter(g[1:] for g in levels[-1]))
    off, total, free = [], [], []
    for c in levels:
        t = [sum(n == i for n in c.values()) for i in range(1, 5)]
        y = t[0] / max(1, t[0] + 2 * t[1])
        off.append([0, *(min(i, max(0.1, i - (i + 1) * y * t[i] / max(1, t[i - 1]))) for i in (1, 2, 3))])
        total.append(Counter())
        free.append(Counter())
        for g, n in c.items():
            total[-1][g[:-1]] += n
            free[-1][g[:-1]] += off[-1][min(n, 3)]

    def p(g, i=0):
        shorter = p(g[1:], i + 1) if i < 2 else 1 / (len(known) + 1)
        n, context = levels[i][g], g[:-1]
        return (n - off[i][min(n, 3)] + free[i][context] * shorter) / total[i][context] if total[i][context] else shorter

    return p


def test_mix_fills_each_target(docs, empty):
    taken = mixing.mix_sources(docs, (3, 1, 2), 150)
    sums = taken.groupBy("target").agg(F.sum("words").alias("words")).collect()
    assert all(abs(r.words - r.target) < 1 for r in sums)
    total = docs.select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert abs(sum(r.words for r in sums) - 1.5 * total) < len(sums)
    mixed = mixing.mixed_documents(docs, (3, 1, 2), 150)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.words for r in sums)
    assert mixing.mixed_documents(empty, (1,), 100).count() == 0


def test_pseudonyms_keep_formats_and_links(spark):
    texts = ["4111 1111 1111 1111, and", "4111-1111-1111-1111", "on 2024-02-29.", "29.02.2024", "10.1.2.3 x", None, "", "plain 12 text", "a.b@c.org"]
    got = [r.text for r in personal_data.pseudonymize(spark.createDataFrame([(t,) for t in texts], "text string"), "k").collect()]
    card = re.sub(r"\D", "", got[0])
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}, and", got[0]) and card == re.sub(r"\D", "", got[1]) != "4" + "1" * 15
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(card))) % 10 == 0
    year, month, day = re.fullmatch(r"on (\d{4})-(\d\d)-(\d\d)\.", got[2]).groups()
    assert got[3] == f"{day}.{month}.{year}"
    assert all(int(x) < 256 for x in re.fullmatch(r"(\d+)\.(\d+)\.(\d+)\.(\d+) x", got[4]).groups())
    assert got[5:8] == [None, "", "plain 12 text"] and "a.b@c.org" not in got[8]


def test_checked_numbers_stay_valid_and_others_stay_as_they_are(spark):
    """The account and card numbers are published examples of their formats."""
    texts = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "DE88 3704 0044 0532 0130 00", "4111 1111 1111 1112", "999.1.1.1", "2023-02-30", "a-x.y+z@mail.example.co.uk, b"]
    got = [r.text for r in personal_data.pseudonymize(spark.createDataFrame([(t, 1) for t in texts], "text string, `a.b` int"), "k").collect()]
    for old, new in zip(texts[:3], got):
        plain = new.replace(" ", "")
        assert new != old and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old)
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert got[0].replace(" ", "") == got[1]
    assert got[3:7] == texts[3:7]
    assert re.fullmatch(r"user-\w{12}@example.com, b", got[7])


def test_monotonous_texts_take_no_long_search(spark):
    texts = ["a@" + "b." * 500_000, "a-" * 500_000, "-" * 1_000_000, " " * 1_000_000 + "x", "1." * 500_000, "a@b." * 250_000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id int, text string, source string")
    start = time.monotonic()
    assert personal_data.pseudonymize(docs, "k").where(F.length("text") > 0).count() == len(texts)
    assert [r.n for r in docs.select(mixing.word_count(F.col("text")).alias("n")).collect()] == [1] * 6
    assert time.monotonic() - start < 60


def test_secrets_are_found_however_their_names_are_written(spark):
    """The secrets are made up for the test."""
    texts = ['TOKEN = "9A8B7C6D5E4F"', "Password=made-up-word", "API_KEY: 9A8B7C6D5E4F", "token=9A8B7C6D5E4F"]
    got = [r.text for r in personal_data.pseudonymize(spark.createDataFrame([(t,) for t in texts], "text string"), "k").collect()]
    for text, name, new in zip(texts, ['TOKEN = "', "Password=", "API_KEY: ", "token="], got):
        assert re.fullmatch(re.escape(name) + "[0-9a-f]{16}" + '"' * text.count('"', len(name)), new)
    assert got[0][9:25] == got[2][9:] == got[3][6:]


def test_number_permutations_are_one_to_one(spark):
    n = spark.range(1000).select(personal_data.permuted_number(F.col("id"), 1000, "k", "x").alias("a"), personal_data.permuted_digits(F.format_string("%03d", "id"), "k", "x").alias("b")).collect()
    assert {r.a for r in n} == set(range(1000)) and len({r.b for r in n}) == 1000


def test_vector_search_matches_brute_force(spark):
    r = np.random.default_rng(3)
    x = {i: r.integers(-20, 20, 8).tolist() for i in range(600)} | {600: [1, 2], 601: [], 602: [5] * 8, 603: [5] * 8}
    table = spark.createDataFrame(list(x.items()), "vec_id bigint, vector array<bigint>")
    found = {(q.query_id, q.rank): (q.vec_id, q.score) for q in vector_search.nearest(table, table.where("vec_id % 20 = 0"), 5).collect()}
    m = np.array([v + [0] * (8 - len(v)) for v in x.values()])
    for i in range(0, 604, 20):
        best = sorted((-int(s), j) for j, s in enumerate(m @ m[i]) if j != i)[:5]
        assert [found[i, k + 1] for k in range(5)] == [(j, -s) for s, j in best]
    odd = spark.createDataFrame([(1, [1.0, float("nan")]), (2, None), (3, [None]), (4, [0.5])], "vec_id bigint, embedding array<float>")
    assert [tuple(q) for q in vector_search.quantized(odd).collect()] == [(4, [128])]


def test_url_rules_and_templates(spark):
    urls = ["http://a.org/x", "https://B.example.org/es/1?q", "http://example.org/en/12", "http://c.com/de/1", "http://c.com/fr/#", "no url", None, "ftp://notorg/x", "http://c.com"]
    urls += [f"http://shop.com/de/{i}" for i in range(40)] + ["http://shop.com/it/1"]
    got = {r.page_id: r for r in url_filters.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), url_filters.ALLOW_AND_BLOCK).collect()}
    assert [got[i].rule for i in range(9)] == ["org/", "example.org/es/", "example.org/en/1", "com/de/", "com/fr/", None, None, None, None]
    assert (got[1].host, got[1].path, got[5].host, got[6].path) == ("b.example.org", "/es/1", "", "")
    assert [got[i].verdict for i in (0, 1, 5, 6, 7)] == ["allow", "block", "allow", "allow", "allow"]
    assert got[len(urls) - 1].verdict == "allow"


def test_templates_are_judged_by_their_own_labelled_pages(spark):
    urls = [f"http://a.com/story/{i}" for i in range(100, 260)] + [f"http://a.com/{s}/{i}" for s in ("about", "help") for i in range(30)]
    got = url_filters.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), (("block", "a.com/story/1"),)).collect()
    assert {r.path.split("/")[1]: r.verdict for r in got if r.rule is None} == {"story": "block", "about": "allow", "help": "allow"}
    assert len({r.verdict for r in got if r.path.startswith("/story/")}) == 1


def test_grades_on_held_out_texts(spark):
    r = random.Random(8)
    texts = []
    for i in range(900):
        bad, poor = i % 5 == 0, i % 4 == 0
        text = _sentence(r, 60) + (" you rotten fool" if bad else "")
        texts.append((i, text.replace(" ", " ### ") if poor else text, int(bad), int(not poor)))
    table = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int, quality int")
    labels, docs = table.where("doc_id < 600").drop("text"), table.select("doc_id", "text")
    kept = {x.doc_id: x.kept for x in toxicity.grade_toxicity(docs, toxicity.toxicity_model(docs, labels)).collect()}
    assert sum(kept[i] == (not bad) for i, _, bad, _ in texts[600:]) >= 297
    kept = {x.doc_id: x.kept for x in quality_ratings.rate_quality(docs, quality_ratings.rating_model(docs, labels)).collect()}
    assert sum(kept[i] == bool(good) for i, _, _, good in texts[600:]) >= 297
    assert toxicity.grade_toxicity(docs, toxicity.toxicity_model(docs, labels.limit(0))).where("NOT kept").count() == 0
