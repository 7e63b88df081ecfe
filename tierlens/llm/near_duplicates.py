"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle hashes gives two values of a signature, its
minimum and its maximum, so a signature costs half the hash evaluations.
Documents that agree in a whole band of values are candidates, and the full
shingle sets decide.  With 28 bands of 5 values a pair at similarity 0.8 is
missed once in about 70,000 cases, and less often above it.

Groups of copies may hold a large part of the corpus.  Documents with equal
shingle sets count as one node.  Copies with changes of their own are more
like their original than like each other, so each bucket's nodes are compared
with a leader at first: the one that meets most others over all its buckets.
Nodes that this leaves outside their leader's component are compared with the
rest of the bucket by parity bits, which bound the difference of two sets, and
only pairs within the bound go on to the comparison of full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.llm.components import connected_components
from tierlens.llm.text_arrays import LOWER, fingerprints, mix, text_bytes, text_groups, word_spans
from tierlens.operators.sizing import materialize
from tierlens.sources.tables import load

BANDS, BAND_VALUES = 28, 5
_PERMUTATIONS = BANDS * BAND_VALUES // 2
_ROWS = 4096

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 1 << 31, _PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, _PERMUTATIONS, dtype=np.uint32)
_BAND_SEEDS = _random.integers(0, 1 << 63, BANDS, dtype=np.uint64)
#: Bits that tell for each remainder of the hashes whether an odd number of shingles has it, in words of 64.  Two sets differ in as many shingles at least as they do in these bits.
_PARITY_WORDS = 16
_BITS = [f"parity_{i}" for i in range(_PARITY_WORDS)]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of so many words, as sorted 64-bit hashes; A-Z are lower-cased.

    A text with fewer words has its whole word sequence as its one shingle,
    and a text without words has none.
    """
    data, offsets = text_bytes(texts)
    for first, last in text_groups(offsets):
        own = LOWER[data[offsets[first] : offsets[last]]]
        starts, ends, number = word_spans(own, offsets[first : last + 1] - offsets[first])
        word = fingerprints(own, starts, ends)
        shingle = word[: max(0, len(word) - words + 1)]
        for i in range(1, words):
            shingle = mix(shingle * np.uint64(0x9E3779B97F4A7C15) + word[i : len(word) - words + 1 + i])
        for begin, end in zip(number[:-1].tolist(), number[1:].tolist()):
            if end - begin >= words:
                yield np.unique(shingle[begin : end - words + 1])
            elif end > begin:
                yield mix(np.array([hash(tuple(word[begin:end].tolist())) & ((1 << 64) - 1)], dtype=np.uint64))
            else:
                yield word[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum and maximum of a non-empty shingle set under each permutation."""
    low = np.full(_PERMUTATIONS, (1 << 32) - 1, dtype=np.uint32)
    high = np.zeros(_PERMUTATIONS, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), _ROWS):
        permuted = _FACTORS[:, None] * values[None, i : i + _ROWS] + _SHIFTS[:, None]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return np.concatenate((low, high))


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, the size of its shingle set, a 128-bit fingerprint of the set, its band keys and its parity bits."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            sizes, sums = np.zeros(n, dtype=np.int64), np.zeros((2, n), dtype=np.uint64)
            signatures = np.zeros((n, 2 * _PERMUTATIONS), dtype=np.uint32)
            parity = np.zeros((n, 64 * _PARITY_WORDS), dtype=np.uint8)
            for i, shingles in enumerate(shingle_sets(batch.column(1), words)):
                sizes[i] = len(shingles)
                if len(shingles):
                    sums[:, i] = mix(shingles).sum(), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()
                    signatures[i] = signature(shingles)
                    parity[i] = np.bincount((shingles % np.uint64(64 * _PARITY_WORDS)).astype(np.int64), minlength=64 * _PARITY_WORDS) & 1
            key = np.broadcast_to(_BAND_SEEDS, (n, BANDS))
            for i in range(BAND_VALUES):
                key = mix(key + signatures.reshape(n, BANDS, BAND_VALUES)[:, :, i])
            ends = pa.array(np.arange(n + 1, dtype=np.int32) * BANDS)
            bits = np.packbits(parity, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), pa.ListArray.from_arrays(ends, pa.array(key.reshape(-1).view(np.int64))), *(pa.array(np.ascontiguousarray(b)) for b in bits.T)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", *_BITS],
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.mapInArrow(sign, f"doc_id {kind}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, " + ", ".join(f"{b} bigint" for b in _BITS))


def _alike(x: str, y: str, percent: int) -> Column:
    """Whether two nodes' set sizes and parity bits allow the similarity; never false for a pair that reaches it."""
    a, b = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    differing = [F.bit_count(F.col(f"{x}.bits")[i].bitwiseXOR(F.col(f"{y}.bits")[i])) for i in range(len(_BITS))]
    # With d shingles in one set alone, the similarity is (a + b - d) / (a + b + d).
    within = (100 + percent) * sum(differing, F.lit(0)) <= (100 - percent) * (a + b)
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & within


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of nodes whose full shingle sets reach the similarity; `texts` has their texts."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, dtype=bool)
            # Rows come in the order of b, as joined; a leader's set is made once for all its neighbours.
            b = batch.column(1).to_pylist()
            first = [i for i in range(len(b)) if i == 0 or b[i] != b[i - 1]]
            leaders = shingle_sets(batch.column(3).take(pa.array(first, pa.int64())), words)
            y, new = np.zeros(0, dtype=np.uint64), set(first)
            for i, x in enumerate(shingle_sets(batch.column(2), words)):
                y = next(leaders) if i in new else y
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked[i] = 100 * common >= percent * (len(x) + len(y) - common)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked))

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    kind = dict(texts.dtypes)["doc_id"]
    return both.mapInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents whose shingle sets have 100 * |common| >= percent * |union|.

    Returns for each row: `id_column`, n_shingles (size of its set),
    component_id (the smallest id that it reaches over links, its own
    included) and kept (whether that is its own).  `percent` must be at least
    80, for which the bands are made.

    A null text or one without words has no shingles and is linked with
    nothing.  A row with a null id is linked with nothing either, has a null
    component_id and is kept.  Rows with equal ids count as one document.
    """
    if percent < 80:
        raise ValueError("the bands find pairs from a similarity of 80 percent")
    docs = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    signed = materialize(_signed(docs, words), "signed")
    named = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    first = named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.count("*").alias("rows"))
    first = materialize(first, "sets")
    nodes = named.withColumnRenamed("doc_id", "node").join(first.drop("rows"), ["set_a", "set_b", "node"])
    placed = nodes.select("node", F.explode("bands").alias("key"))
    shared = placed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    placed = materialize(placed.join(shared, "key"), "placed")
    met = placed.groupBy("node").agg(F.sum("n").alias("met"))
    details = named.withColumnRenamed("doc_id", "node").join(met, "node").dropDuplicates(["node"]).select("node", F.struct("met", "node", "n_shingles", F.array(*_BITS).alias("bits")).alias("x"))
    placed = placed.join(details, "node")
    buckets = materialize(placed.join(placed.groupBy("key").agg(F.max("x").alias("leader")), "key"), "buckets")
    texts = materialize(docs.join(met.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"), "texts")

    tested = buckets.where((F.col("node") != F.col("leader.node")) & _alike("x", "leader", percent))
    links = materialize(_confirmed(tested.select(F.col("node").alias("a"), F.col("leader.node").alias("b")).distinct(), texts, words, percent), "links")
    components = connected_components(links)

    # Links between the components that meet in a bucket: one end at least is outside the leader's.
    grouped = buckets.where("n > 2").select("key", "node", "x", F.col("leader.node").alias("leader")).join(components, "node", "left").join(components.toDF("leader", "main"), "leader", "left")
    grouped = materialize(grouped.select("key", "node", "x", F.coalesce("component", "node").alias("component"), F.coalesce("main", "leader").alias("main")), "grouped")
    others = grouped.select("key", F.col("component").alias("other"), F.col("x").alias("y"))
    across = grouped.where("component != main").join(others, "key").where("component != other AND (other = main OR node > y.node)")
    across = across.where(_alike("x", "y", percent)).select(F.col("node").alias("a"), F.col("y.node").alias("b")).distinct()
    more = materialize(_confirmed(across, texts, words, percent), "links")
    if not more.isEmpty():
        components = connected_components(components.toDF("a", "b").union(more))

    groups = first.join(components, "node", "left").where("rows > 1 OR component IS NOT NULL").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(groups, ["set_a", "set_b"], "left").select(
        F.col("doc_id").alias(id_column), "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies of others: of each group the one with the smallest id stays, as one row.

    All columns are returned.  Rows with a null id all stay.
    """
    kept = near_duplicates(docs, words, percent, id_column, text).where(F.col("kept") & F.col(id_column).isNotNull()).select(id_column).distinct()
    single = docs.join(kept, id_column, "left_semi").dropDuplicates([id_column])
    return single.select(docs.columns).union(docs.where(F.col(id_column).isNull()))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents table by near copies: two-word shingles at a similarity of 0.8."""
    return near_duplicates(load(spark, data_dir, "documents"), words=2, percent=80)
