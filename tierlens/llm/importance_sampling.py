"""Resampling a corpus towards a target: documents are drawn by how much their word runs resemble the target's.

A document's features are its runs of one to three consecutive words, hashed
to a fixed number of buckets.  A bucket's gain is the logarithm of how much
more often the target has it than the corpus.  A document's weight is the sum
of its features' gains, and Gumbel noise from its id turns the ranking by
weight into a draw without replacement.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from operator import methodcaller

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlens.llm.text_arrays import text_bytes
from tierlens.llm.tokens import binary_column, ids_of
from tierlens.operators.sizing import materialize
from tierlens.sources.tables import load

#: Words of the longest runs.
LONGEST_RUN = 3
BUCKETS = 10_000
#: Shorter documents aren't drawn.
LEAST_WORDS = 20
PERCENT = 5
SEED = 42

_NUMBER_BITS = 33

#: A-Z in lower case; digits, a-z and all bytes of other scripts stay; what separates words becomes a blank.
_FOLD = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
_BLANKS = regex.compile(rb" {2,}")


def _run_pattern(longest: int) -> regex.Pattern:
    """At each blank that a word follows: the runs of 1, 2, ... words from there, as groups of lookaheads."""
    runs = [rb" ".join([rb"[^ ]++"] * n) for n in range(1, longest + 1)]
    return regex.compile(rb" (?=(" + runs[0] + rb"))" + b"".join(rb"(?=(" + run + rb")?+)" for run in runs[1:]))


def run_hashes(text: bytes, pattern: regex.Pattern) -> tuple[int, np.ndarray]:
    """The number of words in a UTF-8 text, and the CRC-32 of each of its runs of words."""
    words = _BLANKS.sub(b" ", b" " + text.translate(_FOLD)).rstrip(b" ")
    runs = chain.from_iterable(map(methodcaller("groups"), pattern.finditer(words, overlapped=True)))
    return words.count(b" "), np.fromiter(map(zlib.crc32, filter(None, runs)), dtype=np.uint32)


def hashed_runs(rows: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """Rows (id, text) with the text's n_words, n_features and the bucket of each of its features, as 16-bit numbers."""
    if buckets > 1 << 16:
        raise ValueError("at most 65,536 buckets")
    kind = dict(rows.dtypes)["id"]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = _run_pattern(longest)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            found = [run_hashes(data[a:b].tobytes(), pattern) for a, b in zip(offsets[:-1], offsets[1:])]
            sizes = np.array([len(x) for _, x in found], dtype=np.int64)
            features = np.concatenate([np.zeros(0, dtype="<u2"), *((x % buckets).astype("<u2") for _, x in found)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array(sizes), binary_column(features, np.concatenate(([0], np.cumsum(sizes))))],
                names=["id", "n_words", "n_features", "features"],
            )

    texts = rows.select("id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(scan, f"id {kind}, n_words bigint, n_features bigint, features binary")


def bucket_counts(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows fall into each bucket: counted in each partition, then added up."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(ids_of(batch.column(0), "<u2")[0], minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "n"])

    parts = hashed.select("features").mapInArrow(count, "bucket bigint, n bigint")
    totals = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # at most one row for each bucket
    out = np.zeros(buckets, dtype=np.int64)
    out[totals["bucket"]] = totals["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the corpus, each count raised by one."""
    size = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weights(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace each row's features by its weight, the sum of their gains (0 without features)."""
    shared = hashed.sparkSession.sparkContext.broadcast(gains)
    kind = dict(hashed.dtypes)["id"]

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, offsets = ids_of(batch.column(3), "<u2")
            upto = np.concatenate(([0], np.cumsum(shared.value[features])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(upto[offsets[1:]] - upto[offsets[:-1]])], names=["id", "n_words", "n_features", "weight"])

    return hashed.select("id", "n_words", "n_features", "features").mapInArrow(weigh, f"id {kind}, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on `key` and `seed` alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("bigint") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(share)))


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Add `number`, each row's place in the whole `order`, counted from 1.

    The rows are sorted in ranges; a range's first number follows from the sizes of those before.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged = materialize(ranged.withColumn("place", F.monotonically_increasing_id()), "ranged").withColumn("range", F.shiftright("place", _NUMBER_BITS))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    sizes = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("size")).select("range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("place").bitwiseAND((1 << _NUMBER_BITS) - 1) + 1
    return ranged.join(sizes, "range").select(*rows.columns, number.alias("number"))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED, id_column: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """Draw `percent` of the documents of at least `least_words` words, those most like the texts of `target` first.

    Returns for each row of `docs`: `id_column`, n_features, weight, score and
    rank, which counts from 1 by falling score (ties: smaller id) and is null
    for documents that aren't drawn.  Reruns draw the same.

    Null and empty texts have no features and the weight 0; they aren't
    drawn.  Repeated rows are drawn each for themselves.  With an empty
    `target` every bucket counts as equally likely there; an empty `docs`
    gives no rows.  Other columns are left out.
    """
    hashed = materialize(hashed_runs(docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))), "hashed_runs")
    wanted = hashed_runs(target.select(F.lit(0).alias("id"), F.col(f"`{target_text}`").alias("text")))
    scored = weights(hashed, bucket_gains(bucket_counts(hashed), bucket_counts(wanted)))
    eligible = F.col("n_words") >= least_words
    drawn = hashed.where(eligible).count() * percent // 100
    scored = scored.withColumns({"score": F.col("weight") + gumbel_noise(F.col("id"), seed), "eligible": eligible}).drop("n_words")
    placed = numbered(scored, F.desc("eligible"), F.desc("score"), F.asc("id"))
    return placed.select(F.col("id").alias(id_column), "n_features", "weight", "score", F.when(F.col("eligible") & (F.col("number") <= drawn), F.col("number")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, id_column: str = "doc_id") -> DataFrame:
    """The drawn documents with all their columns; ids must be unique."""
    drawn = importance_ranks(docs, target, percent, id_column=id_column).where("rank IS NOT NULL").select(id_column)
    return docs.join(drawn, id_column, "left_semi")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark texts and draw a twentieth of the longer ones."""
    return importance_ranks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
