"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order.  A document's
virtual finish time is the number of its source's words up to its end,
divided by the source's target; sources that don't fill their target are
queued again.  In the order of finish times the sources stand in their target
proportions everywhere, so the mix can be read from its start.  Every queue
reaches its target at time 1, where the total budget is spent: the mix is cut
there, and a document that the cut meets is taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlens.operators.sizing import materialize
from tierlens.sources.tables import load

WORD = r"[^\x20\x09-\x0D]++"
#: Documents of a source whose places are summed up in one task, on average.
BUCKET_ROWS = 1_000


def word_count(text: Column) -> Column:
    """Number of words, which the six ASCII blanks part; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_targets(sizes: DataFrame, weights: tuple[int, ...], percent: int, most_times: int) -> DataFrame:
    """Share `percent` of all words among the sources: adds `target` to rows (source, source_size).

    Weights go to the sources in the order of their names, null last, over
    and over.  A target stops at `most_times` its source's size; what is left
    over is shared again by weight until no target is above.  That is one
    water level: least(cap, level * weight), the level found by going through
    the sources in the order in which they are capped.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    weighted = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", most_times * F.col("source_size").cast("double"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * (percent / 100)
    # With the sources before this one capped; it rises as long as that is right, and falls after.
    level = weighted.withColumn("level", (budget - capped) / open_weight).withColumn("level", F.max("level").over(everything))
    return level.select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def _place(id_column: str, source: str, text: str) -> Column:
    """A document's place in the shuffled order of its source; rows with equal ids, sources and texts share it."""
    return F.xxhash64(id_column, source, text)


def mix_sources(docs: DataFrame, weights: tuple[int, ...], percent: int, most_times: int = 2, id_column: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """A row for each time that the mix takes a document, and one for a document that it never takes.

    Returns `id_column`, place (a hash of the row), size (words), source_size,
    target (words of its source in the mix), turn (0 for the first time),
    words (taken this time) and finish (virtual time).  Read in the order of
    finish, the rows with words are the mix.

    A null text has no words and isn't taken.  A null source is a source of
    its own, the last.  The order within a source depends on the rows alone;
    equal rows are interchangeable.
    """
    rows = docs.select(F.col(id_column).alias("doc"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), _place(id_column, source, text).alias("place"))
    rows = materialize(rows, "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    # Small, and written out so that the planner knows it.
    targets = materialize(mix_targets(sizes, weights, percent, most_times).join(sizes.select("source", "rows").withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s").coalesce(1), "targets")
    unit = F.shiftrightunsigned("place", 1) / F.lit(float(1 << 63))
    rows = rows.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("bucket", F.floor(unit * F.ceil(F.col("rows") / BUCKET_ROWS)))

    # Words before each document in its source: those in earlier buckets, and earlier in its own.
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("held")).withColumn("offset", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    within = Window.partitionBy("source", "bucket").orderBy(F.shiftrightunsigned("place", 1), "place", "doc").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    offsets = buckets.select(F.col("source").alias("s"), F.col("bucket").alias("b"), "offset")
    rows = rows.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))

    turns = rows.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most_times - 1))))
    begin = F.col("offset") + F.col("inside") + F.col("turn") * F.col("source_size")
    words = F.least("size", F.greatest(F.lit(0), F.floor("target") - begin)).cast("bigint")
    finish = (begin + F.col("size")) / F.when(F.col("target") > 0, F.col("target"))
    return turns.select(F.col("doc").alias(id_column), "place", "size", "source_size", "target", "turn", words.alias("words"), finish.alias("finish")).where("turn = 0 OR words > 0")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...], percent: int, most_times: int = 2) -> DataFrame:
    """The mix itself: the documents' columns, a row for each time that one is taken, in the mix's order over all partitions.

    A document that the end of the mix cuts has the words before the cut.
    """
    key = ["doc_id", "place"]
    numbered = lambda *more: F.row_number().over(Window.partitionBy(*key, *more).orderBy("place"))  # tells equal rows apart
    taken = mix_sources(docs, weights, percent, most_times).where("words > 0").withColumn("copy", numbered("turn"))
    taken = taken.select(F.struct("doc_id", "place", "copy").alias("k"), "size", "words", "finish")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", _place("doc_id", "source", "text").alias("place")).withColumn("copy", numbered())
    same = F.col("doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("place") == F.col("k.place")) & (F.col("copy") == F.col("k.copy"))
    mixed = rows.join(taken, same).select("row", "size", "words", "finish")
    parts = F.split("row.text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")  # a word each, with the blanks behind it
    blank_first = F.col("row.text").rlike(r"\A[\x20\x09-\x0D]").cast("int")
    cut = F.array_join(F.slice(parts, F.lit(1), F.col("words").cast("int") + blank_first), "")
    text = F.when(F.col("words") < F.col("size"), cut).otherwise(F.col("row.text"))
    ordered = mixed.repartitionByRange("finish", "row.doc_id").sortWithinPartitions("finish", "row.doc_id")
    return ordered.select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the documents table: sources weigh 3, 1 and 2 by turns and share 150% of all words, none taken more than twice."""
    mix = mix_sources(load(spark, data_dir, "documents"), (3, 1, 2), 150)
    return mix.groupBy("doc_id").agg(F.first("size").alias("size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.sum("words").alias("taken"))
