"""Quality ratings by ordinal regression: expected grade and tail probability, for selecting documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.llm.ordinal import OrdinalModel, fit_ordinal, score_ordinal
from tierlens.sources.tables import load

#: Rating: 0 poor, 1 sound but toxic, 2 sound and harmless.
GRADES = 3
#: A document is kept if it is sound with at least this probability.
LEAST_PROBABLE = 0.5


def rating_model(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit on the documents (doc_id, text) that have labels (doc_id, quality 0/1, toxic 0/1)."""
    rating = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2))
    graded = labels.select("doc_id", rating.alias("grade"))
    return fit_ordinal(docs, graded, GRADES)


def rate_quality(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """doc_id, expected_rating (0 to 2), sound_probability, best_probability and kept for each row.

    A null text counts as empty; a text without words is rated like one
    without any known feature.  Rows with null or repeated ids are rated each
    by its own text.
    """
    sound, best = F.col("tails")[0], F.col("tails")[1]
    return score_ordinal(docs, model).select(
        "doc_id", F.col("expected_grade").alias("expected_rating"), sound.alias("sound_probability"), best.alias("best_probability"), (sound >= LEAST_PROBABLE).alias("kept")
    )


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every document by a model of the labelled ones."""
    docs = load(spark, data_dir, "documents")
    return rate_quality(docs, rating_model(docs, load(spark, data_dir, "labels")))
