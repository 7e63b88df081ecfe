"""Toxicity grades by ordinal regression, and the filter that acts on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.llm.ordinal import OrdinalModel, fit_ordinal, score_ordinal
from tierlens.sources.tables import load

#: Severity: 0 harmless, 1 toxic, 2 toxic and poor besides.
GRADES = 3
#: A document is rejected if it is toxic at all with more than this probability.
MOST_PROBABLE = 0.5


def toxicity_model(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit on the documents (doc_id, text) that have labels (doc_id, toxic 0/1, quality 0/1)."""
    severity = F.when(F.col("toxic") == 0, 0).when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1))
    graded = labels.select("doc_id", severity.alias("grade"))
    return fit_ordinal(docs, graded, GRADES)


def grade_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """doc_id, expected_severity (0 to 2), toxic_probability and kept for each row.

    A null or empty text is harmless unless most labelled texts are toxic.
    Rows with null or repeated ids are graded each by its own text.
    """
    toxic = F.col("tails")[0]
    return score_ordinal(docs, model).select("doc_id", F.col("expected_grade").alias("expected_severity"), toxic.alias("toxic_probability"), (toxic <= MOST_PROBABLE).alias("kept"))


def without_toxic(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text isn't toxic."""
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc_id"), "text")
    return grade_toxicity(whole, model).where("kept").select("doc_id.*")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document's toxicity by a model of the labelled ones."""
    docs = load(spark, data_dir, "documents")
    return grade_toxicity(docs, toxicity_model(docs, load(spark, data_dir, "labels")))
