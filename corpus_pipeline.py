"""From raw documents to packed training sequences: the corpus operators, one after the other.

Each stage gets what the one before has kept, written as Parquet in the
shared folder that the session names in spark.checkpoint.dir.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlens.llm import mixing, near_duplicates, packing, personal_data, toxicity
from tierlens.llm.tokens import tokenizer_file
from tierlens.operators.sizing import materialize
from tierlens.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model of the labelled ones grades as toxic."""
    return toxicity.without_toxic(docs, toxicity.toxicity_model(docs, load(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data; the session's spark.tierlens.pseudonymKey is the key."""
    return personal_data.pseudonymize(docs, personal_data.session_key(spark))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by their weights, to half as many words again as there are."""
    return mixing.mixed_documents(docs, (3, 1, 2), 150)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1,024 that hold every source in its share; an id takes two bytes."""
    return packing.sequences(packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), id_bytes=2))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed sequences."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
