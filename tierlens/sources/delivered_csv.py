"""Listings and importance matrices delivered as CSV files by other tools.

Columns are bound by their header names.  Fields may be quoted and hold
commas, doubled quotes and line breaks.  A quoted line break can stand
anywhere, so one task reads a whole file: deliver large tables in many files.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlens.schema import LISTINGS_SCHEMA
from tierlens.sources.listings import require_columns

#: Texts that stand for a missing value, quoted or not, besides the empty text.
MISSING = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def _typed(text: Column, kind: T.DataType) -> Column:
    value = F.when(~text.isin("", *MISSING), text)
    if isinstance(kind, T.TimestampType):
        # Without an offset of its own, a time is in UTC.
        return F.when(value.rlike(r"(Z|[+-]\d\d:?\d\d)$"), value).otherwise(F.concat(value, F.lit("Z"))).cast(kind)
    if isinstance(kind, T.LongType):
        # A column of whole numbers with gaps is often written as 12.0.
        return F.regexp_replace(value, r"\.0$", "").cast(kind)
    return value.cast(kind)


def read_delivered(spark: SparkSession, path: str, schema: T.StructType = LISTINGS_SCHEMA) -> DataFrame:
    """Typed rows of a CSV file or folder; a missing column fails the job, naming it, and so does a broken number.

    The files of a folder must agree in their headers; one that doesn't fails the job.
    """
    raw = (
        spark.read.options(header=True, multiLine=True, quote='"', escape='"', enforceSchema=False, emptyValue="")
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )
    require_columns(raw, schema.names)
    return raw.select(*(_typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema))


def _matrix_rows(files: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run, feature, tier and importance of every cell of small matrix files."""
    missing = {"", *MISSING}
    for batch in files:
        for run_id, content in zip(batch["run_id"], batch["content"]):
            lines = [line for line in csv.reader(io.StringIO(bytes(content).decode("utf-8-sig"), newline="")) if line]
            cells = [
                (run_id, None if line[0] in missing else line[0], tier, None if value in missing else float(value))
                for line in lines[1:]
                for tier, value in zip(lines[0][1:], line[1:])
            ]
            yield pd.DataFrame(cells, columns=["run_id", "feature", "segment", "importance"]).astype({"importance": "float64"})


def read_delivered_importances(spark: SparkSession, folder: str) -> DataFrame:
    """One row per matrix line and tier of the files in ``folder``/run_id=<id>/.

    The first column is the feature, every further one a tier, whatever their
    names and number.  A run without a file has no rows, and neither has a
    folder that doesn't exist.
    """
    schema = "run_id bigint, feature string, segment string, importance double"
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder)
    except AnalysisException as absent:
        if absent.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    run_id = F.regexp_extract("path", r"/run_id=(-?\d+)/", 1).cast("bigint").alias("run_id")
    cells = files.select(run_id, "content").mapInPandas(_matrix_rows, schema)
    return cells.select("run_id", "feature", "segment", F.nanvl("importance", F.lit(None).cast("double")).alias("importance"))
