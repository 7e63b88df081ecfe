"""Sources and sinks: required columns, CSV and run-record round trips."""

import datetime as dt
import tempfile

import pytest
from tierlens.sources.listings import MissingColumnError, require_columns


def _row(pid, ward, desc, x=1.5, ts=dt.datetime(2023, 5, 1, 12, 30, 45, 123456, tzinfo=dt.timezone.utc)):
    return (pid, ward, 1e7, x, 500.0, 3.2, 1.1, 5.0, 0.5, 10.0, 4.0, ts, ts, "feed", desc, 1, "Value")


def test_missing_required_column_is_named(spark):
    df = spark.createDataFrame([(1, "w")], "Property_ID long, Ward string")
    with pytest.raises(MissingColumnError, match="Sale_Price_INR"):
        require_columns(df, ["Property_ID", "Ward", "Sale_Price_INR", "Price_per_SqFt"])


def _stopped(*_):
    raise RuntimeError("stopped while writing")
