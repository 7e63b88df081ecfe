"""CSV files from other tools: headers in any order, missing-value texts, quoted fields, absent files."""

import os

import pytest

from tierlens.schema import LISTING_COLUMNS
from tierlens.sources.delivered_csv import read_delivered, read_delivered_importances
from tierlens.sources.listings import MissingColumnError


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def line(values, names):
    return ",".join(values.get(n, "") for n in names) + "\n"


def test_fields_are_bound_by_name_and_typed(spark, tmp_path):
    names = [*reversed(LISTING_COLUMNS), "extra"]
    # Made-up listing.
    row = {"Property_ID": "7.0", "Ward": '" Old, ""Town"" "', "Sale_Price_INR": "nan", "Price_per_SqFt": '"NA"', "Carpet_Area_SqFt": "1e3",
           "listed_at": "2024-02-29 23:59:59.123456", "source": "None", "description": '"two\nlines"', "extra": "x"}
    write(tmp_path, "a.csv", ",".join(names) + "\n" + line(row, names))
    got = read_delivered(spark, str(tmp_path)).selectExpr("*", "unix_micros(listed_at) AS micros").first()
    assert (got["Property_ID"], got["Ward"], got["Carpet_Area_SqFt"], got["description"]) == (7, ' Old, "Town" ', 1000.0, "two\nlines")
    assert [got[c] for c in ("Sale_Price_INR", "Price_per_SqFt", "source", "Floor_Ratio", "ingested_at")] == [None] * 5
    assert got["micros"] == 1709251199123456


def test_a_missing_column_is_named(spark, tmp_path):
    write(tmp_path, "a.csv", "Property_ID,Ward\n1,x\n")
    with pytest.raises(MissingColumnError, match="Sale_Price_INR"):
        read_delivered(spark, str(tmp_path))


def test_importance_files_may_differ_and_be_absent(spark, tmp_path):
    write(tmp_path, "run_id=1/m.csv", ",Value,Ultra Luxury\nage,0.5,NA\nage,0.25,1\n")
    write(tmp_path, "run_id=2/m.csv", "feature,Luxury\n\"a\nb\",2\nnull,3\n")
    got = sorted(map(tuple, read_delivered_importances(spark, str(tmp_path)).collect()), key=str)
    assert got == [(1, "age", "Ultra Luxury", 1.0), (1, "age", "Ultra Luxury", None), (1, "age", "Value", 0.25), (1, "age", "Value", 0.5), (2, "a\nb", "Luxury", 2.0), (2, None, "Luxury", 3.0)]
    assert read_delivered_importances(spark, str(tmp_path / "nothing")).count() == 0
