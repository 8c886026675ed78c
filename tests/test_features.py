"""Feature specs: validation, derived columns and odd names."""

from __future__ import annotations

import pytest

from hearth.operators.features import FeatureSpec, column_status, preprocess


def spec(rows):
    return FeatureSpec.from_rows("t", rows)


# A made-up spec with odd column names (a leading digit, a dot).
BASE = [
    {"column_name": "k", "role": "key", "output_order": 3},
    {"column_name": "y", "role": "target", "output_order": 2},
    {"column_name": "1stFlr", "role": "numeric", "output_order": 1, "fill_rule": "mean"},
    {"column_name": "a.b", "role": "categorical", "output_order": 0, "fill_rule": "constant", "fill_value": "None"},
]


def test_missing_columns_are_all_named(spark):
    df = spark.createDataFrame([(1, 2)], "k int, y int")
    with pytest.raises(KeyError, match="1stFlr.*a.b|a.b.*1stFlr"):
        preprocess(df, spec(BASE))


def test_empty_frame_fails(spark):
    df = spark.createDataFrame([], "x int").drop("x")
    with pytest.raises(KeyError):
        preprocess(df, spec(BASE))


def test_odd_names_fill_and_order(spark):
    df = spark.createDataFrame(
        [(1, 10, "4", None), (2, 20, "NA", "x"), (3, None, " 8 ", None)], "k long, y long, `1stFlr` string, `a.b` string"
    )
    out = preprocess(df, spec(BASE))
    assert out.columns == ["a.b", "1stFlr", "y", "k"]
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [("None", 4.0, 10, "1"), ("None", 8.0, None, "3"), ("x", 6.0, 20, "2")]


def test_derived_column_listed_or_not(spark):
    df = spark.createDataFrame([(1, "2000"), (2, None), (3, "2010")], "k long, yr string")
    listed = spec([
        {"column_name": "k", "role": "key", "output_order": 1},
        {"column_name": "age", "role": "numeric", "output_order": 0, "derived_from": "yr"},
        {"column_name": "yr", "role": "source", "fill_rule": "median"},
    ])
    assert column_status(listed, df.columns) == {"k": "present", "age": "derived", "yr": "present"}
    ages = sorted(tuple(r) for r in preprocess(df, listed, as_of_year=2025).collect())
    assert ages == [(15.0, "3"), (20.0, "2"), (25.0, "1")]
    unlisted = spec([
        {"column_name": "k", "role": "key", "output_order": 0},
        {"column_name": "yr", "role": "source", "fill_rule": "median"},
    ])
    assert preprocess(df, unlisted).columns == ["k"]
