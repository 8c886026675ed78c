"""Lenient number parsing and missing tokens."""

from __future__ import annotations

import math

import pytest

from hearth.functions.numbers import MISSING_TOKENS, is_missing, nan_to_null, parse_number

PARSES = {"12": 12.0, " 12 ": 12.0, "76.0": 76.0, "1e3": 1000.0, "7.1e1": 71.0, "197.9e1": 1979.0,
          "-3": -3.0, "+4.5": 4.5, ".5": 0.5, "inf": math.inf, "-Infinity": -math.inf}
NULLS = ["", "NA", "NaN", "1d", "1f", "1,000", "1_000", "0x10", "12d", "7f", "bad", "None", "n/a", " ", "1e", "--1"]


def test_parse_number(spark):
    cases = list(PARSES) + NULLS + [None]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_number("t").alias("v")).collect()}
    for text, value in PARSES.items():
        assert got[text] == value, text
    for text in NULLS + [None]:
        assert got[text] is None, text


def test_missing_tokens_are_exact(spark):
    df = spark.createDataFrame([(t,) for t in MISSING_TOKENS] + [(" NA",), ("na",), ("x",)], "t string")
    flags = {r["t"]: r["m"] for r in df.select("t", is_missing("t").alias("m")).collect()}
    assert all(flags[t] for t in MISSING_TOKENS)
    assert not flags[" NA"] and not flags["na"] and not flags["x"]


@pytest.mark.parametrize("value", [float("nan"), None])
def test_nan_becomes_null(spark, value):
    df = spark.createDataFrame([(value,)], "d double")
    assert df.select(nan_to_null("d")).first()[0] is None
