"""Exact medians and means."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from hearth.operators import stats
from hearth.operators.stats import exact_medians, means


def medians(df, cols, groups=()):
    return {
        (tuple(r[g] for g in groups), r["column_name"]): (r["n_values"], r["median"])
        for r in exact_medians(df, cols, groups).collect()
    }


def test_median_of_one_to_four_is_two_and_a_half(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    assert medians(df, ["v"]) == {((), "v"): (4, 2.5)}


def test_nan_and_text_are_missing(spark):
    df = spark.createDataFrame(
        [(1.0, "1"), (float("nan"), "NA"), (5.0, " 5 "), (3.0, "x")], "d double, t string"
    )
    got = medians(df, ["d", "t"])
    assert got[((), "d")] == (3, 3.0)
    assert got[((), "t")] == (2, 3.0)


def test_all_null_column_gives_no_value(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    assert medians(df, ["v"]) == {}
    assert means(df, ["v"]).count() == 0


def test_grouped_medians_with_null_group_and_hot_group(spark):
    rng = random.Random(5)
    data = [("hot", float(rng.randint(0, 10_000))) for _ in range(20_000)]
    data += [(None, float(v)) for v in (3, 1, 2)] + [("small", 7.0), ("small", 8.0)]
    df = spark.createDataFrame(data, "g string, v double").repartition(7)
    got = medians(df, ["v"], ["g"])
    hot = [v for g, v in data if g == "hot"]
    assert got[(("hot",), "v")] == (len(hot), statistics.median(hot))
    assert got[((None,), "v")] == (3, 2.0)
    assert got[(("small",), "v")] == (2, 7.5)


def test_many_distinct_values_match_statistics_median(spark):
    rng = random.Random(11)
    values = [rng.uniform(-1e6, 1e6) for _ in range(30_001)] + [5.0] * 3000
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(8)
    got = medians(df, ["v"])
    assert got[((), "v")] == (len(values), statistics.median(values))


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_crowded_middles_are_narrowed_down(spark, monkeypatch, groups):
    monkeypatch.setattr(stats, "WINDOW_HALF_WIDTH", 0.4)
    monkeypatch.setattr(stats, "MOST_VALUES", 30)
    monkeypatch.setattr(stats, "CUTS", 8)
    rng = random.Random(12)
    data = [(g, rng.choice([rng.gauss(0, 100), 7.0])) for g in ("a", "a", "a", None) for _ in range(2_001)] + [("few", 1.0), ("few", 4.0)]
    got = medians(spark.createDataFrame(data, "g string, v double").repartition(5), ["v"], groups)
    for group in {g for g, _ in data} if groups else {None}:
        values = [v for g, v in data if not groups or g == group]
        assert got[((group,) if groups else (), "v")] == (len(values), statistics.median(values))


def test_mean_ignores_missing(spark):
    df = spark.createDataFrame([("1",), ("3",), ("NA",), (None,)], "t string")
    row = means(df, ["t"]).where(F.col("column_name") == "t").first()
    assert (row["n_values"], row["mean"]) == (2, 2.0)
