"""Exact-size seeded sampling and splitting."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hearth.operators.sampling import sample_exact, split_exact


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("n,expected", [(0, 0), (1, 0), (5, 0), (15, 2), (25, 2), (35, 4), (100, 10)])
def test_sample_size_rounds_half_to_even(spark, n, expected):
    df = spark.range(n).withColumnRenamed("id", "a")
    assert sample_exact(df, 0.1, 42).count() == expected


def test_twenty_percent_of_hundred(spark):
    df = spark.range(100).withColumnRenamed("id", "a")
    assert sample_exact(df, 0.2, 42).count() == 20


def test_sample_is_sub_multiset_and_stable_under_partitioning(spark):
    base = spark.range(1000).select((F.col("id") % 37).alias("a"), (F.col("id") % 5).alias("b"))
    first = rows(sample_exact(base, 0.3, 7))
    again = rows(sample_exact(base.repartition(13), 0.3, 7))
    shuffled = rows(sample_exact(base.orderBy(F.rand(3)).coalesce(2), 0.3, 7))
    assert first == again == shuffled
    assert sum(first.values()) == 300
    assert not (first - rows(base))


def test_identical_rows_are_separate_rows(spark):
    df = spark.createDataFrame([(1,)] * 30 + [(2,)] * 10, "a int")
    out = sample_exact(df, 0.5, 42)
    assert out.count() == 20
    got = rows(out)
    assert got[(1,)] <= 30 and got[(2,)] <= 10


def test_seed_changes_choice(spark):
    df = spark.range(500).withColumnRenamed("id", "a")
    assert rows(sample_exact(df, 0.1, 1)) != rows(sample_exact(df, 0.1, 2))


def test_grouped_sample_is_exact_per_group(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    out = sample_exact(df, 0.1, 42, group_cols=["g"])
    sizes = {r["g"]: r["count"] for r in out.groupBy("g").count().collect()}
    assert sizes == {0: 33, 1: 33, 2: 33}


@pytest.mark.parametrize("n,test_size,expected", [(100, 0.2, 20), (100, 0.07, 8), (15, 0.2, 3), (10, 3, 3)])
def test_split_sizes(spark, n, test_size, expected):
    df = spark.range(n).withColumnRenamed("id", "a")
    out = split_exact(df, test_size, 42)
    sizes = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert sizes == {"test": expected, "train": n - expected}


def test_split_is_a_partition_of_the_rows(spark):
    df = spark.createDataFrame([(i % 7, "x" if i % 3 else None) for i in range(200)], "a int, b string")
    out = split_exact(df, 0.25, 42)
    assert rows(out.drop("split")) == rows(df)
    again = split_exact(df.repartition(9), 0.25, 42)
    assert rows(out) == rows(again)


@pytest.mark.parametrize("n,test_size", [(1, 0.2), (2, 0.99), (5, 5), (4, 0)])
def test_split_fails_when_a_side_is_empty(spark, n, test_size):
    df = spark.range(n)
    with pytest.raises(ValueError):
        split_exact(df, test_size, 42)


def test_choosing_rows_shuffles_only_the_boundary_bucket(spark):
    # Made-up rows with a hot group of copies; a null group is sampled like any other.
    df = spark.range(4000).select(F.when(F.col("id") % 4 > 0, F.col("id") % 4).alias("g"), (F.col("id") % 9).alias("v"))
    sizes = {r["g"]: r["count"] for r in sample_exact(df, 0.25, 42, group_cols=["g"]).groupBy("g").count().collect()}
    assert sizes == {None: 250, 1: 250, 2: 250, 3: 250}
    elsewhere = split_exact(df, 0.5, 42)._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "shiftright" in elsewhere
    assert not any(step in elsewhere for step in ("Aggregate", "Window", "Repartition", "Join"))
