"""Snapshots, diffs and restores over change rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from hearth.operators import changes as C
from hearth.plans.history import _history
from hearth.sources.tables import read_table, record_columns


def bag(df, cols):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.select(*cols).collect())


def test_snapshot_before_first_version_is_empty(spark, sf0001):
    h = _history(spark, sf0001)
    assert C.snapshot(h, version=-1).count() == 0


def test_snapshot_steps_by_one_version(spark, sf0001):
    h = _history(spark, sf0001)
    cols = record_columns(h)
    for v in (3, 8):
        before = bag(C.snapshot(h, version=v), cols)
        step = h.where(F.col("_commit_version") == v + 1)
        add = bag(step.where(F.col("_change_type").isin("insert", "update_postimage")), cols)
        remove = bag(step.where(F.col("_change_type").isin("delete", "update_preimage")), cols)
        if not (remove - before - add):
            assert bag(C.snapshot(h, version=v + 1), cols) == before + add - remove


def test_diff_and_restore_laws(spark, sf0001):
    h = _history(spark, sf0001)
    cols = record_columns(h)
    bronze = read_table(spark, sf0001, "bronze_houses")
    old = bag(C.snapshot(h), cols)
    new = bag(bronze, cols)
    diff = C.diff_to_table(h, bronze)
    ins = bag(diff.where("_change_type = 'insert'"), cols)
    dels = bag(diff.where("_change_type = 'delete'"), cols)
    assert old + ins - dels == new
    target = bag(C.snapshot(h, version=8), cols)
    restore = C.restore_changes(h, bronze, 8)
    assert new - bag(restore.where("_change_type = 'delete'"), cols) + bag(
        restore.where("_change_type = 'insert'"), cols
    ) == target


def test_overwrite_feed_counts(spark, sf0001):
    h = _history(spark, sf0001)
    cols = record_columns(h)
    old = C.snapshot(h).select(*cols)
    new = read_table(spark, sf0001, "bronze_houses").select(*cols)
    feed = C.overwrite_feed(old, new, 12)
    kinds = Counter(r["_change_type"] for r in feed.collect())
    assert kinds == {"delete": old.count(), "insert": new.count()}


def test_replicate_spreads_large_counts(spark):
    from hearth.functions.rows import replicate

    df = spark.createDataFrame([("a", 250_003), ("b", 2), ("c", 0)], "k string, n long")
    out = replicate(df, "n", chunk=100_000)
    assert {r["k"]: r["count"] for r in out.groupBy("k").count().collect()} == {"a": 250_003, "b": 2}


def test_replicate_numbers_copies(spark):
    from hearth.functions.rows import replicate

    df = spark.createDataFrame([("a", 100_005), ("b", 3)], "k string, n long")
    out = replicate(df, "n", chunk=100_000, index_col="i")
    got = {r["k"]: (r["c"], r["lo"], r["hi"], r["d"]) for r in out.groupBy("k").agg(
        F.count("*").alias("c"), F.min("i").alias("lo"), F.max("i").alias("hi"), F.count_distinct("i").alias("d")
    ).collect()}
    assert got == {"a": (100_005, 1, 100_005, 100_005), "b": (3, 1, 3, 3)}


def test_global_rank_matches_a_sort(spark):
    from hearth.functions.rows import global_rank
    from hearth.session import run_dir

    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    ranked = global_rank(df, ["g", "k"], "r", run_dir(spark, "test_rank"))
    got = [(r["g"], r["k"]) for r in ranked.orderBy("r").collect()]
    assert got == sorted((r["g"], r["k"]) for r in df.collect())
    assert [r["r"] for r in ranked.orderBy("r").collect()] == list(range(1, 5001))
