"""Keyed upserts, their change rows, and replaying many loads at once."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hearth.operators.merge import AmbiguousMatchError, insert_new_keys, replay_loads, upsert

# Rows in these tests are made up: small keys, prices and notes.
SCHEMA = "house_id long, price long, note string"


def _plain(v):
    return "NaN" if isinstance(v, float) and v != v else v


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(_plain(v) for v in r) for r in df.select(*cols).collect())


def test_matched_rows_take_source_values_including_nulls(spark):
    target = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (None, 30, "c")], SCHEMA)
    source = spark.createDataFrame([(1, None, "a2"), (3, 40, None), (None, 50, "n")], SCHEMA)
    res = upsert(target, source)
    assert bag(res.table) == Counter(
        [(1, None, "a2"), (2, 20, "b"), (None, 30, "c"), (3, 40, None), (None, 50, "n")]
    )
    kinds = Counter(r["_change_type"] for r in res.changes.collect())
    assert kinds == {"update_preimage": 1, "update_postimage": 1, "insert": 2}


def test_unchanged_match_still_updates(spark):
    target = spark.createDataFrame([(1, 10, "a")], SCHEMA)
    res = upsert(target, target)
    assert bag(res.changes, ["_change_type"]) == Counter([("update_preimage",), ("update_postimage",)])


def test_two_source_rows_for_one_target_row_fail(spark):
    target = spark.createDataFrame([(1, 10, "a")], SCHEMA)
    source = spark.createDataFrame([(1, 11, "x"), (1, 12, "y")], SCHEMA)
    with pytest.raises(Exception, match="several source rows"):
        upsert(target, source).table.select("*").count()


def test_several_new_rows_with_one_key_are_all_inserted(spark):
    target = spark.createDataFrame([(1, 10, "a")], SCHEMA)
    source = spark.createDataFrame([(5, 11, "x"), (5, 12, "y")], SCHEMA)
    assert upsert(target, source).table.count() == 3


def test_two_target_rows_with_one_key_are_both_updated(spark):
    target = spark.createDataFrame([(1, 10, "a"), (1, 10, "a")], SCHEMA)
    source = spark.createDataFrame([(1, 99, "z")], SCHEMA)
    assert bag(upsert(target, source).table) == Counter([(1, 99, "z"), (1, 99, "z")])


def test_schema_grows_and_target_only_columns_stay(spark):
    target = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], SCHEMA)
    source = spark.createDataFrame([(1, 7), (3, 8)], "house_id long, area int")
    res = upsert(target, source)
    assert res.table.columns == ["house_id", "price", "note", "area"]
    assert bag(res.table) == Counter([(1, 10, "a", 7), (2, 20, "b", None), (3, None, None, 8)])


def test_empty_sides(spark):
    empty = spark.createDataFrame([], SCHEMA)
    rows = spark.createDataFrame([(1, 10, "a"), (None, 1, "n")], SCHEMA)
    assert bag(upsert(empty, rows).table) == bag(rows)
    assert bag(upsert(rows, empty).table) == bag(rows)


def test_insert_new_keys_only(spark):
    target = spark.createDataFrame([(1, 10, "a")], SCHEMA)
    source = spark.createDataFrame([(1, 11, "x"), (2, 12, "y"), (None, 13, "z")], SCHEMA)
    assert bag(insert_new_keys(target, source)) == Counter([(2, 12, "y"), (None, 13, "z")])


def sequential(spark, batches, versions):
    """Brute force: create from the first batch, then upsert batch after batch."""
    table, changes = None, []
    for v in versions:
        src = batches.where(F.col("_commit_version") == v).drop("_commit_version", "_commit_timestamp").distinct()
        if table is None:
            table = src
            step = src.withColumn("_change_type", F.lit("insert"))
        else:
            res = upsert(table, src)
            table, step = res.table, res.changes
        changes.append(step.withColumn("_commit_version", F.lit(v).cast("long")))
        table = spark.createDataFrame(table.collect(), table.schema)
    feed = changes[0]
    for c in changes[1:]:
        feed = feed.unionByName(c)
    return table, feed


def test_replay_equals_sequential_loads_on_small_batches(spark):
    data = [
        (0, 1, 10, "a"), (0, 2, 20, "b"), (0, 2, 21, "b2"), (0, None, 1, "n"), (0, None, 1, "n"),
        (1, 1, 11, "a"), (1, 3, 30, "c"), (1, None, 1, "n"),
        (2, 2, 22, "b"), (2, 1, 11, "a"), (2, 4, None, None),
        (3, 3, 31, "c"),
    ]
    batches = spark.createDataFrame(data, "_commit_version long, house_id long, price long, note string").withColumn(
        "_commit_timestamp", F.current_timestamp()
    )
    table, feed = sequential(spark, batches, [0, 1, 2, 3])
    res = replay_loads(batches)
    assert bag(res.table) == bag(table)
    cols = ["house_id", "price", "note", "_change_type", "_commit_version"]
    assert bag(res.changes, cols) == bag(feed, cols)


def test_replay_rejects_two_rows_for_a_known_key(spark):
    data = [(0, 1, 10, "a"), (1, 1, 11, "x"), (1, 1, 12, "y")]
    batches = spark.createDataFrame(data, "_commit_version long, house_id long, price long, note string").withColumn(
        "_commit_timestamp", F.current_timestamp()
    )
    with pytest.raises(AmbiguousMatchError):
        replay_loads(batches)
