"""Merges with choices, copies that follow a log, and named tables; all rows are made up."""

from __future__ import annotations

import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from hearth.operators.merge import merge_rows
from hearth.plans import features, upkeep
from hearth.plans.named import NamedTable
from hearth.sources.catalog import Namespace
from hearth.sources.tables import KEY, read_table, record_columns
from tests.compare import rows_of_spark

SCHEMA = "house_id long, price double, note string"
NAN = float("nan")


def _kinds(rows) -> Counter:
    return Counter(("NaN" if r["price"] != r["price"] else r["price"], r["_change_type"]) for r in rows.collect())


def test_only_real_changes_are_recorded(spark):
    target = spark.createDataFrame([(1, NAN, None), (1, 2.0, None), (2, 3.0, "x"), (3, 4.0, "y"), (None, 5.0, "z")], SCHEMA)
    source = spark.createDataFrame([(1, NAN, None), (2, 3.0, "x"), (4, 6.0, "w")], SCHEMA)
    table = Counter([("NaN", "current"), ("NaN", "current"), (3.0, "current")])
    update = Counter([(2.0, "update_preimage"), ("NaN", "update_postimage")])
    left = Counter([(4.0, "current"), (5.0, "current")])
    added = Counter([(6.0, "current"), (6.0, "insert")])
    gone = Counter([(4.0, "delete"), (5.0, "delete")])
    assert _kinds(merge_rows(target, source)) == table + update + left
    assert _kinds(merge_rows(target, source, insert=True, delete=True)) == table + update + added + gone
    assert _kinds(merge_rows(target, source, when=lambda old, new: old["price"] < 0)) == table - Counter([("NaN", "current")]) + left + Counter([(2.0, "current")])


def test_columns_of_one_side_only(spark):
    target = spark.createDataFrame([(1, 2.0, "a"), (2, 3.0, "b")], SCHEMA)
    source = spark.createDataFrame([(1, "s")], "house_id long, seller string")
    merged = merge_rows(target, source, insert=True).where("_change_type = 'current'").drop("_change_type")
    assert sorted(tuple(r) for r in merged.collect()) == [(1, 2.0, "a", "s"), (2, 3.0, "b", None)]


def _again(spark, tables, changed, tmp_path, job):
    """The job once more, over tables whose keyed table is what it returned."""
    for name in ("landed_houses", "provider_rows"):
        read_table(spark, tables, name).write.parquet(f"{tmp_path}/{name}.parquet")
    changed.write.parquet(f"{tmp_path}/bronze_houses.parquet")
    return job(spark, str(tmp_path))


@pytest.mark.parametrize("job", [upkeep.update_known_houses, upkeep.backfill_added_column])
def test_a_second_run_changes_nothing(spark, odd, tmp_path, job):
    before = read_table(spark, odd, "bronze_houses")
    first = job(spark, odd)
    assert first.count() == before.count() and rows_of_spark(first) != rows_of_spark(before)
    assert rows_of_spark(_again(spark, odd, first, tmp_path, job)) == rows_of_spark(first)


def test_a_mirrored_table_is_in_line(spark, odd, tmp_path):
    extracts = read_table(spark, odd, "provider_rows")
    mirrored = extracts.groupBy(KEY).agg(F.max_by(F.struct(*record_columns(extracts)), F.struct(*upkeep.EXTRACT_ORDER)).alias("r"))
    table = mirrored.dropna(subset=[KEY]).select("r.*")
    assert _again(spark, odd, table, tmp_path, upkeep.mirror_provider_extracts).count() == 0


LOG = SCHEMA + ", _change_type string, _commit_version long"


def _replayed(start, log):
    """Commit by commit, never below zero copies."""
    copies = Counter(start)
    for version in sorted({r[-1] for r in log}):
        step = Counter()
        for *row, kind, v in log:
            if v == version:
                step[tuple(row)] += 1 if kind in ("insert", "update_postimage") else -1
        for row, n in step.items():
            copies[row] = max(0, copies[row] + n)
    return +copies


def _environment() -> dict[str, Namespace]:
    return {"test": Namespace("test", f"t{uuid.uuid4().hex[:10]}")}


def test_values_that_do_not_fit_the_table_fail(spark):
    table = NamedTable(spark, "numbers", "k", "test", _environment())
    table.load(spark.createDataFrame([(1, 7)], "k long, n long"))
    table.load(spark.createDataFrame([(1, 8.0)], "k long, n double"))
    with pytest.raises(ValueError, match="'n': 1"):
        table.load(spark.createDataFrame([(1, 8.5), (2, 9.0)], "k long, n double"))
    assert [tuple(r) for r in spark.table(table.qualified_name).collect()] == [(1, 8)]


def test_training_sets_from_a_named_table(spark, sf0001):
    env = _environment()
    table = NamedTable(spark, "raw", KEY, "test", env)
    rows = read_table(spark, sf0001, "bronze_houses").dropna(subset=[KEY]).dropDuplicates([KEY])
    table.load(rows)
    out = features.prepare_training_sets(spark, sf0001, namespace=env["test"], raw_table=table.qualified_name)
    assert out.count() == rows.count()
