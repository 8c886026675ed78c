"""Replacing a catalog table records the replacement as change rows."""

from __future__ import annotations

from collections import Counter

from hearth.session import run_dir
from hearth.sources.catalog import Namespace, read_changes, replace_table


def test_replacement_is_deletes_and_inserts(spark):
    ns = Namespace("test", "catalog_" + run_dir(spark, "x").rsplit("_", 1)[-1])
    # Made-up rows for the test.
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c"), (3, "c")], "id long, v string")
    fq = replace_table(spark, first, ns, "t")
    replace_table(spark, second, ns, "t")
    assert sorted(tuple(r) for r in spark.table(fq).collect()) == [(2, "b"), (3, "c"), (3, "c")]
    kinds = Counter((r["_commit_version"], r["_change_type"]) for r in read_changes(spark, ns, "t").collect())
    assert kinds == {(0, "insert"): 2, (1, "delete"): 2, (1, "insert"): 3}
    # The catalog may have lost the table; its old rows are still recorded as deletes.
    spark.sql(f"DROP TABLE {fq}")
    wider = spark.createDataFrame([(4, "d", 1)], "id long, v string, w int")
    replace_table(spark, wider, ns, "t")
    assert [tuple(r) for r in spark.table(fq).collect()] == [(4, "d", 1)]
    last = read_changes(spark, ns, "t").where("_commit_version = 2").collect()
    assert Counter((r["_change_type"], r["id"]) for r in last) == {("delete", 2): 1, ("delete", 3): 2, ("insert", 4): 1}
