"""Restartable streams: history copy and landing ingest."""

from __future__ import annotations

from collections import Counter

from hearth.session import run_dir
from hearth.streaming.history import append_changes, read_history

# Change rows here are made up for the test.
SCHEMA = "house_id long, price long, _change_type string, _commit_version long"


def test_history_copy_restarts_without_duplicates_and_grows_columns(spark):
    root = run_dir(spark, "test_history")
    src, sink, ckpt = f"{root}/changes", f"{root}/history", f"{root}/ckpt"
    first = spark.createDataFrame([(1, 10, "insert", 0), (1, 10, "insert", 0), (2, 20, "insert", 0)], SCHEMA)
    first.write.parquet(f"{src}/v0")
    append_changes(spark, src, sink, ckpt, first.schema)
    append_changes(spark, src, sink, ckpt, first.schema)
    wider = spark.createDataFrame(
        [(1, 10, "update_preimage", 1, None), (1, 11, "update_postimage", 1, 7)],
        SCHEMA + ", area int",
    )
    wider.write.parquet(f"{src}/v1")
    append_changes(spark, src, sink, ckpt, wider.schema)
    append_changes(spark, src, sink, ckpt, wider.schema)
    got = Counter(tuple(r) for r in read_history(spark, sink, wider.columns).collect())
    assert got == Counter(
        [(1, 10, "insert", 0, None), (1, 10, "insert", 0, None), (2, 20, "insert", 0, None),
         (1, 10, "update_preimage", 1, None), (1, 11, "update_postimage", 1, 7)]
    )
    assert dict(read_history(spark, sink).dtypes)["_commit_version"] == "bigint"
