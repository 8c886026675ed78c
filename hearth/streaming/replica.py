"""A copy of a keyed table, kept up to date from the table's change log.

A stream lands the log's rows in the copy's own folder, each exactly once, and stops
when it has caught up.  Then the commits are applied in version order: a commit adds
to and takes from the number of copies of each distinct row, never below zero.

Work follows what is new: the commits after the last snapshot are applied to it.  Log
rows of an earlier commit may still come late; then an earlier snapshot, one that none
of the late rows concern, is taken up again.  So the copy doesn't depend on how the log
is spread over files and runs, and a stop at any point does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.rows import replicate
from hearth.operators.changes import VERSION, change_sign, row_counts
from hearth.sources.keyed import KeyedTable
from hearth.sources.tables import record_columns
from hearth.streaming.sinks import write_batch_once


def apply_commits(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """``rows`` after the commits in ``changes``, applied in version order."""
    cols = [F.col(f"`{c}`") for c in rows.columns]
    start = row_counts(rows, rows.columns).withColumn(VERSION, F.lit(-1).cast("long"))
    steps = changes.groupBy(*cols, VERSION).agg(F.sum(change_sign()).alias("_n")).unionByName(start)
    # A row has one step for each commit that concerns it.
    per_row = steps.groupBy(*cols).agg(F.array_sort(F.collect_list(F.struct(VERSION, "_n"))).alias("_steps"))
    n = F.aggregate("_steps", F.lit(0).cast("long"), lambda n, step: F.greatest(n + step["_n"], F.lit(0)))
    return replicate(per_row.select(*cols, n.alias("_copies")), "_copies")


def _land(spark: SparkSession, log_dir: str, inbox: str, checkpoint: str, schema: T.StructType, glob: str | None) -> None:
    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, inbox, batch_id)

    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    query = (
        reader.parquet(log_dir)
        .writeStream.foreachBatch(save)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def follow_log(
    table: KeyedTable, start: DataFrame, log_dir: str, schema: T.StructType, file_glob: str | None = None
) -> int | None:
    """Bring ``table`` up to the last commit in the log; returns its new version, or None with nothing new.

    ``start`` holds the record rows just before the log's first commit; it is only read
    when the copy begins.  Rows are compared on all its columns.
    """
    spark, inbox = table.spark, f"{table.root}/log"
    if table.version() is None:
        table.snapshot(start, tag="-1 -1")
    _land(spark, log_dir, inbox, f"{table.root}/log_checkpoint", schema, file_glob)
    landed = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(inbox)
    # One row for each micro-batch: its earliest and latest commit.
    spans = landed.groupBy("batch_id").agg(F.min(VERSION).alias("first"), F.max(VERSION).alias("last")).collect()
    newest_batch = max((s["batch_id"] for s in spans), default=-1)
    # A snapshot's tag names the last commit and the last micro-batch that it holds.
    for snapshot in reversed(table.commits()):
        commit, batch = map(int, snapshot["tag"].split())
        if batch == newest_batch:
            return None
        if all(s["first"] > commit for s in spans if s["batch_id"] > batch):
            break
    rows = table.read(snapshot["version"])
    new = landed.where(F.col(VERSION) > commit).select(*record_columns(rows), "_change_type", VERSION)
    return table.snapshot(apply_commits(rows, new), tag=f"{max(s['last'] for s in spans)} {newest_batch}")
