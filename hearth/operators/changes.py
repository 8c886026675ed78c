"""Change rows of a keyed table and the snapshots they describe.

A history is a table of change rows: the record columns plus
``_change_type`` (insert, update_preimage, update_postimage, delete),
``_commit_version`` and ``_commit_timestamp``.  Inserts and post-images add
a row to the table, deletes and pre-images remove one.

Snapshots are multisets: a row's count at a cut-off is the signed sum of its
change rows up to the cut-off, floored at zero.  Every operator here works on
(row, count) pairs produced by one grouped aggregation, so repeated rows and
retried copies cost one aggregated row each, and copies are only expanded at
the very end (``replicate``).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.rows import replicate, signed_counts
from hearth.sources.tables import ADDING_CHANGES, KEY, REMOVING_CHANGES, record_columns

VERSION = "_commit_version"
TIMESTAMP = "_commit_timestamp"
CHANGE_TYPE = "_change_type"


def change_sign() -> Column:
    """+1 for rows that add to a snapshot, -1 for rows that remove, 0 otherwise."""
    t = F.col(CHANGE_TYPE)
    return F.when(t.isin(*ADDING_CHANGES), 1).when(t.isin(*REMOVING_CHANGES), -1).otherwise(0)


def _cols(cols: Sequence[str]) -> list[Column]:
    return [F.col(f"`{c}`") for c in cols]


def cut_history(
    history: DataFrame, version: int | None = None, until: _dt.datetime | str | None = None
) -> DataFrame:
    """Change rows up to a commit version and/or a commit time (both inclusive)."""
    h = history
    if version is not None:
        h = h.where(F.col(VERSION) <= F.lit(int(version)))
    if until is not None:
        h = h.where(F.col(TIMESTAMP) <= F.lit(until).cast("timestamp"))
    return h


def snapshot_counts(
    history: DataFrame, version: int | None = None, until: _dt.datetime | str | None = None
) -> DataFrame:
    """(record columns, _n): rows of the snapshot at the cut-off and their counts."""
    cols = record_columns(history)
    h = cut_history(history, version, until)
    counts = h.groupBy(*_cols(cols)).agg(F.sum(change_sign()).alias("_n"))
    return counts.where(F.col("_n") > 0)


def snapshot(
    history: DataFrame, version: int | None = None, until: _dt.datetime | str | None = None
) -> DataFrame:
    """The table as it stood at a version or time, one row per counted copy."""
    return replicate(snapshot_counts(history, version, until), "_n")


def latest_version(history: DataFrame) -> int | None:
    """Greatest commit version in a history (one scalar)."""
    return history.agg(F.max(VERSION)).first()[0]


def row_counts(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    return rows.groupBy(*_cols(cols)).agg(F.count(F.lit(1)).alias("_n"))


def multiset_changes(old_counts: DataFrame, new_counts: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows to insert and delete so that ``old`` becomes ``new``.

    Both inputs are (cols, _n).  For each distinct row, max(0, new - old)
    inserts and max(0, old - new) deletes; one aggregation, no join.
    """
    net = signed_counts(
        [(old_counts, -F.col("_n")), (new_counts, F.col("_n"))], cols, "_d"
    )
    inserts = replicate(net.where(F.col("_d") > 0), "_d").withColumn(CHANGE_TYPE, F.lit("insert"))
    deletes = replicate(
        net.where(F.col("_d") < 0).withColumn("_d", -F.col("_d")), "_d"
    ).withColumn(CHANGE_TYPE, F.lit("delete"))
    return inserts.unionByName(deletes)


def align(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``rows`` with exactly ``cols``: missing columns become typed nulls."""
    have = set(rows.columns)
    return rows.select(*[F.col(f"`{c}`") if c in have else F.lit(None).alias(c) for c in cols])


def diff_to_table(history: DataFrame, table: DataFrame, version: int | None = None) -> DataFrame:
    """Changes from the history's snapshot (default: latest version) to ``table``."""
    cols = record_columns(history)
    old = snapshot_counts(history, version)
    new = row_counts(align(table, cols), cols)
    return multiset_changes(old, new, cols)


def restore_changes(history: DataFrame, table: DataFrame, version: int) -> DataFrame:
    """Changes that turn ``table`` back into the history's snapshot at ``version``."""
    cols = record_columns(history)
    target = snapshot_counts(history, version)
    current = row_counts(align(table, cols), cols)
    return multiset_changes(current, target, cols)


def overwrite_feed(old_rows: DataFrame, new_rows: DataFrame, version: int) -> DataFrame:
    """An overwrite: a delete per old row and an insert per new row, no updates."""
    deletes = old_rows.withColumn(CHANGE_TYPE, F.lit("delete"))
    inserts = new_rows.withColumn(CHANGE_TYPE, F.lit("insert"))
    return deletes.unionByName(inserts, allowMissingColumns=True).withColumn(
        VERSION, F.lit(int(version)).cast("long")
    )


def versions_between(history: DataFrame, start: int, end: int) -> DataFrame:
    """Change rows of versions start..end (inclusive), as an incremental reader sees them."""
    return history.where((F.col(VERSION) >= F.lit(int(start))) & (F.col(VERSION) <= F.lit(int(end))))


def net_changes(history: DataFrame, start: int, end: int, key: str = KEY) -> DataFrame:
    """Net effect per key over versions start..end: its final rows, or a delete.

    The last version of each key in the range decides: a delete there gives
    net_type 'delete'; otherwise its distinct inserts and post-images give
    'upsert'.  Windows run per key over that key's change rows only.
    """
    cols = record_columns(history)
    h = versions_between(history, start, end).where(F.col(key).isNotNull())
    per_key = Window.partitionBy(key)
    last = h.withColumn("_last", F.max(VERSION).over(per_key)).where(F.col(VERSION) == F.col("_last"))
    last = last.withColumn(
        "_deleted", F.max((F.col(CHANGE_TYPE) == "delete").cast("int")).over(per_key)
    )
    deletes = last.where((F.col("_deleted") == 1) & (F.col(CHANGE_TYPE) == "delete")).select(
        *_cols(cols), F.lit("delete").alias("net_type"), F.col(VERSION)
    )
    upserts = last.where(
        (F.col("_deleted") == 0) & F.col(CHANGE_TYPE).isin("insert", "update_postimage")
    ).select(*_cols(cols), F.lit("upsert").alias("net_type"), F.col(VERSION))
    return deletes.unionByName(upserts).distinct()


def snapshot_sizes(history: DataFrame, key: str = KEY) -> DataFrame:
    """Rows, distinct keys and null-key rows of the snapshot at every version.

    Each distinct row's count only changes at versions with change rows for
    it, so the work is: per (row, version) net change; a running sum per row
    (a window bounded by the number of versions); the resulting change in
    rows and keys per version; and a running sum over the versions, which
    are commits (one row each), not data rows.
    """
    cols = record_columns(history)
    per = history.groupBy(*_cols(cols), F.col(VERSION)).agg(F.sum(change_sign()).alias("_d"))
    by_row = Window.partitionBy(*_cols(cols)).orderBy(VERSION)
    per = per.withColumn("_s", F.sum("_d").over(by_row.rowsBetween(Window.unboundedPreceding, 0)))
    per = per.withColumn("_p", F.coalesce(F.lag("_s").over(by_row), F.lit(0)))
    per = per.withColumn("_delta", F.greatest("_s", F.lit(0)) - F.greatest("_p", F.lit(0)))
    row_events = per.groupBy(VERSION).agg(
        F.sum("_delta").alias("_rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("_delta")).otherwise(0)).alias("_nulls"),
    )
    kv = per.where(F.col(key).isNotNull()).groupBy(key, VERSION).agg(F.sum("_delta").alias("_kd"))
    by_key = Window.partitionBy(key).orderBy(VERSION)
    kv = kv.withColumn("_kt", F.sum("_kd").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    kv = kv.withColumn("_kp", F.coalesce(F.lag("_kt").over(by_key), F.lit(0)))
    key_events = kv.groupBy(VERSION).agg(
        F.sum((F.col("_kt") > 0).cast("int") - (F.col("_kp") > 0).cast("int")).alias("_keys")
    )
    versions = history.select(VERSION).distinct()
    events = versions.join(row_events, VERSION, "left").join(key_events, VERSION, "left").fillna(0)
    # One row per commit: the running totals are summed on the driver.
    spark = history.sparkSession
    rows, n_rows, n_keys, n_nulls = [], 0, 0, 0
    for r in events.orderBy(VERSION).collect():
        n_rows, n_keys, n_nulls = n_rows + r["_rows"], n_keys + r["_keys"], n_nulls + r["_nulls"]
        rows.append((r[VERSION], n_rows, n_keys, n_nulls))
    return spark.createDataFrame(
        rows, f"{VERSION} long, n_rows long, n_keys long, n_null_key_rows long"
    )
