"""Jobs over the history of the keyed raw table (``house_history``)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import changes as C
from hearth.operators import history as H
from hearth.operators.features import FeatureSpec, preprocess
from hearth.plans import sql_parts as _sql
from hearth.session import run_dir
from hearth.sources.keyed import KeyedTable
from hearth.sources.tables import read_table, record_columns, table_path
from hearth.streaming.keyed import copy_changes
from hearth.streaming.sinks import read_batches

DEFAULT_VERSION = 8
DEFAULT_TIME = _dt.datetime(2025, 6, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)
RANGE_START, RANGE_END = 3, 7


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "house_history")


def snapshot_as_of(spark: SparkSession, tables_dir: str, version: int = DEFAULT_VERSION) -> DataFrame:
    """The keyed raw table as it stood at a commit version."""
    h = _history(spark, tables_dir)
    return C.snapshot(h, version=version).select(*record_columns(h))


def snapshot_at_time(
    spark: SparkSession, tables_dir: str, until: _dt.datetime | str = DEFAULT_TIME
) -> DataFrame:
    """The keyed raw table as it stood at a time (UTC)."""
    h = _history(spark, tables_dir)
    return C.snapshot(h, until=until).select(*record_columns(h))


def replay_all_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, keys and null-key rows of the snapshot at every recorded version."""
    return C.snapshot_sizes(_history(spark, tables_dir))


def diff_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows added and removed between the last recorded snapshot and the table now."""
    h = _history(spark, tables_dir)
    bronze = read_table(spark, tables_dir, "bronze_houses")
    return C.diff_to_table(h, bronze).select(*record_columns(h), C.CHANGE_TYPE)


def restore_version_changes(
    spark: SparkSession, tables_dir: str, version: int = DEFAULT_VERSION
) -> DataFrame:
    """Restore the keyed table to version ``version``; returns the change rows, as its history holds them.

    The restored rows become a new version of the table, whose change rows are
    then appended to the history.
    """
    h = _history(spark, tables_dir)
    cols = [*record_columns(h), C.CHANGE_TYPE]
    root = run_dir(spark, "restore_version")
    table = KeyedTable(spark, f"{root}/table")
    table.adopt(table_path(tables_dir, "bronze_houses"))
    changes = C.restore_changes(h, table.read(), version).select(*cols)
    table.replace(C.snapshot(h, version=version).select(*record_columns(h)), changes)
    copy_changes(table, f"{root}/history", f"{root}/checkpoint")
    return read_batches(spark, f"{root}/history").select(*cols)


def overwrite_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows of overwriting the last recorded snapshot with the table now."""
    h = _history(spark, tables_dir)
    cols = record_columns(h)
    version = C.latest_version(h)
    old = C.snapshot(h, version).select(*cols)
    new = C.align(read_table(spark, tables_dir, "bronze_houses"), cols)
    feed = C.overwrite_feed(old, new, (version if version is not None else -1) + 1)
    return feed.select(*cols, C.CHANGE_TYPE, C.VERSION)


def change_rows_between_versions(
    spark: SparkSession, tables_dir: str, start: int = RANGE_START, end: int = RANGE_END
) -> DataFrame:
    """Change rows of versions start..end, inclusive."""
    return C.versions_between(_history(spark, tables_dir), start, end)


def net_changes_between_versions(
    spark: SparkSession, tables_dir: str, start: int = RANGE_START, end: int = RANGE_END
) -> DataFrame:
    """Net effect per house over versions start..end."""
    return C.net_changes(_history(spark, tables_dir), start, end)


def features_as_of_version(
    spark: SparkSession, tables_dir: str, version: int = DEFAULT_VERSION, spec_name: str = "price_features_v1"
) -> DataFrame:
    """Training features rebuilt from the snapshot at a version (statistics from it too)."""
    spec = FeatureSpec.from_table(read_table(spark, tables_dir, "feature_roles"), spec_name)
    h = _history(spark, tables_dir)
    rows = C.snapshot(h, version=version).select(*record_columns(h))
    return preprocess(rows, spec)


def sale_price_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every update that changed a house's sale price: old and new price per version.

    Built from update pre-image and post-image pairs (identical change rows
    once; keys with exactly one pair in a version), the price history a
    pricing analyst reads next to the features.
    """
    return H.price_changes(_history(spark, tables_dir))


def history_version_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit time and change-row counts per version."""
    return H.version_summary(_history(spark, tables_dir))


def history_duplicate_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions whose change rows were appended more than once."""
    return H.duplicate_versions(_history(spark, tables_dir))


def history_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of the keyed table whose change rows are not, or not all, in the history yet."""
    return H.pending_versions(read_table(spark, tables_dir, "bronze_change_log"), _history(spark, tables_dir))


def house_validity_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state of a house's record with the commits from which and until which it held."""
    return H.validity_periods(_history(spark, tables_dir))


def column_first_seen_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First version holding a value, per record column."""
    return H.first_seen_versions(_history(spark, tables_dir))


def key_revision_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each house's life in the history."""
    return H.key_timeline(_history(spark, tables_dir))


def changed_columns_per_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version and column, update pairs that changed the column."""
    return H.changed_columns(_history(spark, tables_dir))



# Reference SQL (DuckDB, tables as views by name) stating what the jobs return.

SNAPSHOT_AS_OF_SQL = _sql.snapshot(f"_commit_version <= {DEFAULT_VERSION}")

SNAPSHOT_AT_TIME_SQL = _sql.snapshot("_commit_timestamp <= TIMESTAMPTZ '2025-06-01 00:00:00+00'")

REPLAY_ALL_SNAPSHOTS_SQL = f"""
WITH v AS (SELECT DISTINCT _commit_version AS v FROM house_history),
c AS (
  SELECT v.v, {', '.join('h.' + c for c in _sql.RECORD_COLUMNS)}, sum({_sql.SIGN_SQL.replace('_change_type', 'h._change_type')}) AS n
  FROM v JOIN house_history h ON h._commit_version <= v.v
  GROUP BY ALL
)
SELECT v AS _commit_version,
  CAST(coalesce(sum(CASE WHEN n > 0 THEN n ELSE 0 END), 0) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT CASE WHEN n > 0 THEN house_id END) AS BIGINT) AS n_keys,
  CAST(coalesce(sum(CASE WHEN n > 0 AND house_id IS NULL THEN n ELSE 0 END), 0) AS BIGINT) AS n_null_key_rows
FROM c GROUP BY v
"""

DIFF_SNAPSHOTS_SQL = _sql.multiset_changes(_sql.latest_snapshot(), f"SELECT {_sql.COLS} FROM bronze_houses")

RESTORE_VERSION_CHANGES_SQL = _sql.multiset_changes(
    f"SELECT {_sql.COLS} FROM bronze_houses", _sql.snapshot(f"_commit_version <= {DEFAULT_VERSION}")
)

OVERWRITE_CHANGE_FEED_SQL = f"""
SELECT {_sql.COLS}, 'delete' AS _change_type, (SELECT max(_commit_version) + 1 FROM house_history) AS _commit_version
FROM ({_sql.latest_snapshot()})
UNION ALL
SELECT {_sql.COLS}, 'insert', (SELECT max(_commit_version) + 1 FROM house_history) FROM bronze_houses
"""

CHANGE_ROWS_BETWEEN_VERSIONS_SQL = f"""
SELECT * FROM house_history WHERE _commit_version BETWEEN {RANGE_START} AND {RANGE_END}
"""

NET_CHANGES_BETWEEN_VERSIONS_SQL = f"""
WITH r AS (SELECT * FROM house_history
           WHERE _commit_version BETWEEN {RANGE_START} AND {RANGE_END} AND house_id IS NOT NULL),
l AS (SELECT house_id, max(_commit_version) AS v FROM r GROUP BY house_id),
last AS (SELECT r.* FROM r JOIN l ON r.house_id = l.house_id AND r._commit_version = l.v),
d AS (SELECT DISTINCT house_id FROM last WHERE _change_type = 'delete')
SELECT DISTINCT {_sql.COLS}, 'delete' AS net_type, _commit_version FROM last
WHERE _change_type = 'delete'
UNION
SELECT DISTINCT {_sql.COLS}, 'upsert', _commit_version FROM last
WHERE _change_type IN ('insert', 'update_postimage') AND house_id NOT IN (SELECT house_id FROM d)
"""

FEATURES_AS_OF_VERSION_SQL = _sql.preprocess(_sql.snapshot(f"_commit_version <= {DEFAULT_VERSION}"))

HISTORY_VERSION_SUMMARY_SQL = """
SELECT _commit_version, max(_commit_timestamp) AS _commit_timestamp,
  count(*) FILTER (WHERE _change_type = 'insert') AS inserts,
  count(*) FILTER (WHERE _change_type = 'update_preimage') AS update_preimages,
  count(*) FILTER (WHERE _change_type = 'update_postimage') AS update_postimages,
  count(*) FILTER (WHERE _change_type = 'delete') AS deletes
FROM house_history GROUP BY _commit_version
"""

HISTORY_DUPLICATE_VERSIONS_SQL = """
WITH c AS (SELECT *, count(*) AS n FROM house_history GROUP BY ALL)
SELECT _commit_version, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows,
       bool_and(n % 2 = 0) AS all_even
FROM c GROUP BY _commit_version
"""

_LAG_ROW = ", ".join([*_sql.RECORD_COLUMNS, "_change_type"])
HISTORY_LAG_SQL = f"""
WITH b AS (
  SELECT _commit_version, {_LAG_ROW}, sum(here) AS n, sum(1 - here) AS copied, max(t) AS t FROM (
    SELECT _commit_version, {_LAG_ROW}, _commit_timestamp AS t, 1 AS here FROM bronze_change_log
    UNION ALL SELECT _commit_version, {_LAG_ROW}, NULL, 0 FROM house_history)
  GROUP BY ALL)
SELECT _commit_version, max(t) AS _commit_timestamp, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(sum(greatest(n - copied, 0)) AS BIGINT) AS n_pending
FROM b GROUP BY 1 HAVING sum(greatest(n - copied, 0)) > 0
"""

COLUMN_FIRST_SEEN_VERSION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min(_commit_version) FILTER (WHERE {c} IS NOT NULL"
    + (f" AND NOT isnan({c})" if c == "mas_vnr_area" else "")
    + f") AS first_version, count(*) FILTER (WHERE {c} IS NOT NULL"
    + (f" AND NOT isnan({c})" if c == "mas_vnr_area" else "")
    + ") AS n_rows_with_value FROM house_history"
    for c in _sql.RECORD_COLUMNS
)

KEY_REVISION_TIMELINE_SQL = """
SELECT house_id,
  min(_commit_version) FILTER (WHERE _change_type = 'insert') AS first_insert_version,
  max(_commit_version) AS last_version,
  count(DISTINCT _commit_version) FILTER (WHERE _change_type = 'update_postimage') AS update_versions,
  count(*) AS n_change_rows,
  coalesce(max(_commit_version) FILTER (WHERE _change_type = 'delete')
           >= max(_commit_version) FILTER (WHERE _change_type = 'insert'), false) AS deleted
FROM house_history WHERE house_id IS NOT NULL GROUP BY house_id
"""

CHANGED_COLUMNS_PER_UPDATE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM house_history WHERE house_id IS NOT NULL),
k AS (SELECT _commit_version, house_id FROM d GROUP BY ALL
      HAVING count(*) FILTER (WHERE _change_type = 'update_preimage') = 1
         AND count(*) FILTER (WHERE _change_type = 'update_postimage') = 1),
p AS (SELECT k._commit_version, {', '.join(f'a.{c} AS a_{c}, b.{c} AS b_{c}' for c in _sql.RECORD_COLUMNS[1:])}
      FROM k JOIN d a ON a.house_id = k.house_id AND a._commit_version = k._commit_version
                        AND a._change_type = 'update_preimage'
             JOIN d b ON b.house_id = k.house_id AND b._commit_version = k._commit_version
                        AND b._change_type = 'update_postimage')
""" + " UNION ALL ".join(
    f"SELECT _commit_version, '{c}' AS column_name, count(*) AS n_pairs, "
    f"count(*) FILTER (WHERE a_{c} IS DISTINCT FROM b_{c}"
    + (f" AND NOT (isnan(a_{c}) AND isnan(b_{c}))" if c == "mas_vnr_area" else "")
    + f") AS n_changed FROM p GROUP BY _commit_version"
    for c in _sql.RECORD_COLUMNS[1:]
)

SALE_PRICE_REVISIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM house_history WHERE house_id IS NOT NULL),
k AS (SELECT _commit_version, house_id FROM d GROUP BY ALL
      HAVING count(*) FILTER (WHERE _change_type = 'update_preimage') = 1
         AND count(*) FILTER (WHERE _change_type = 'update_postimage') = 1)
SELECT k.house_id, k._commit_version, a.sale_price AS old_price, b.sale_price AS new_price,
       CAST(b.sale_price - a.sale_price AS BIGINT) AS change,
       (b.sale_price - a.sale_price) / a.sale_price AS relative_change
FROM k JOIN d a ON a.house_id = k.house_id AND a._commit_version = k._commit_version
                   AND a._change_type = 'update_preimage'
       JOIN d b ON b.house_id = k.house_id AND b._commit_version = k._commit_version
                   AND b._change_type = 'update_postimage'
WHERE a.sale_price IS DISTINCT FROM b.sale_price
"""
