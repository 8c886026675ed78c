"""Jobs that keep the keyed raw table, its history and its copies right.

Each job writes what it changes: the keyed table gets a new version, and the change
rows of that version are appended to its history.  A job that finds nothing to change
writes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.changes import CHANGE_TYPE, VERSION, snapshot
from hearth.operators.history import repaired_history
from hearth.operators.merge import latest_per_key
from hearth.plans import sql_parts as _sql
from hearth.plans.keyed import NEWEST_ORDER, open_bronze
from hearth.session import run_dir
from hearth.sources.catalog import ENVIRONMENTS, Namespace, namespace_of, publish
from hearth.sources.keyed import KeyedTable
from hearth.sources.tables import KEY, read_table, record_columns, records, stream_source
from hearth.streaming.keyed import copy_changes
from hearth.streaming.replica import follow_log

EXTRACT_ORDER = ("recorded_at", "downloaded_at", "extract_id", "line_no")


def _merge(spark: SparkSession, tables_dir: str, job: str, source: DataFrame, **choices) -> KeyedTable:
    """The keyed raw table after a merge whose change rows are in its history."""
    table = open_bronze(spark, tables_dir, job)
    if table.merge(source, **choices) is not None:
        copy_changes(table, f"{table.root}/history", f"{table.root}/history_checkpoint")
    return table


def mirror_provider_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make the keyed table hold what the provider's extracts list; returns the change rows.

    The newest extract line of every house counts.  Houses that no extract lists, and rows
    without a key, are deleted.
    """
    extracts = read_table(spark, tables_dir, "provider_rows")
    cols = record_columns(extracts)
    source = latest_per_key(extracts, EXTRACT_ORDER, KEY, cols)
    table = _merge(spark, tables_dir, "mirror_extracts", source, insert=True, delete=True)
    return table.changes().select(*cols, CHANGE_TYPE)


def _is_later(old: Column, new: Column) -> Column:
    later = new["recorded_at"] > old["recorded_at"]
    return F.coalesce(later, old["recorded_at"].isNull() & new["recorded_at"].isNotNull())


def update_known_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table with newer landed revisions of the houses it holds; none is added or set back."""
    landed = read_table(spark, tables_dir, "landed_houses")
    source = latest_per_key(landed, NEWEST_ORDER, KEY, record_columns(landed))
    return _merge(spark, tables_dir, "update_known", source, when=_is_later).read()


def backfill_added_column(spark: SparkSession, tables_dir: str, column: str = "garage_area") -> DataFrame:
    """The keyed table with nulls in ``column`` filled from landed copies of the same house revision."""
    revision = [KEY, "recorded_at"]
    landed = read_table(spark, tables_dir, "landed_houses").dropna(subset=[column])
    source = latest_per_key(landed, ("landed_at", "file_id", "line_no"), revision, [*revision, column])
    return _merge(
        spark, tables_dir, "backfill_column", source, keys=revision, when=lambda old, new: old[column].isNull()
    ).read()


def repair_history_table(spark: SparkSession, tables_dir: str, namespace: Namespace = Namespace()) -> DataFrame:
    """The history with every version that the keyed table's own change log still holds taken from there.

    That adds versions not copied yet and undoes repeated and partial copies.  The repaired
    rows become the content of the table ``bronze_houses_history``.
    """
    history, log = (read_table(spark, tables_dir, name) for name in ("house_history", "bronze_change_log"))
    folder = run_dir(spark, "repair_history")
    repaired_history(history, log).write.parquet(folder)
    return spark.table(publish(spark, namespace, "bronze_houses_history", folder))


def replicate_keyed_table(
    spark: SparkSession,
    tables_dir: str,
    environment: str = "acc",
    name: str = "bronze_houses",
    root: str | None = None,
    environments: Mapping[str, Namespace] = ENVIRONMENTS,
) -> DataFrame:
    """A copy of the keyed table in another environment, up to the change log's last commit.

    The copy starts from the history, just before the log's first commit.  ``root`` is the
    folder of a copy that goes on from where an earlier run stopped; by default a new one.
    """
    namespace = namespace_of(environment, environments)
    log = read_table(spark, tables_dir, "bronze_change_log")
    history = read_table(spark, tables_dir, "house_history")
    table = KeyedTable(spark, root or run_dir(spark, "replicate_table"))
    first = log.agg(F.min(VERSION)).first()[0]
    start = records(snapshot(history, None if first is None else first - 1))
    source, file_name = stream_source(spark, tables_dir, "bronze_change_log")
    follow_log(table, start, source, log.schema, file_name)
    return spark.table(publish(spark, namespace, name, table.folder()))


# Reference SQL (DuckDB, tables as views by name) stating what the jobs return.

MIRROR_PROVIDER_EXTRACTS_SQL = f"""
WITH s AS ({_sql.newest("provider_rows", EXTRACT_ORDER)}), t AS (SELECT {_sql.COLS} FROM bronze_houses),
p AS (SELECT t AS o, s AS n FROM t JOIN s ON t.house_id = s.house_id WHERE t IS DISTINCT FROM s)
SELECT *, 'delete' AS _change_type FROM t WHERE house_id IS NULL OR house_id NOT IN (SELECT house_id FROM s)
UNION ALL
SELECT *, 'insert' FROM s WHERE house_id NOT IN (SELECT house_id FROM t WHERE house_id IS NOT NULL)
UNION ALL SELECT unnest(o), 'update_preimage' FROM p
UNION ALL SELECT unnest(n), 'update_postimage' FROM p
"""

UPDATE_KNOWN_HOUSES_SQL = f"""
WITH s AS ({_sql.newest("landed_houses", NEWEST_ORDER)}), t AS (SELECT {_sql.COLS} FROM bronze_houses)
SELECT unnest(CASE WHEN s.recorded_at > t.recorded_at OR (t.recorded_at IS NULL AND s.recorded_at IS NOT NULL)
  THEN s ELSE t END)
FROM t LEFT JOIN s ON t.house_id = s.house_id
"""

BACKFILL_ADDED_COLUMN_SQL = f"""
WITH v AS (SELECT house_id AS h, recorded_at AS r, garage_area AS a FROM landed_houses
  WHERE house_id IS NOT NULL AND recorded_at IS NOT NULL AND garage_area IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY house_id, recorded_at ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1)
SELECT t.* REPLACE (coalesce(garage_area, a) AS garage_area)
FROM (SELECT {_sql.COLS} FROM bronze_houses) t LEFT JOIN v ON house_id = h AND recorded_at = r
"""

REPAIR_HISTORY_TABLE_SQL = """
SELECT * FROM house_history WHERE _commit_version NOT IN (SELECT _commit_version FROM bronze_change_log)
UNION ALL BY NAME SELECT * FROM bronze_change_log
"""

# A count that is held at zero or above ends at its plain sum less the lowest sum on the way, if that is negative.
REPLICATE_KEYED_TABLE_SQL = f"""
WITH start AS ({_sql.snapshot_counts("_commit_version < (SELECT min(_commit_version) FROM bronze_change_log)")}),
steps AS (
  SELECT {_sql.COLS}, -1 AS v, _n AS d FROM start
  UNION ALL
  SELECT {_sql.COLS}, _commit_version, sum({_sql.SIGN_SQL}) FROM bronze_change_log GROUP BY ALL),
sums AS (SELECT *, sum(d) OVER (PARTITION BY {_sql.COLS} ORDER BY v) AS s FROM steps),
ends AS (SELECT {_sql.COLS}, sum(d) - least(0, min(s)) AS n FROM sums GROUP BY ALL)
SELECT {_sql.COLS} FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) FROM ends WHERE n > 0)
"""
