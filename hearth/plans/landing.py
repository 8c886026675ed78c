"""Jobs over the landing manifest (``landing_files``) and landed rows (``landed_houses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import landing as L
from hearth.operators.features import FeatureSpec
from hearth.operators.merge import distinct_rows, latest_per_key
from hearth.plans import sql_parts as _sql
from hearth.session import run_dir
from hearth.sources.tables import KEY, read_table, record_columns, records

SPEC = "price_features_v1"
# Newest revision first: record time, then landing time, file and line.
NEWEST_ORDER = ("recorded_at", "landed_at", "file_id", "line_no")


def _files(spark, tables_dir):
    return read_table(spark, tables_dir, "landing_files")


def _landed(spark, tables_dir):
    return read_table(spark, tables_dir, "landed_houses")


def landing_manifest_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files listed without rows and rows without a listed file."""
    return L.manifest_reconcile(_files(spark, tables_dir), _landed(spark, tables_dir))


def feed_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files and rows per feed and month of landing."""
    return L.feed_monthly_volume(_files(spark, tables_dir), _landed(spark, tables_dir))


def landing_file_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing delay per file, clashing names, landing order against name order."""
    return L.file_lag(_files(spark, tables_dir))


def landed_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, repeats, keys, bad numbers and longest value per landed file."""
    return L.file_profile(_files(spark, tables_dir), _landed(spark, tables_dir))


def stale_landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows older than a revision already landed for the same house."""
    return L.stale_rows(_files(spark, tables_dir), _landed(spark, tables_dir))


def coerce_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric text columns of every landed row parsed to double."""
    return L.coerce_numbers(_landed(spark, tables_dir))


def infer_landed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type inference over the raw text columns of the landed rows."""
    return L.infer_text_types(_landed(spark, tables_dir))


def classify_landed_rows(landed: DataFrame) -> DataFrame:
    return landed.select("file_id", "line_no", KEY, L.quarantine_reason(landed).alias("reason"), *[
        c for c in landed.columns if c not in ("file_id", "line_no", KEY)
    ])


def quarantine_bad_landed_rows(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Every landed row with its quarantine reason (null when it loads).

    With ``write``, loadable rows and quarantined rows are written in one pass
    to a run folder, split by the ``quarantined`` partition column, and the
    result is read back from there.
    """
    classified = classify_landed_rows(_landed(spark, tables_dir))
    if not write:
        return classified.select("file_id", "line_no", KEY, "reason")
    out = run_dir(spark, "quarantine")
    classified.withColumn("quarantined", F.col("reason").isNotNull()).write.partitionBy("quarantined").parquet(out)
    back = spark.read.parquet(out)
    return back.select("file_id", "line_no", KEY, "reason")


def landing_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows that would be quarantined, by reason, and the share of the file.

    Meant to stop a bad batch before it is loaded: one aggregate pass over the
    landed rows, no row leaves the executors.
    """
    landed = _landed(spark, tables_dir)
    classified = landed.select("file_id", L.quarantine_reason(landed).alias("reason"))
    per_file = classified.groupBy("file_id").agg(F.count(F.lit(1)).alias("_lines"))
    bad = classified.where(F.col("reason").isNotNull()).groupBy("file_id", "reason").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows")
    )
    return bad.join(per_file, "file_id").select(
        "file_id", "reason", "n_rows", (F.col("n_rows") / F.col("_lines")).alias("share_of_file")
    )


def distinct_landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed rows with identical record rows kept once."""
    return distinct_rows(records(_landed(spark, tables_dir)))


def latest_record_per_house(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest landed revision of every house, with the file it came from."""
    landed = _landed(spark, tables_dir)
    return latest_per_key(landed, NEWEST_ORDER, KEY, [*record_columns(landed), "file_id"])


def category_label_variants(spark: SparkSession, tables_dir: str, spec_name: str = SPEC) -> DataFrame:
    """Category labels spelled several ways across the landed rows."""
    spec = FeatureSpec.from_table(read_table(spark, tables_dir, "feature_roles"), spec_name)
    return L.label_variants(_landed(spark, tables_dir), spec.categorical)


def neighborhood_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price statistics per unified neighborhood of the keyed raw table."""
    return L.neighborhood_prices(read_table(spark, tables_dir, "bronze_houses"))


def reconcile_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each house key occurs: landed rows, keyed table, history."""
    return L.reconcile_keys(
        _landed(spark, tables_dir),
        read_table(spark, tables_dir, "bronze_houses"),
        read_table(spark, tables_dir, "house_history"),
    )


# Reference SQL (DuckDB, tables as views by name) stating what the jobs return.

LANDING_MANIFEST_RECONCILE_SQL = """
SELECT coalesce(f.file_id, l.file_id) AS file_id, f.file_id IS NOT NULL AS in_manifest,
       CAST(coalesce(l.n, 0) AS BIGINT) AS n_rows
FROM landing_files f FULL OUTER JOIN (SELECT file_id, count(*) AS n FROM landed_houses GROUP BY file_id) l
  ON f.file_id = l.file_id
"""

FEED_MONTHLY_VOLUME_SQL = """
WITH l AS (SELECT file_id, count(*) AS n, count(*) FILTER (WHERE house_id IS NULL) AS z
           FROM landed_houses GROUP BY file_id)
SELECT f.feed, date_trunc('month', f.landed_at AT TIME ZONE 'UTC') AS month_start, count(*) AS n_files,
       CAST(coalesce(sum(l.n), 0) AS BIGINT) AS n_rows, CAST(coalesce(sum(l.z), 0) AS BIGINT) AS n_null_keys
FROM landing_files f LEFT JOIN l USING (file_id) GROUP BY ALL
"""

LANDING_FILE_LAG_SQL = """
SELECT file_id, epoch_us(landed_at) - epoch_us(stamped_at) AS lag_us,
  count(*) OVER (PARTITION BY file_name) > 1 AS name_clash,
  CAST(row_number() OVER (ORDER BY landed_at, file_id) AS INTEGER) AS landing_rank,
  CAST(row_number() OVER (ORDER BY file_name, file_id) AS INTEGER) AS name_rank
FROM landing_files
"""

LANDED_FILE_PROFILE_SQL = f"""
WITH l AS (
  SELECT file_id, count(*) AS n_lines, count(*) - count(DISTINCT line_no) AS n_repeated_lines,
    count(DISTINCT house_id) AS n_keys, count(*) FILTER (WHERE house_id IS NULL) AS n_null_keys,
    count(*) FILTER (WHERE (lot_frontage IS NOT NULL AND lot_frontage NOT IN {_sql.MISSING_SQL} AND NOT coalesce(regexp_full_match(trim(lot_frontage), '{_sql.NUMBER_RE}'), false)) OR (garage_yr_blt IS NOT NULL AND garage_yr_blt NOT IN {_sql.MISSING_SQL} AND NOT coalesce(regexp_full_match(trim(garage_yr_blt), '{_sql.NUMBER_RE}'), false))) AS n_bad_numbers,
    max(greatest({', '.join(f'length({c})' for c in _sql.TEXT_COLUMNS)})) AS max_text_chars
  FROM landed_houses GROUP BY file_id)
SELECT f.file_id, CAST(coalesce(n_lines, 0) AS BIGINT) AS n_lines,
  CAST(coalesce(n_repeated_lines, 0) AS BIGINT) AS n_repeated_lines, CAST(coalesce(n_keys, 0) AS BIGINT) AS n_keys,
  CAST(coalesce(n_null_keys, 0) AS BIGINT) AS n_null_keys, CAST(coalesce(n_bad_numbers, 0) AS BIGINT) AS n_bad_numbers,
  CAST(max_text_chars AS INTEGER) AS max_text_chars
FROM landing_files f LEFT JOIN l USING (file_id)
"""

STALE_LANDED_ROWS_SQL = """
WITH r AS (SELECT file_id, row_number() OVER (ORDER BY landed_at, file_id) AS k FROM landing_files),
l AS (SELECT h.*, r.k FROM landed_houses h JOIN r USING (file_id) WHERE house_id IS NOT NULL)
SELECT a.file_id, a.line_no, a.house_id, a.recorded_at, s.newest_seen
FROM l a JOIN LATERAL (SELECT max(b.recorded_at) AS newest_seen FROM l b
                       WHERE b.house_id = a.house_id AND b.k < a.k) s ON true
WHERE a.recorded_at < s.newest_seen
"""

COERCE_NUMERIC_COLUMNS_SQL = f"""
SELECT file_id, line_no, {_sql.parse('lot_frontage')} AS lot_frontage, {_sql.parse('garage_yr_blt')} AS garage_yr_blt,
       {_sql.no_nan('mas_vnr_area')} AS mas_vnr_area
FROM landed_houses
"""

INFER_LANDED_SCHEMA_SQL = " UNION ALL ".join(
    f"""SELECT column_name, CASE WHEN other_count > 0 OR number_count = 0 THEN 'string'
      WHEN integral = number_count THEN 'bigint' ELSE 'double' END AS inferred_type,
      missing_count, number_count, other_count FROM (
    SELECT '{c}' AS column_name,
      count(*) FILTER (WHERE {c} IS NULL OR {c} IN {_sql.MISSING_SQL}) AS missing_count,
      count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN {_sql.MISSING_SQL}
                       AND regexp_full_match(trim({c}), '{_sql.NUMBER_RE}')) AS number_count,
      count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN {_sql.MISSING_SQL}
                       AND NOT regexp_full_match(trim({c}), '{_sql.NUMBER_RE}')) AS other_count,
      count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN {_sql.MISSING_SQL}
                       AND regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL) AS integral
    FROM landed_houses)"""
    for c in _sql.TEXT_COLUMNS
)

QUARANTINE_BAD_LANDED_ROWS_SQL = f"""
SELECT file_id, line_no, house_id,
  CASE WHEN house_id IS NULL THEN 'null_key'
       WHEN (lot_frontage IS NOT NULL AND lot_frontage NOT IN {_sql.MISSING_SQL} AND NOT coalesce(regexp_full_match(trim(lot_frontage), '{_sql.NUMBER_RE}'), false)) OR (garage_yr_blt IS NOT NULL AND garage_yr_blt NOT IN {_sql.MISSING_SQL} AND NOT coalesce(regexp_full_match(trim(garage_yr_blt), '{_sql.NUMBER_RE}'), false)) THEN 'bad_number'
       WHEN {' OR '.join(f"coalesce(contains({c}, ',') OR contains({c}, '\"'), false)" for c in _sql.TEXT_COLUMNS)} THEN 'broken_line'
  END AS reason
FROM landed_houses
"""

DISTINCT_LANDED_ROWS_SQL = f"SELECT DISTINCT {_sql.COLS} FROM landed_houses"

LATEST_RECORD_PER_HOUSE_SQL = f"""
SELECT {_sql.COLS}, file_id FROM (
  SELECT *, row_number() OVER (PARTITION BY house_id
                               ORDER BY recorded_at DESC, landed_at DESC, file_id DESC, line_no DESC) AS r
  FROM landed_houses WHERE house_id IS NOT NULL) WHERE r = 1
"""

CATEGORY_LABEL_VARIANTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, canonical, count(*) AS n_spellings, CAST(sum(n) AS BIGINT) AS n_rows,
      arg_min(raw, (-n, raw)) AS top_spelling
    FROM (SELECT {c} AS raw, lower(trim(nfc_normalize({c}))) AS canonical, count(*) AS n
          FROM landed_houses WHERE {c} IS NOT NULL GROUP BY ALL) GROUP BY canonical"""
    for c in _sql.CATEGORICAL_V1
)

NEIGHBORHOOD_PRICE_STATS_SQL = """
SELECT lower(trim(nfc_normalize(neighborhood))) AS neighborhood_key, count(*) AS n_rows,
  count(DISTINCT house_id) AS n_houses, count(sale_price) AS n_prices, avg(sale_price) AS mean_price,
  median(CAST(sale_price AS DOUBLE)) AS median_price
FROM bronze_houses GROUP BY 1
"""

RECONCILE_KEYS_SQL = """
WITH l AS (SELECT house_id, max(recorded_at) AS t FROM landed_houses WHERE house_id IS NOT NULL GROUP BY 1),
b AS (SELECT house_id, max(recorded_at) AS t FROM bronze_houses WHERE house_id IS NOT NULL GROUP BY 1),
h AS (SELECT DISTINCT house_id FROM house_history WHERE house_id IS NOT NULL),
k AS (SELECT house_id FROM l UNION SELECT house_id FROM b UNION SELECT house_id FROM h)
SELECT k.house_id, l.house_id IS NOT NULL AS in_landed, b.house_id IS NOT NULL AS in_bronze,
       h.house_id IS NOT NULL AS in_history, l.t AS landed_recorded_at, b.t AS bronze_recorded_at
FROM k LEFT JOIN l USING (house_id) LEFT JOIN b USING (house_id) LEFT JOIN h USING (house_id)
"""

LANDING_QUARANTINE_SUMMARY_SQL = f"""
WITH c AS ({QUARANTINE_BAD_LANDED_ROWS_SQL}),
t AS (SELECT file_id, count(*) AS lines FROM landed_houses GROUP BY file_id)
SELECT c.file_id, reason, count(*) AS n_rows, count(*) / any_value(t.lines) AS share_of_file
FROM c JOIN t USING (file_id) WHERE reason IS NOT NULL GROUP BY c.file_id, reason
"""
