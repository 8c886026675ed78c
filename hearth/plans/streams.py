"""Streaming jobs over the tables as they are (no staged arrivals)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.session import run_dir
from hearth.sources.tables import read_table, stream_source
from hearth.streaming.landing import monthly_listing_counts


def stream_monthly_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct revisions and top price per month of record time, from a stream of landed rows."""
    landed = read_table(spark, tables_dir, "landed_houses")
    root = run_dir(spark, "stream_monthly_listing_counts")
    source, name = stream_source(spark, tables_dir, "landed_houses")
    return monthly_listing_counts(spark, source, f"{root}/sink", f"{root}/checkpoint", landed.schema, file_glob=name)


# Reference SQL (DuckDB, tables as views by name) stating what the job returns.
STREAM_MONTHLY_LISTING_COUNTS_SQL = """
SELECT date_trunc('month', recorded_at AT TIME ZONE 'UTC') AS month_start, count(*) AS n_rows,
  count(DISTINCT CASE WHEN house_id IS NOT NULL THEN (house_id, recorded_at) END) AS n_revisions,
  max(sale_price) AS max_sale_price
FROM landed_houses GROUP BY 1
"""
