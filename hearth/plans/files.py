"""Jobs that land, write and read CSV batches."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.sampling import sample_exact
from hearth.plans import sql_parts as _sql
from hearth.session import run_dir, run_timestamp
from hearth.sources.csv import nulls_for_missing_tokens, read_csv, read_csv_by_header, write_csv
from hearth.sources.tables import read_table, record_columns

SEED = 42
FRACTION = 0.1


def export_landed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every landed row to a CSV folder and read it back with the table's schema."""
    landed = read_table(spark, tables_dir, "landed_houses")
    out = run_dir(spark, "export_landed_csv")
    write_csv(landed, out)
    return read_csv(spark, out, landed.schema)


def batch_file_name(extract_name, run_time: _dt.datetime):
    """``<base>_<yyyyMMdd_HHmmss><ext>`` for an extract name ``<base><ext>``."""
    base = F.regexp_extract(extract_name, r"^(.*?)(\.[^./]*)?$", 1)
    ext = F.regexp_extract(extract_name, r"^(.*?)(\.[^./]*)?$", 2)
    stamp = F.lit(run_time.strftime("%Y%m%d_%H%M%S"))
    return F.concat(base, F.lit("_"), stamp, ext)


def land_extracts(
    extracts: DataFrame,
    landing_dir: str,
    work_dir: str,
    fraction: float = FRACTION,
    seed: int = SEED,
    run_time: _dt.datetime | None = None,
) -> DataFrame:
    """Land each extract as a CSV batch holding an exact-size seeded sample of its lines.

    Missing tokens in text become nulls (empty fields).  The kept lines are
    written once to ``work_dir`` (cutting the sampling lineage), then every
    batch is written from there as the folder
    ``<landing_dir>/extract=<time>_<id>/file_name=<base>_<stamp><ext>`` in one job:
    several extracts may have one name, and their folders sort by download time.
    Returns the kept lines: extract_id, line_no, house_id, file_name.
    """
    spark = extracts.sparkSession
    run_time = run_time or run_timestamp()
    cols = record_columns(extracts)
    kept = sample_exact(extracts, fraction, seed, group_cols=["extract_id"])
    kept = kept.withColumn("file_name", batch_file_name(F.col("extract_name"), run_time))
    extract = F.concat_ws("_", F.unix_micros("downloaded_at"), "extract_id").alias("extract")
    kept = nulls_for_missing_tokens(kept, cols)
    kept.write.parquet(work_dir)
    kept = spark.read.parquet(work_dir)
    # New batch folders are added next to earlier ones; nothing is replaced.
    write_csv(kept.select(*cols, extract, "file_name"), landing_dir, partition_by=["extract", "file_name"], mode="append")
    return kept.select("extract_id", "line_no", "house_id", "file_name")


def land_house_batch(
    spark: SparkSession,
    tables_dir: str,
    fraction: float = FRACTION,
    seed: int = SEED,
    run_time: _dt.datetime | None = None,
) -> DataFrame:
    """Land every provider extract as a sampled, timestamped CSV batch."""
    extracts = read_table(spark, tables_dir, "provider_rows")
    root = run_dir(spark, "land_house_batch")
    return land_extracts(extracts, f"{root}/landing", f"{root}/kept", fraction, seed, run_time)


def read_landing_folder(spark: SparkSession, landing_dir: str, schema) -> DataFrame:
    """All CSV batches under ``landing_dir`` bound by header name, with ``source_file``."""
    return read_csv_by_header(spark, landing_dir, schema, source_col="source_file")


# Reference SQL (DuckDB, tables as views by name): the CSV round trip keeps
# every value, except that an empty string may come back as null.
EXPORT_LANDED_CSV_SQL = "SELECT " + ", ".join(
    f"NULLIF({c}, '') AS {c}" if c in _sql.TEXT_COLUMNS else c
    for c in ("house_id", "file_id", "line_no", "landed_at", *_sql.RECORD_COLUMNS[1:])
) + " FROM landed_houses"
