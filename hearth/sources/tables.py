"""The house-record tables and their column roles.

Record columns are the values of one house revision.  They are read from the
table's schema, not hard-coded, so a table that gained a column (such as
``garage_area``) carries it everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "house_id"

# Columns that describe where a landed line came from, not the house.
LANDING_COLUMNS = ("file_id", "line_no", "landed_at")
# Columns a change row adds to the record columns.
CHANGE_COLUMNS = ("_change_type", "_commit_version", "_commit_timestamp")
# Change types: rows that add to a snapshot and rows that remove from it.
ADDING_CHANGES = ("insert", "update_postimage")
REMOVING_CHANGES = ("delete", "update_preimage")
# Columns of a provider extract line that are not record columns.
EXTRACT_COLUMNS = ("extract_id", "extract_name", "downloaded_at", "line_no")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """The folder that a stream of a table's files reads, and the file's name if the table is a single one."""
    files = read_table(spark, tables_dir, name).inputFiles()
    if files and all(f.endswith(f"/{name}.parquet") for f in files):
        return tables_dir, f"{name}.parquet"
    return table_path(tables_dir, name), None


def record_columns(df: DataFrame) -> list[str]:
    """The record columns of a landed, extract, keyed or history table."""
    drop = set(LANDING_COLUMNS) | set(CHANGE_COLUMNS) | set(EXTRACT_COLUMNS) | {
        "split",
        "created_at",
        "source_file",
    }
    return [c for c in df.columns if c not in drop]


def records(df: DataFrame) -> DataFrame:
    """Only the record columns, in table order."""
    return df.select(*record_columns(df))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, in its order and types; those that ``df`` lacks are null."""
    return df.select(*[(F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def string_columns(df: DataFrame, cols=None) -> list[str]:
    cols = df.columns if cols is None else cols
    types = dict(df.dtypes)
    return [c for c in cols if types[c] == "string"]
