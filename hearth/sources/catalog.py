"""Named tables in a catalog namespace, replaced without deleting old data.

A table name is ``<catalog>.<schema>.<table>``.  When no catalog of that name
is configured the namespace maps onto the session catalog as the database
``<catalog>_<schema>``.  Replacing a table writes the new content to a fresh
folder and points the table at it; the previous files stay where they are,
so a reader of the old version is never disturbed and nothing is deleted.
The replacement is also recorded as change rows (a delete per old row and
an insert per new row) with a rising commit version.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import shared_dir


@dataclass(frozen=True)
class Namespace:
    catalog: str = "dev"
    schema: str = "house_prices"

    def database(self, spark: SparkSession) -> str:
        if spark.conf.get(f"spark.sql.catalog.{self.catalog}", None):
            return f"`{self.catalog}`.`{self.schema}`"
        return f"spark_catalog.`{self.catalog}_{self.schema}`"

    def table(self, spark: SparkSession, name: str) -> str:
        return f"{self.database(spark)}.`{name}`"

    def root(self, spark: SparkSession) -> str:
        return f"{shared_dir(spark)}/hearth/catalog/{self.catalog}/{self.schema}"

    def ensure(self, spark: SparkSession) -> None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(spark)}")


# Where each environment keeps its tables.
ENVIRONMENTS = {name: Namespace(name) for name in ("dev", "acc", "prd")}


def namespace_of(environment: str, environments: Mapping[str, Namespace] = ENVIRONMENTS) -> Namespace:
    """The namespace of an environment; an undefined one is an error."""
    if environment not in environments:
        raise ValueError(f"environment {environment!r} is not defined; defined are {', '.join(sorted(environments))}")
    return environments[environment]


def publish(spark: SparkSession, ns: Namespace, name: str, folder: str) -> str:
    """Point the table ``name`` at the parquet rows in ``folder``; returns its qualified name."""
    ns.ensure(spark)
    fq = ns.table(spark, name)
    if spark.catalog.tableExists(fq) and spark.table(fq).dtypes == spark.read.parquet(folder).dtypes:
        spark.sql(f"ALTER TABLE {fq} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(fq)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {fq}")  # the files stay
        spark.catalog.createTable(fq, path=folder, source="parquet")
    return fq


def _fresh(folder: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{folder}/{stamp}_{uuid.uuid4().hex[:12]}"


def changes_path(spark: SparkSession, ns: Namespace, name: str) -> str:
    return f"{ns.root(spark)}/{name}_changes"


def read_changes(spark: SparkSession, ns: Namespace, name: str) -> DataFrame:
    """All change rows recorded for table ``name``."""
    return spark.read.option("recursiveFileLookup", True).option("mergeSchema", True).parquet(changes_path(spark, ns, name))


def last_change_version(spark: SparkSession, path: str) -> int | None:
    """Greatest commit version recorded under ``path`` (None when nothing is)."""
    try:
        row = spark.read.option("recursiveFileLookup", True).parquet(path).agg(F.max("_commit_version")).first()
    except Exception as err:  # the folder does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return row[0]


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    ns: Namespace,
    name: str,
    commit_time: _dt.datetime | None = None,
) -> str:
    """Overwrite table ``name`` with ``df`` and record the overwrite as change rows.

    The old rows are those that the last recorded version inserted, whether or not
    the catalog still knows the table.  Returns the table's qualified name.
    """
    ns.ensure(spark)
    fq = ns.table(spark, name)
    root = ns.root(spark)
    data_dir = _fresh(f"{root}/{name}")
    df.write.parquet(data_dir)
    new_rows = spark.read.parquet(data_dir)
    changes = changes_path(spark, ns, name)
    previous = last_change_version(spark, changes)
    version = 0 if previous is None else previous + 1
    stamp = commit_time or _dt.datetime.now(_dt.timezone.utc)
    feed = new_rows.withColumn("_change_type", F.lit("insert"))
    known = spark.catalog.tableExists(fq)
    old_rows = None
    if previous is not None:
        last = (F.col("_commit_version") == previous) & (F.col("_change_type") == "insert")
        old_rows = read_changes(spark, ns, name).where(last).drop("_commit_version", "_commit_timestamp")
    elif known:
        old_rows = spark.table(fq)
    if old_rows is not None:
        feed = old_rows.withColumn("_change_type", F.lit("delete")).unionByName(feed, allowMissingColumns=True)
    feed = feed.withColumn("_commit_version", F.lit(version).cast("long")).withColumn(
        "_commit_timestamp", F.lit(stamp).cast("timestamp")
    )
    feed.write.parquet(f"{changes}/v{version:08d}_{uuid.uuid4().hex[:8]}")
    return publish(spark, ns, name, data_dir)
