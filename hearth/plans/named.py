"""Load CSV batches into a keyed table that the catalog knows by name.

An environment (``dev``, ``acc``, ``prd`` or your own) picks the catalog and schema;
table name and key column are parameters.  Later steps read ``spark.table(name)`` and
need no path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.sources.catalog import ENVIRONMENTS, Namespace, namespace_of, publish
from hearth.sources.csv import read_csv_inferring
from hearth.sources.keyed import KeyedTable
from hearth.streaming.keyed import copy_changes
from hearth.streaming.sinks import read_batches


class NamedTable:
    """A keyed table, its change rows and its history, under one name in an environment."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        key: str,
        environment: str = "dev",
        environments: Mapping[str, Namespace] = ENVIRONMENTS,
    ):
        self.spark, self.name = spark, name
        self.namespace = namespace_of(environment, environments)
        self.root = f"{self.namespace.root(spark)}/{name}"
        self.keyed = KeyedTable(spark, self.root, key)

    @property
    def qualified_name(self) -> str:
        return self.namespace.table(self.spark, self.name)

    def load(self, rows: DataFrame) -> None:
        """Create the table from ``rows``, or upsert them by key; identical rows count once."""
        if self.keyed.version() is not None:
            rows = fit_types(rows, self.keyed.read().schema)
        self.keyed.upsert(rows)
        self.keyed.compact()  # the catalog reads a folder that holds the whole table
        publish(self.spark, self.namespace, self.name, self.keyed.folder())
        copy_changes(self.keyed, f"{self.root}/history", f"{self.root}/history_checkpoint")

    def history(self) -> DataFrame:
        """Change rows of every load."""
        return read_batches(self.spark, f"{self.root}/history")


def fit_types(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """``rows`` with the types of ``schema``; a value that would change is an error.

    Types are inferred from each batch's values, so they can differ from the table's.
    """
    wanted = {f.name: f.dataType for f in schema.fields}
    drifted = {f.name: f.dataType for f in rows.schema.fields if wanted.get(f.name, f.dataType) != f.dataType}
    if not drifted:
        return rows
    cast = {c: F.col(f"`{c}`").try_cast(wanted[c]) for c in drifted}
    changed = [F.count_if(~cast[c].try_cast(old).eqNullSafe(F.col(f"`{c}`"))).alias(c) for c, old in drifted.items()]
    lost = {c: n for c, n in rows.agg(*changed).first().asDict().items() if n}
    if lost:
        raise ValueError(f"values don't fit the table's column types (column: values): {lost}")
    return rows.withColumns(cast)


def load_named_table(
    spark: SparkSession,
    batches: Sequence[str],
    name: str = "raw_documents",
    key: str = "doc_id",
    environment: str = "dev",
    environments: Mapping[str, Namespace] = ENVIRONMENTS,
) -> DataFrame:
    """Load CSV folders, in the given order, into a named table; returns it, read by its name.

    Every batch has a header; an empty field is null and types are inferred.
    """
    table = NamedTable(spark, name, key, environment, environments)
    for path in batches:
        table.load(read_csv_inferring(spark, path, tokens=()))
    return spark.table(table.qualified_name)
