"""Copy a table's change rows into its history table with a restartable stream.

Each run processes every change file that has arrived and stops
(``availableNow``); the checkpoint records which files were copied, so a
restart appends only unseen rows, and a restart with nothing new appends
nothing.  The sink is a parquet folder: a later run whose source schema has
gained a column writes files with that column, and the history is read with
schema merging, so older rows read the new column as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def append_changes(
    spark: SparkSession,
    changes_dir: str,
    history_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    file_glob: str | None = None,
    partitioned: bool = False,
) -> int:
    """Copy all change rows not yet copied from ``changes_dir`` to ``history_dir``.

    ``partitioned`` reads ``column=value`` folders as columns (for change rows
    written partitioned by version); otherwise every file below the folder is
    read.  Returns the number of micro-batches run.  Stream errors are raised.
    """
    reader = spark.readStream.schema(schema)
    if not partitioned:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    changes = reader.parquet(changes_dir)
    query = (
        changes.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(history_dir)
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return len(query.recentProgress)


def read_history(spark: SparkSession, history_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The history table, schemas of all its files merged; columns in the given order."""
    df = spark.read.option("mergeSchema", "true").parquet(history_dir)
    if columns:
        df = df.select(*[c for c in columns if c in df.columns])
    return df
