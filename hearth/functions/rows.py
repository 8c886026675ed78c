"""Whole-row multiset helpers.

Rows compare on every column with null equal to null and NaN equal to NaN,
exactly as Spark groups rows.  Multisets are kept as (row, count) pairs, so a
group of identical copies is one aggregated row instead of a hot partition,
and copies are materialised again only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Copies of one row produced by a single task before the work is spread out.
REPLICATE_CHUNK = 100_000


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to be no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def signed_counts(
    parts: Sequence[tuple[DataFrame, Column | int]],
    cols: Sequence[str],
    name: str = "_n",
) -> DataFrame:
    """Sum of signed weights per distinct row over several inputs.

    ``parts`` holds (rows, weight) pairs; the weight is a column or a constant.
    One shuffle for all inputs together, instead of a join per pair.
    """
    weighted = None
    for rows, weight in parts:
        w = F.lit(weight) if isinstance(weight, int) else weight
        part = rows.select(*[F.col(c) for c in cols], w.cast("long").alias(name))
        weighted = part if weighted is None else weighted.unionByName(part)
    return weighted.groupBy(*[F.col(c) for c in cols]).agg(F.sum(name).alias(name))


def replicate(
    df: DataFrame, count_col: str, chunk: int = REPLICATE_CHUNK, index_col: str | None = None
) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count of 0 or less vanish).

    With ``index_col``, each copy also carries its 1-based copy number.

    Counts up to ``chunk`` expand in place.  Larger counts are first cut into
    chunk rows, which are hash-partitioned on (chunk index, row) so that a
    hot row expands in many tasks rather than one.
    """
    n = F.col(count_col)
    cols = [c for c in df.columns if c != count_col]
    small = df.where((n > 0) & (n <= chunk)).select(
        *cols, F.explode(F.sequence(F.lit(1), n.cast("int"))).alias("_copy")
    )
    big = (
        df.where(n > chunk)
        .select(*cols, n.alias("_total"), F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk))).alias("_chunk"))
        .repartition("_chunk", *cols)
        .select(
            *cols,
            "_chunk",
            F.explode(
                F.sequence(
                    F.lit(1),
                    F.least(F.lit(chunk), F.col("_total") - F.col("_chunk") * chunk).cast("int"),
                )
            ).alias("_copy"),
        )
    )
    if index_col:
        big = big.withColumn("_copy", F.col("_copy") + F.col("_chunk") * chunk)
    out = small.unionByName(big.drop("_chunk"))
    return out.withColumnRenamed("_copy", index_col) if index_col else out.drop("_copy")


def global_rank(df: DataFrame, order_cols: Sequence[str], name: str, work_dir: str) -> DataFrame:
    """Add ``name``: the 1-based rank of each row by ``order_cols`` (unique keys).

    A range-partitioned sort spreads the rows over many tasks; it is written
    once to ``work_dir`` so every later read sees the same partitions, the
    rows per partition (one small row each) give each partition's offset, and
    a row's rank is its partition's offset plus its position inside it.  No
    step gathers the rows into one task.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
    ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    ).write.parquet(work_dir)
    tagged = spark.read.parquet(work_dir)
    sizes = sorted((r["_pid"], r["n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, seen = [], 0
    for pid, n in sizes:
        offsets += [F.lit(pid), F.lit(seen)]
        seen += n
    start = F.element_at(F.create_map(*offsets), F.col("_pid")) if offsets else F.lit(0)
    return tagged.withColumn(name, (start + F.col("_pos") + 1).cast("long")).drop("_pid", "_pos")
