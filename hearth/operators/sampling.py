"""Exact-size, seeded, repeatable sampling and train/test splitting.

``DataFrame.sample`` and ``randomSplit`` only hit a fraction on average and
change with partitioning.  Here every row gets a seeded 64-bit hash of its values
and the rows with the k smallest hashes are chosen, so the size is exact and
the choice depends only on the rows, the seed and the salt.

Rows stay where they are.  One pass counts them per hash bucket (the top 16 bits),
which tells the bucket that holds the k-th hash; rows of all other buckets are
chosen or not by their bucket alone.  Only the rows of that one bucket, about
one in 65,536, are grouped and ordered to place the cut.  Copies of one row are
interchangeable, so a cut may run between them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.rows import replicate
from hearth.operators.stats import join_null_safe

BUCKET_SHIFT = 48
SAMPLE_SALT = "sample"
SPLIT_SALT = "split"
CHOSEN = "_chosen"


def _hash(cols: Sequence[str], seed: int, salt: str) -> Column:
    return F.xxhash64(F.lit(salt), F.lit(int(seed)), *[F.col(f"`{c}`") for c in cols])


def choose(df: DataFrame, quota: Callable[[int], int], seed: int, salt: str) -> DataFrame:
    """``df`` with a boolean ``_chosen``, true for exactly ``quota(n)`` of its n rows.

    ``quota`` may raise to reject n.
    """
    rows = df.withColumn("_b", F.shiftright(_hash(df.columns, seed, salt), BUCKET_SHIFT))
    # At most 65,536 small rows.
    sizes = sorted(tuple(r) for r in rows.groupBy("_b").count().collect())
    need = quota(sum(n for _, n in sizes))
    cut = None
    for cut, n in sizes:
        if need <= n:
            break
        need -= n
    cuts = rows.withColumn("_cut", F.lit(cut).cast("long")).withColumn("_need", F.lit(need).cast("long"))
    return _cut_rows(cuts, df.columns, (), seed, salt)


def choose_per_group(
    df: DataFrame, quota: Callable[[Column], Column], seed: int, salt: str, group_cols: Sequence[str]
) -> DataFrame:
    """As ``choose``, for every group of rows by itself; null is a group too."""
    g = list(group_cols)
    rows = df.withColumn("_b", F.shiftright(_hash(df.columns, seed, salt), BUCKET_SHIFT))
    sizes = rows.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    sizes = sizes.withColumn("_end", F.sum("_n").over(running)).withColumn(
        "_k", quota(F.sum("_n").over(Window.partitionBy(*g))).cast("long")
    )
    start = F.col("_end") - F.col("_n")
    cuts = sizes.where((start < F.col("_k")) & (F.col("_k") <= F.col("_end")))
    cuts = cuts.select(*g, F.col("_b").alias("_cut"), (F.col("_k") - start).alias("_need"))
    return _cut_rows(join_null_safe(rows, cuts, g, "left"), df.columns, g, seed, salt)


def _cut_rows(rows: DataFrame, cols: Sequence[str], group_cols: Sequence[str], seed: int, salt: str) -> DataFrame:
    """Choose rows below their bucket ``_cut``, and the first ``_need`` rows inside it."""
    values = [F.col(f"`{c}`") for c in cols]
    at_cut = F.coalesce(F.col("_b") == F.col("_cut"), F.lit(False))
    below = F.coalesce(F.col("_b") < F.col("_cut"), F.lit(False))
    order = Window.partitionBy(*group_cols, "_b").orderBy(_hash(cols, seed, salt), *values)
    edge = rows.where(at_cut).groupBy(*values, "_b", "_need").agg(F.count(F.lit(1)).alias("_m"))
    before = F.coalesce(F.sum("_m").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    edge = replicate(edge.withColumn("_take", F.col("_need") - before), "_m", index_col="_copy")
    edge = edge.select(*values, (F.col("_copy") <= F.col("_take")).alias(CHOSEN))
    return rows.where(~at_cut).select(*values, below.alias(CHOSEN)).unionByName(edge)


def sample_size(fraction: float, n: int) -> int:
    """round-half-to-even(fraction * n), the product in double precision."""
    return int(round(float(fraction) * n))


def test_rows(test_size: float | int, n: int) -> int:
    """ceil(test_size * n) for a fraction in (0, 1); the count itself for an int."""
    if isinstance(test_size, bool):
        raise TypeError("test_size must be a number")
    if isinstance(test_size, int):
        return test_size
    if not 0.0 < float(test_size) < 1.0:
        raise ValueError(f"test_size must lie in (0, 1) or be a row count, got {test_size!r}")
    return math.ceil(float(test_size) * n)


def test_quota(test_size: float | int, n: int) -> int:
    """Rows on the test side of n; fails when either side would be empty."""
    k = test_rows(test_size, n)
    if k <= 0 or k >= n:
        raise ValueError(f"split of {n} rows with test_size={test_size!r} leaves a side empty")
    return k


def sample_exact(df: DataFrame, fraction: float, seed: int = 42, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exactly round-half-to-even(fraction * n) rows per group, without replacement."""
    if not 0.0 <= float(fraction) <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction!r}")
    if group_cols:
        rows = choose_per_group(
            df, lambda n: F.bround(F.lit(float(fraction)) * n, 0), seed, SAMPLE_SALT, group_cols
        )
    else:
        rows = choose(df, lambda n: sample_size(fraction, n), seed, SAMPLE_SALT)
    return rows.where(CHOSEN).drop(CHOSEN)


def split_exact(
    df: DataFrame, test_size: float | int = 0.2, seed: int = 42, label: str = "split"
) -> DataFrame:
    """Label every row 'train' or 'test'; exactly ceil(test_size * n) are 'test'.

    Fails when either side would be empty.  The labels depend only on the
    rows and the seed, never on partitioning or row order.
    """
    rows = choose(df, lambda n: test_quota(test_size, n), seed, SPLIT_SALT)
    return rows.withColumn(label, F.when(F.col(CHOSEN), "test").otherwise("train")).drop(CHOSEN)
