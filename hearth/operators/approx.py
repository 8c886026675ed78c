"""Approximate summaries with stated error bounds.

* quantiles: ``percentile_approx`` returns an actual value whose rank is
  within n / accuracy of the target; accuracy 1000 gives 0.1% of n, inside a
  1% bound;
* distinct counts: HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation, so 5% is five deviations away; each sketch
  is a few kilobytes however many rows a group has;
* frequent labels: exact counts per (column, label), which a partial
  aggregation reduces on every executor before the shuffle (labels are a
  small vocabulary), then a threshold between the inclusion and exclusion
  bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 1000
DISTINCT_RSD = 0.01
# Labels at or above this share are reported: between the 0.5% exclusion
# and 1% inclusion bounds, so exact counts meet both.
LABEL_SHARE = 0.0075


def column_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """(column_name, q, value) for every column and probability; nulls ignored."""
    probs = [float(p) for p in probabilities]
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), F.array(*[F.lit(p) for p in probs]), QUANTILE_ACCURACY).alias(c)
        for c in columns
    ]
    row = df.agg(*aggs)
    parts = [
        F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("q"), F.col(c)[i].alias("value"))
        for c in columns
        for i, p in enumerate(probs)
    ]
    return row.select(F.inline(F.array(*parts)))


def distinct_per_group(df: DataFrame, group: str, column: str, groups: DataFrame | None = None) -> DataFrame:
    """(group, est) estimated distinct non-null values; 0 for listed groups without any."""
    est = df.groupBy(group).agg(F.approx_count_distinct(column, DISTINCT_RSD).alias("est"))
    if groups is not None:
        est = groups.select(group).join(est, group, "left")
    return est.select(group, F.coalesce(F.col("est"), F.lit(0)).cast("long").alias("est"))


def frequent_labels(df: DataFrame, columns: Sequence[str], share: float = LABEL_SHARE) -> DataFrame:
    """(column_name, label, est_count) of labels holding at least ``share`` of a column's values."""
    long = df.select(*[F.col(c) for c in columns]).unpivot([], list(columns), "column_name", "label")
    counts = long.where(F.col("label").isNotNull()).groupBy("column_name", "label").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    totals = counts.groupBy("column_name").agg(F.sum("est_count").alias("_n"))
    return (
        counts.join(totals, "column_name")
        .where(F.col("est_count") >= F.lit(share) * F.col("_n"))
        .select("column_name", "label", F.col("est_count").cast("long").alias("est_count"))
    )
