"""Column statistics: exact medians and means, computed on executors.

An exact median needs the middle of the sorted values.  Sorting everything
into one task does not scale, and Spark's exact ``percentile`` merges a map of
every distinct value into one task per group.  Instead:

1. one pass computes, per group and column, the count and an approximate
   rank window around the middle (``percentile_approx``, whose rank error is
   bounded by ``n / accuracy``);
2. a second pass counts values below the window and aggregates the few
   distinct values inside it;
3. while a group has more distinct values there than one task should order, they are
   cut into ``CUTS`` ranges and only the range that holds the middle is kept;
4. a window over the few values left finds the exact middle one or two.

So no task orders a share of the table, however large it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.numbers import to_number

ACCURACY = 20_000
# Half-width of the rank window around the middle, as a fraction of n; four
# times the approximation's worst-case rank error.
WINDOW_HALF_WIDTH = 4.0 / ACCURACY
# Distinct values of a group that are ordered in one task, and ranges that more are cut into.
MOST_VALUES = 20_000
CUTS = 1_000


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null; keeps one copy of the keys."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(F.col(k), F.col(f"_r_{k}")))
    return joined.drop(*[f"_r_{k}" for k in keys])


def numeric_long(df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """(groups..., column_name, value) with values parsed to double, missing dropped."""
    schema = {f.name: f.dataType for f in df.schema.fields}
    parsed = df.select(
        *group_cols,
        *[to_number(F.col(f"`{c}`"), schema[c]).cast("double").alias(c) for c in value_cols],
    )
    long = parsed.unpivot(list(group_cols), list(value_cols), "column_name", "value")
    return long.where(F.col("value").isNotNull())


def exact_medians(
    df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Exact median per group and column; the mean of the middle two when even.

    Returns (groups..., column_name, n_values, median).  Missing values (null
    and NaN, unparseable text) are ignored; groups are null-safe.
    """
    # The window holds at most this many values of a group, besides copies of its ends.
    crowded = 3 * WINDOW_HALF_WIDTH * df.count() > MOST_VALUES
    if not group_cols and not crowded:
        return _global_medians(df, value_cols)
    keys = [*group_cols, "column_name"]
    long = numeric_long(df, value_cols, group_cols)
    lo_q, hi_q = 0.5 - WINDOW_HALF_WIDTH, 0.5 + WINDOW_HALF_WIDTH
    bounds = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value", F.array(F.lit(lo_q), F.lit(hi_q)), ACCURACY).alias("_q"),
    )
    bounds = bounds.select(
        *keys,
        "n_values",
        F.col("_q")[0].alias("_lo"),
        F.col("_q")[1].alias("_hi"),
        # 1-based ranks of the middle value(s).
        F.floor((F.col("n_values") + 1) / 2).alias("_k1"),
        (F.floor(F.col("n_values") / 2) + 1).alias("_k2"),
    )
    # One row per group: values below the window counted, values inside kept.
    tagged = join_null_safe(long, bounds.select(*keys, "_lo", "_hi"), keys).where(
        F.col("value") <= F.col("_hi")
    )
    inside = tagged.groupBy(
        *keys, F.when(F.col("value") >= F.col("_lo"), F.col("value")).alias("_v")
    ).agg(F.count(F.lit(1)).alias("_w"))
    below = inside.where(F.col("_v").isNull()).select(*keys, F.col("_w").alias("_below"))
    values = inside.where(F.col("_v").isNotNull())
    # The middle's ranks among the values inside the window.
    ranks = join_null_safe(bounds.select(*keys, "_k1", "_k2"), below, keys, "left")
    skipped = F.coalesce("_below", F.lit(0))
    ranks = ranks.select(*keys, (F.col("_k1") - skipped).alias("_k1"), (F.col("_k2") - skipped).alias("_k2"))
    if crowded:
        values, ranks = _narrowed(values, ranks, keys)
    ranked = _running(join_null_safe(values, ranks, keys), keys, "_v")

    middle = ranked.groupBy(*keys).agg(
        F.max(F.when(_holds("_k1"), F.col("_v"))).alias("_v1"),
        F.max(F.when(_holds("_k2"), F.col("_v"))).alias("_v2"),
    )
    out = join_null_safe(bounds, middle, keys, "left").select(
        *keys,
        F.col("n_values").cast("long").alias("n_values"),
        ((F.col("_v1") + F.col("_v2")) / 2).alias("median"),
    )
    return out


def _running(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Rows with ``_start`` and ``_end``: the sums of ``_w`` before and up to each, per group."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("_end", F.sum("_w").over(w)).withColumn("_start", F.col("_end") - F.col("_w"))


def _holds(rank: str) -> Column:
    return (F.col("_start") < F.col(rank)) & (F.col(rank) <= F.col("_end"))


def _narrowed(values: DataFrame, ranks: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Fewer values (_v, _w times) around the ranks _k1 and _k2 of each group, and the ranks among these."""
    values, ranks = values.checkpoint(), ranks.checkpoint()
    while (values.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0) > MOST_VALUES:
        steps = F.array(*[F.lit(i / CUTS) for i in range(1, CUTS)])
        cuts = values.groupBy(*keys).agg(F.percentile_approx("_v", steps, 10 * CUTS).alias("_cuts"))
        part = F.size(F.filter("_cuts", lambda cut: cut < F.col("_v"))).alias("_part")
        cut_up = join_null_safe(values, cuts, keys).select(*keys, "_v", "_w", part)
        sums = cut_up.groupBy(*keys, "_part").agg(F.sum("_w").alias("_w"))
        middle = _running(join_null_safe(sums, ranks, keys), keys, "_part").where(_holds("_k1") | _holds("_k2"))
        middle = middle.drop("_w").checkpoint()  # one or two rows for each group
        values = join_null_safe(cut_up, middle.select(*keys, "_part"), [*keys, "_part"]).select(*keys, "_v", "_w").checkpoint()
        skipped = F.min("_start")
        ranks = middle.groupBy(*keys).agg(
            (F.first("_k1") - skipped).alias("_k1"), (F.first("_k2") - skipped).alias("_k2")
        ).checkpoint()
    return values, ranks


def _global_medians(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Medians without groups: the per-column bounds (one row per column) become
    literal maps, so no step joins; the final window runs per column over the
    few values inside each column's rank window."""
    spark = df.sparkSession
    long = numeric_long(df, value_cols)
    lo_q, hi_q = 0.5 - WINDOW_HALF_WIDTH, 0.5 + WINDOW_HALF_WIDTH
    rows = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", F.array(F.lit(lo_q), F.lit(hi_q)), ACCURACY).alias("q"),
    ).collect()
    if not rows:
        return spark.createDataFrame([], "column_name string, n_values long, median double")
    info = {r["column_name"]: (r["n"], r["q"][0], r["q"][1]) for r in rows}

    def lookup(i: int):
        pairs = []
        for name, v in info.items():
            pairs += [F.lit(name), F.lit(v[i])]
        return F.element_at(F.create_map(*pairs), F.col("column_name"))

    n, lo, hi = lookup(0), lookup(1), lookup(2)
    k1, k2 = F.floor((n + 1) / 2), F.floor(n / 2) + 1
    inside = long.where(F.col("value") <= hi).groupBy(
        "column_name", F.when(F.col("value") >= lo, F.col("value")).alias("_v")
    ).agg(F.count(F.lit(1)).alias("_w"))
    per_column = Window.partitionBy("column_name")
    running = per_column.orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_end", F.sum("_w").over(running)).withColumn("_start", F.col("_end") - F.col("_w"))
    ranked = ranked.where(F.col("_v").isNotNull())

    def hit(k):
        return (F.col("_start") < k) & (k <= F.col("_end"))

    middle = ranked.groupBy("column_name").agg(
        F.max(F.when(hit(k1), F.col("_v"))).alias("_v1"),
        F.max(F.when(hit(k2), F.col("_v"))).alias("_v2"),
    )
    return middle.select(
        "column_name",
        n.cast("long").alias("n_values"),
        ((F.col("_v1") + F.col("_v2")) / 2).alias("median"),
    )


def exact_median_values(df: DataFrame, value_cols: Sequence[str]) -> dict[str, float | None]:
    """Global exact medians as a {column: median} dict (one small row per column)."""
    rows = exact_medians(df, value_cols).collect()
    found = {r["column_name"]: r["median"] for r in rows}
    return {c: found.get(c) for c in value_cols}


def means(df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """(groups..., column_name, n_values, mean) ignoring missing values."""
    keys = [*group_cols, "column_name"]
    long = numeric_long(df, value_cols, group_cols)
    return long.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n_values"), F.avg("value").alias("mean")
    )


def with_all_columns(stats: DataFrame, value_cols: Sequence[str], spark) -> DataFrame:
    """Add rows for columns that had no values at all (count 0, statistic null)."""
    names = spark.createDataFrame([(c,) for c in value_cols], "column_name string")
    return names.join(stats, "column_name", "left").withColumn(
        "n_values", F.coalesce("n_values", F.lit(0).cast("long"))
    )
