"""Profiles of feature columns: category codes and fill quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.numbers import to_number
from hearth.operators.features import FeatureSpec, feature_columns, fill_statistics, require_columns


def category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, level, code): distinct non-null labels per column, code-point order.

    Labels are compared exactly; Spark orders strings by UTF-8 bytes, which is
    Unicode code-point order.  The window runs per feature over its distinct
    labels only.
    """
    long = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "feature", "level"
    )
    levels = long.where(F.col("level").isNotNull()).distinct()
    w = Window.partitionBy("feature").orderBy("level")
    return levels.select("feature", "level", (F.row_number().over(w) - 1).cast("int").alias("code"))


def fill_quality(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Per output column: nulls left, values filled, rows equal to the fill value.

    One pass over the rows: the filled and unfilled value of every column are
    computed side by side and counted in a single aggregate.
    """
    require_columns(spec, df)
    stats = fill_statistics(spec, df)
    filled = feature_columns(spec, df, stats)
    schema = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for role, expr in zip(spec.outputs, filled):
        name = role.column
        if name in schema:
            base = to_number(F.col(f"`{name}`"), schema[name]) if role.role == "numeric" else F.col(f"`{name}`")
        else:
            base = expr
        value = expr
        null_count = F.count_if(value.isNull())
        if role.fill_rule in ("mean", "median", "constant"):
            filled_count = F.count_if(base.isNull() & value.isNotNull())
            if role.fill_rule == "mean":
                fill = F.lit(stats.means.get(name)).cast("double")
            elif role.fill_rule == "median":
                fill = F.lit(stats.medians.get(name)).cast("double")
            else:
                fill = F.lit(role.fill_value)
                if role.role == "numeric":
                    fill = fill.cast("double")
            fill_rows = F.count_if(value == fill)
        else:
            filled_count = F.lit(0)
            fill_rows = F.lit(None)
        aggs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                null_count.cast("long").alias("null_count"),
                filled_count.cast("long").alias("filled_count"),
                fill_rows.cast("long").alias("fill_value_rows"),
            )
        )
    return df.agg(F.array(*aggs).alias("_q")).select(F.inline("_q"))
