"""Feature specs and feature preparation.

A feature spec names, for one model input, the key, the target, the
categorical and numeric features in output order, how to fill missing values
(mean, median or a constant) and which columns are derived from a source
column (an age from a year).  Specs are rows of a small configuration table,
so a new spec is data, not code.

Preparation is one aggregate for the fill statistics and one projection:
no row leaves the executors, and only the statistics (one value per filled
column) reach the driver, where they become literals that Spark folds into
the generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.numbers import to_number
from hearth.operators.stats import exact_median_values

ROLES = ("categorical", "numeric", "target", "key", "source")


@dataclass(frozen=True)
class FeatureRole:
    column: str
    role: str
    output_order: int | None = None
    fill_rule: str | None = None
    fill_value: str | None = None
    derived_from: str | None = None


@dataclass(frozen=True)
class FeatureSpec:
    name: str
    roles: tuple[FeatureRole, ...]

    @classmethod
    def from_rows(cls, name: str, rows: Iterable[Mapping]) -> "FeatureSpec":
        roles = []
        for r in rows:
            role = FeatureRole(
                column=r["column_name"],
                role=r["role"],
                output_order=r.get("output_order"),
                fill_rule=r.get("fill_rule"),
                fill_value=r.get("fill_value"),
                derived_from=r.get("derived_from"),
            )
            if role.role not in ROLES:
                raise ValueError(f"unknown role {role.role!r} for {role.column!r}")
            roles.append(role)
        if not roles:
            raise ValueError(f"feature spec {name!r} has no columns")
        return cls(name, tuple(roles))

    @classmethod
    def from_table(cls, roles_table: DataFrame, name: str) -> "FeatureSpec":
        """Load one spec from a feature-roles table (a few dozen rows)."""
        rows = [r.asDict() for r in roles_table.where(F.col("spec_name") == name).collect()]
        return cls.from_rows(name, rows)

    def without_target(self) -> "FeatureSpec":
        """The spec for rows whose target isn't known."""
        return FeatureSpec(self.name, tuple(r for r in self.roles if r.role != "target"))

    @property
    def outputs(self) -> list[FeatureRole]:
        out = [r for r in self.roles if r.output_order is not None]
        return sorted(out, key=lambda r: r.output_order)

    def by_role(self, role: str) -> list[FeatureRole]:
        return [r for r in self.outputs if r.role == role]

    def role_of(self, column: str) -> FeatureRole | None:
        for r in self.roles:
            if r.column == column:
                return r
        return None

    @property
    def key(self) -> str:
        keys = self.by_role("key")
        if len(keys) != 1:
            raise ValueError(f"spec {self.name!r} must name exactly one key")
        return keys[0].column

    @property
    def target(self) -> str:
        targets = self.by_role("target")
        if len(targets) != 1:
            raise ValueError(f"spec {self.name!r} must name exactly one target")
        return targets[0].column

    @property
    def categorical(self) -> list[str]:
        return [r.column for r in self.by_role("categorical")]

    @property
    def numeric(self) -> list[str]:
        return [r.column for r in self.by_role("numeric")]

    @property
    def output_columns(self) -> list[str]:
        return [r.column for r in self.outputs]


def column_status(spec: FeatureSpec, columns: Iterable[str]) -> dict[str, str]:
    """'present', 'derived' or 'missing' for every column the spec lists."""
    have = set(columns)
    status = {}
    for r in spec.roles:
        if r.column in have:
            status[r.column] = "present"
        elif r.derived_from is not None and r.derived_from in have:
            status[r.column] = "derived"
        else:
            status[r.column] = "missing"
    return status


def validate_spec_table(roles_table: DataFrame, table: DataFrame) -> DataFrame:
    """Every spec row with its status against ``table``'s schema (values do not matter)."""
    present = F.array(*[F.lit(c) for c in table.columns]) if table.columns else F.array().cast("array<string>")
    return roles_table.select(
        "spec_name",
        "column_name",
        "role",
        F.when(F.array_contains(present, F.col("column_name")), "present")
        .when(F.array_contains(present, F.col("derived_from")), "derived")
        .otherwise("missing")
        .alias("status"),
    )


def require_columns(spec: FeatureSpec, df: DataFrame) -> None:
    """Raise ``KeyError`` naming every column the spec needs and ``df`` lacks."""
    missing = [c for c, s in column_status(spec, df.columns).items() if s == "missing"]
    if missing:
        raise KeyError(f"feature spec {spec.name!r}: missing columns {missing}")


@dataclass(frozen=True)
class FillStatistics:
    """Means and medians used to fill missing values, by column."""

    means: Mapping[str, float | None]
    medians: Mapping[str, float | None]


def fill_statistics(spec: FeatureSpec, df: DataFrame) -> FillStatistics:
    """Compute only the statistics that the spec's output columns use."""
    used = {r.column for r in spec.outputs}
    derived_sources = {r.derived_from for r in spec.outputs if r.derived_from and r.column not in df.columns}
    mean_cols, median_cols = [], []
    for r in spec.roles:
        if r.column not in used and r.column not in derived_sources:
            continue
        if r.fill_rule == "mean":
            mean_cols.append(r.column)
        elif r.fill_rule == "median":
            median_cols.append(r.column)
    schema = {f.name: f.dataType for f in df.schema.fields}
    means = {}
    if mean_cols:
        row = df.agg(
            *[F.avg(to_number(F.col(f"`{c}`"), schema[c]).cast("double")).alias(c) for c in mean_cols]
        ).first()
        means = {c: row[c] for c in mean_cols}
    medians = exact_median_values(df, median_cols) if median_cols else {}
    return FillStatistics(means, medians)


def _constant(value: str | None, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return F.lit(value)
    number = float(value)
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)) and number.is_integer():
        return F.lit(int(number)).cast(data_type)
    return F.lit(number)


def _filled(role: FeatureRole, base: Column, base_type: T.DataType, stats: FillStatistics) -> Column:
    if role.fill_rule == "mean":
        return F.coalesce(base.cast("double"), F.lit(stats.means.get(role.column)).cast("double"))
    if role.fill_rule == "median":
        return F.coalesce(base.cast("double"), F.lit(stats.medians.get(role.column)).cast("double"))
    if role.fill_rule == "constant":
        return F.coalesce(base, _constant(role.fill_value, base_type))
    return base


def _numeric_type(data_type: T.DataType) -> T.DataType:
    if isinstance(data_type, (T.StringType, T.FloatType, T.DecimalType)):
        return T.DoubleType()
    return data_type


def feature_columns(
    spec: FeatureSpec, df: DataFrame, stats: FillStatistics, as_of_year: int | None = None
) -> list[Column]:
    """The spec's output columns, in order, as expressions over ``df``."""
    schema = {f.name: f.dataType for f in df.schema.fields}
    year = F.lit(int(as_of_year)) if as_of_year is not None else F.year(F.current_date())
    out = []
    for r in spec.outputs:
        if r.column not in schema and r.derived_from:
            src = spec.role_of(r.derived_from) or FeatureRole(r.derived_from, "source")
            src_type = schema[r.derived_from]
            filled = _filled(src, to_number(F.col(f"`{src.column}`"), src_type), _numeric_type(src_type), stats)
            expr = (year - filled.cast("double")).cast("double")
        elif r.role == "categorical":
            expr = _filled(r, F.col(f"`{r.column}`").cast("string"), T.StringType(), stats)
        elif r.role == "numeric":
            t = schema[r.column]
            expr = _filled(r, to_number(F.col(f"`{r.column}`"), t), _numeric_type(t), stats)
        elif r.role == "key":
            expr = F.col(f"`{r.column}`").cast("string")
        else:
            expr = F.col(f"`{r.column}`")
        out.append(expr.alias(r.column, metadata={"role": r.role}))
    return out


def preprocess(
    df: DataFrame,
    spec: FeatureSpec,
    as_of_year: int | None = None,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Raw rows -> feature rows: parse numbers, impute, fill, keep spec columns in order.

    Statistics come from ``stats_from`` (default: ``df`` itself).  One output
    row per input row; nothing is dropped.
    """
    require_columns(spec, df)
    stats = fill_statistics(spec, stats_from if stats_from is not None else df)
    return df.select(*feature_columns(spec, df, stats, as_of_year))