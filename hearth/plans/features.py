"""Feature preparation jobs over the keyed raw table (``bronze_houses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.numbers import to_number
from hearth.operators.features import (
    FeatureSpec,
    fill_statistics,
    preprocess,
    validate_spec_table,
)
from hearth.operators.merge import latest_per_key
from hearth.operators.sampling import sample_exact, split_exact, test_quota
from hearth.operators.stats import exact_medians, means, with_all_columns
from hearth.plans import sql_parts as _sql
from hearth.session import run_dir, run_timestamp
from hearth.sources.catalog import Namespace, replace_table
from hearth.sources.tables import read_table, record_columns, records

SPEC = "price_features_v1"
SEED = 42
TEST_SIZE = 0.2
AS_OF_YEAR = 2025


def load_spec(spark: SparkSession, tables_dir: str, name: str = SPEC) -> FeatureSpec:
    """The named feature spec from the folder's feature-roles table."""
    return FeatureSpec.from_table(read_table(spark, tables_dir, "feature_roles"), name)


def statistic_columns(spec: FeatureSpec) -> list[str]:
    """Numeric features, then source columns, then the target."""
    sources = [r.column for r in spec.roles if r.role == "source"]
    return [*spec.numeric, *sources, spec.target]


def preprocess_features(
    spark: SparkSession, tables_dir: str, spec_name: str = SPEC, raw_table: str | None = None
) -> DataFrame:
    """Feature rows of the keyed raw table per the spec (statistics over all rows).

    ``raw_table`` names a catalog table to read instead of the folder's keyed table.
    """
    spec = load_spec(spark, tables_dir, spec_name)
    return preprocess(spark.table(raw_table) if raw_table else read_table(spark, tables_dir, "bronze_houses"), spec)


def validate_feature_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every spec column against the keyed table's schema."""
    roles = read_table(spark, tables_dir, "feature_roles")
    return validate_spec_table(roles, read_table(spark, tables_dir, "bronze_houses"))


def column_median(spark: SparkSession, tables_dir: str, spec_name: str = SPEC) -> DataFrame:
    """Exact median of every numeric feature, source column and the target."""
    spec = load_spec(spark, tables_dir, spec_name)
    cols = statistic_columns(spec)
    stats = exact_medians(read_table(spark, tables_dir, "bronze_houses"), cols)
    return with_all_columns(stats, cols, spark).select("column_name", "n_values", "median")


def column_mean(spark: SparkSession, tables_dir: str, spec_name: str = SPEC) -> DataFrame:
    """Mean of every numeric feature, source column and the target."""
    spec = load_spec(spark, tables_dir, spec_name)
    cols = statistic_columns(spec)
    stats = means(read_table(spark, tables_dir, "bronze_houses"), cols)
    return with_all_columns(stats, cols, spark).select("column_name", "n_values", "mean")


def derive_garage_age(
    spark: SparkSession, tables_dir: str, as_of_year: int | None = AS_OF_YEAR
) -> DataFrame:
    """Garage build year filled with its exact median, and the age it gives."""
    bronze = read_table(spark, tables_dir, "bronze_houses")
    spec = FeatureSpec.from_rows(
        "garage_age",
        [
            {"column_name": "house_id", "role": "key", "output_order": 0},
            {"column_name": "garage_yr_blt", "role": "numeric", "output_order": 1, "fill_rule": "median"},
            {"column_name": "garage_age", "role": "numeric", "output_order": 2, "derived_from": "garage_yr_blt"},
        ],
    )
    stats = fill_statistics(spec, bronze)
    median = F.lit(stats.medians.get("garage_yr_blt")).cast("double")
    year = F.lit(as_of_year) if as_of_year is not None else F.year(F.current_date())
    filled = F.coalesce(to_number("garage_yr_blt", bronze.schema["garage_yr_blt"].dataType).cast("double"), median)
    return bronze.select(
        "house_id",
        filled.alias("garage_yr_blt_filled"),
        (year.cast("double") - filled).alias("garage_age"),
    )


def category_levels(spark: SparkSession, tables_dir: str, spec_name: str = SPEC) -> DataFrame:
    """Sorted distinct labels of every categorical feature with 0-based codes."""
    spec = load_spec(spark, tables_dir, spec_name)
    bronze = read_table(spark, tables_dir, "bronze_houses")
    from hearth.operators.profile import category_codes

    return category_codes(bronze, spec.categorical)


def quality_counts(spark: SparkSession, tables_dir: str, spec_name: str = SPEC) -> DataFrame:
    """Nulls left, values filled and rows holding each fill value, per feature column."""
    spec = load_spec(spark, tables_dir, spec_name)
    bronze = read_table(spark, tables_dir, "bronze_houses")
    from hearth.operators.profile import fill_quality

    return fill_quality(bronze, spec)


def train_test_split(
    spark: SparkSession, tables_dir: str, test_size: float | int = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Keyed raw rows labelled 'train' or 'test' by an exact-size seeded split."""
    return split_exact(records(read_table(spark, tables_dir, "bronze_houses")), test_size, seed)


def sample_fraction(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Exactly round-half-to-even(fraction * n) of all landed rows, seeded."""
    return sample_exact(read_table(spark, tables_dir, "landed_houses"), fraction, seed)


def split_features(features: DataFrame, test_size: float | int = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Feature rows with their split label; features are computed once and written, as splitting reads them repeatedly."""
    spark = features.sparkSession
    folder = run_dir(spark, "features")
    features.write.parquet(folder)
    return split_exact(spark.read.parquet(folder), test_size, seed)


def prepare_scoring_features(spark: SparkSession, tables_dir: str, spec_name: str = SPEC) -> DataFrame:
    """Feature rows, without the target, of every house's newest landed record.

    Missing values are filled with the keyed table's statistics, as in training, so a
    house's features don't depend on what else has landed.
    """
    spec = load_spec(spark, tables_dir, spec_name).without_target()
    landed = read_table(spark, tables_dir, "landed_houses")
    newest = latest_per_key(landed, ("recorded_at", "landed_at", "file_id", "line_no"), spec.key, record_columns(landed))
    return preprocess(newest, spec, stats_from=read_table(spark, tables_dir, "bronze_houses"))


def training_rows(
    spark: SparkSession,
    tables_dir: str,
    spec_name: str = SPEC,
    test_size: float | int = TEST_SIZE,
    seed: int = SEED,
    created_at=None,
    raw_table: str | None = None,
) -> DataFrame:
    """Feature rows with their split label and one run timestamp (not written)."""
    features = preprocess_features(spark, tables_dir, spec_name, raw_table)
    labelled = split_features(features, test_size, seed)
    stamp = created_at or run_timestamp()
    return labelled.withColumn("created_at", F.lit(stamp).cast("timestamp"))


def split_shapes(
    spark: SparkSession, tables_dir: str, spec_name: str = SPEC, test_size: float | int = TEST_SIZE
) -> DataFrame:
    """Row and column counts of the train and test sides; counts the rows, splits none."""
    n_columns = len(load_spec(spark, tables_dir, spec_name).outputs)
    n = read_table(spark, tables_dir, "bronze_houses").count()
    n_test = test_quota(test_size, n)
    sides = [("train", n - n_test, n_columns), ("test", n_test, n_columns)]
    return spark.createDataFrame(sides, "split string, n_rows long, n_columns int")


def save_training_sets(
    spark: SparkSession, labelled: DataFrame, commit_time, namespace: Namespace = Namespace()
) -> DataFrame:
    """Overwrite the train_set and test_set tables; return both, read back."""
    names = {}
    for side in ("train", "test"):
        rows = labelled.where(F.col("split") == side).drop("split")
        names[side] = replace_table(spark, rows, namespace, f"{side}_set", commit_time)
    return (
        spark.table(names["train"])
        .withColumn("split", F.lit("train"))
        .unionByName(spark.table(names["test"]).withColumn("split", F.lit("test")))
    )


def prepare_training_sets(
    spark: SparkSession,
    tables_dir: str,
    spec_name: str = SPEC,
    namespace: Namespace = Namespace(),
    raw_table: str | None = None,
) -> DataFrame:
    """Features, 80/20 split with seed 42, train and test tables overwritten."""
    stamp = run_timestamp()
    labelled = training_rows(spark, tables_dir, spec_name, created_at=stamp, raw_table=raw_table)
    out = save_training_sets(spark, labelled, stamp, namespace)
    cols = [c for c in labelled.columns if c not in ("split", "created_at")]
    return out.select(*cols, "split", "created_at")


# Reference SQL (DuckDB, tables as views by name) stating what the jobs return.

PREPROCESS_FEATURES_SQL = _sql.preprocess("SELECT * FROM bronze_houses")

_NEWEST = _sql.newest("landed_houses", ("recorded_at", "landed_at", "file_id", "line_no"))
PREPARE_SCORING_FEATURES_SQL = (
    f"SELECT * EXCLUDE (sale_price) FROM ({_sql.preprocess(_NEWEST, 'SELECT * FROM bronze_houses')})"
)

VALIDATE_FEATURE_SPEC_SQL = """
SELECT spec_name, column_name, role,
  CASE WHEN column_name IN (SELECT column_name FROM (DESCRIBE bronze_houses)) THEN 'present'
       WHEN derived_from IN (SELECT column_name FROM (DESCRIBE bronze_houses)) THEN 'derived'
       ELSE 'missing' END AS status
FROM feature_roles
"""

COLUMN_MEDIAN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({_sql.number(c)}) AS n_values, median({_sql.number(c)}) AS median FROM bronze_houses"
    for c in _sql.STATISTIC_COLUMNS
)

COLUMN_MEAN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({_sql.number(c)}) AS n_values, avg({_sql.number(c)}) AS mean FROM bronze_houses"
    for c in _sql.STATISTIC_COLUMNS
)

DERIVE_GARAGE_AGE_SQL = f"""
WITH m AS (SELECT median({_sql.parse('garage_yr_blt')}) AS m FROM bronze_houses)
SELECT house_id, coalesce({_sql.parse('garage_yr_blt')}, m.m) AS garage_yr_blt_filled,
       2025 - coalesce({_sql.parse('garage_yr_blt')}, m.m) AS garage_age
FROM bronze_houses, m
"""

CATEGORY_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, level, CAST(row_number() OVER (ORDER BY level) - 1 AS INTEGER) AS code "
    f"FROM (SELECT DISTINCT {c} AS level FROM bronze_houses WHERE {c} IS NOT NULL)"
    for c in _sql.CATEGORICAL_V1
)

SPLIT_SHAPES_SQL = """
WITH n AS (SELECT count(*) AS n FROM bronze_houses)
SELECT 'test' AS split, CAST(ceil(0.2 * n) AS BIGINT) AS n_rows, 30 AS n_columns FROM n
UNION ALL
SELECT 'train', CAST(n - ceil(0.2 * n) AS BIGINT), 30 FROM n
"""

_FEATURES = [*_sql.CATEGORICAL_V1, "lot_frontage", "lot_area", "overall_qual", "overall_cond", "year_built",
             "year_remod_add", "mas_vnr_area", "total_bsmt_sf", "gr_liv_area", "garage_cars", "sale_price", "house_id"]
_LOT = _sql.parse("lot_frontage")
_AREA = _sql.no_nan("mas_vnr_area")
_PREPARED_VALUE = {
    "mas_vnr_type": "coalesce(mas_vnr_type, 'None')",
    "lot_frontage": f"coalesce({_LOT}, m.mean)",
    "mas_vnr_area": f"coalesce({_AREA}, 0.0)",
    "house_id": "CAST(house_id AS VARCHAR)",
}
_FILLS = {
    "mas_vnr_type": ("mas_vnr_type IS NULL", "p_mas_vnr_type = 'None'"),
    "lot_frontage": ("raw_lot IS NULL AND p_lot_frontage IS NOT NULL", "p_lot_frontage = mean"),
    "mas_vnr_area": ("raw_area IS NULL", "p_mas_vnr_area = 0"),
}


def _quality_row(c: str) -> str:
    filled, equal = _FILLS.get(c, (None, None))
    filled_sql = f"count(*) FILTER (WHERE {filled})" if filled else "0"
    equal_sql = f"count(*) FILTER (WHERE {equal})" if equal else "NULL"
    return (
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE p_{c} IS NULL) AS null_count, "
        f"CAST({filled_sql} AS BIGINT) AS filled_count, CAST({equal_sql} AS BIGINT) AS fill_value_rows FROM j"
    )


QUALITY_COUNTS_SQL = (
    f"WITH m AS (SELECT avg({_LOT}) AS mean FROM bronze_houses), "
    f"j AS (SELECT m.mean, mas_vnr_type, {_LOT} AS raw_lot, {_AREA} AS raw_area, "
    + ", ".join(f"{_PREPARED_VALUE.get(c, c)} AS p_{c}" for c in _FEATURES)
    + " FROM bronze_houses, m) "
    + " UNION ALL ".join(_quality_row(c) for c in _FEATURES)
)
