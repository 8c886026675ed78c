"""Approximate summaries of the landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import approx as A
from hearth.operators.features import FeatureSpec
from hearth.sources.tables import read_table

QUANTILE_COLUMNS = ("lot_area", "gr_liv_area", "total_bsmt_sf", "sale_price")
PROBABILITIES = (0.25, 0.5, 0.75, 0.9)


def approx_column_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and the 90th percentile of size and price columns over all landed rows."""
    landed = read_table(spark, tables_dir, "landed_houses")
    return A.column_quantiles(landed, QUANTILE_COLUMNS, PROBABILITIES)


def approx_distinct_houses_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct houses per landed file (HyperLogLog++)."""
    landed = read_table(spark, tables_dir, "landed_houses")
    files = read_table(spark, tables_dir, "landing_files")
    est = A.distinct_per_group(landed, "file_id", "house_id", files)
    return est.withColumnRenamed("est", "est_houses")


def approx_label_frequencies(spark: SparkSession, tables_dir: str, spec_name: str = "price_features_v1") -> DataFrame:
    """Frequent labels of every categorical feature with their counts."""
    spec = FeatureSpec.from_table(read_table(spark, tables_dir, "feature_roles"), spec_name)
    return A.frequent_labels(read_table(spark, tables_dir, "landed_houses"), spec.categorical)
