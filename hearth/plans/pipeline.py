"""The whole job: provider extracts -> landed batches -> keyed table -> training sets.

Three steps run in order and hand data over only through storage:

1. land: every extract is sampled (exact size, seeded) and landed as a
   timestamped CSV batch in the volume's landing folder;
2. load: the batches not loaded yet, those of an interrupted run included, are
   read by header name and merged one by one, in name order, into the keyed raw
   table (identical rows once per batch, upsert by key, schema growth), each
   merge a new version with change rows; a restartable stream then copies the
   change rows into the history table;
3. prepare: features per the spec, an exact 80/20 seeded split, and the
   train and test tables replaced with one run timestamp.

Catalog, schema, volume, table and key are job parameters.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.operators.features import FeatureSpec, preprocess
from hearth.plans.features import SEED, SPEC, TEST_SIZE, save_training_sets, split_features
from hearth.plans.files import land_extracts
from hearth.session import run_timestamp, shared_dir
from hearth.sources.catalog import Namespace
from hearth.sources.csv import landed_batches, read_csv_by_header
from hearth.sources.keyed import KeyedTable
from hearth.sources.tables import KEY, read_table, record_columns
from hearth.streaming.keyed import copy_changes


@dataclass(frozen=True)
class PipelineConfig:
    catalog: str = "dev"
    schema: str = "house_prices"
    volume: str = "landing"
    table: str = "bronze_houses"
    key: str = KEY
    spec_name: str = SPEC
    fraction: float = 0.1
    seed: int = SEED
    test_size: float = TEST_SIZE
    root: str | None = None

    def storage(self, spark: SparkSession) -> str:
        base = self.root or f"{shared_dir(spark)}/hearth/pipeline"
        return f"{base}/{self.catalog}/{self.schema}"


def load_batches(spark: SparkSession, table: KeyedTable, landing_dir: str, schema: T.StructType) -> None:
    """Merge every batch of a landing folder that the keyed table hasn't loaded yet, in name order.

    Batches of one name, from several extracts, are merged in the order of their downloads.
    """
    for name, path in landed_batches(spark, landing_dir):
        extract = re.search(r"/extract=([^/]+)/[^/]+$", path)
        tag = f"batch:{name}" + (f" of {extract[1]}" if extract else "")
        if not table.has_tag(tag):
            table.upsert(read_csv_by_header(spark, path, schema, source_col=None), tag=tag)


def run_landing_to_training_sets(
    spark: SparkSession,
    tables_dir: str,
    config: PipelineConfig = PipelineConfig(),
    run_time: _dt.datetime | None = None,
) -> DataFrame:
    """Run landing, keyed load and training-set preparation; return the train and test rows."""
    run_time = run_time or run_timestamp()
    stamp = run_time.strftime("%Y%m%d_%H%M%S")
    root = config.storage(spark)
    landing = f"{root}/volumes/{config.volume}"
    extracts = read_table(spark, tables_dir, "provider_rows")
    schema = extracts.select(*record_columns(extracts)).schema

    work = f"{root}/work/kept_{stamp}_{uuid.uuid4().hex[:8]}"
    land_extracts(extracts, landing, work, config.fraction, config.seed, run_time)

    bronze = KeyedTable(spark, f"{root}/tables/{config.table}", config.key)
    load_batches(spark, bronze, landing, schema)
    copy_changes(bronze, f"{root}/tables/{config.table}_history", f"{root}/checkpoints/{config.table}_history")

    spec = FeatureSpec.from_table(read_table(spark, tables_dir, "feature_roles"), config.spec_name)
    features = preprocess(bronze.read(), spec)
    labelled = split_features(features, config.test_size, config.seed).withColumn(
        "created_at", F.lit(run_time).cast("timestamp")
    )
    out = save_training_sets(spark, labelled, run_time, Namespace(config.catalog, config.schema))
    return out.select(*features.columns, "split", "created_at")
