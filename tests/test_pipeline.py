"""The whole job, run twice on the same storage."""

from __future__ import annotations

import datetime as dt
import math
from hearth.plans.pipeline import PipelineConfig, run_landing_to_training_sets
from hearth.session import run_dir


def test_pipeline_runs_twice_with_exact_splits(spark, sf0001):
    config = PipelineConfig(catalog="test", schema="pipeline", root=run_dir(spark, "test_pipeline"))
    first = run_landing_to_training_sets(spark, sf0001, config, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    rows = first.collect()
    n = len(rows)
    assert n > 0
    assert sum(r["split"] == "test" for r in rows) == math.ceil(0.2 * n)
    assert len({r["created_at"] for r in rows}) == 1
    second = run_landing_to_training_sets(spark, sf0001, config, dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc))
    again = second.collect()
    assert sum(r["split"] == "test" for r in again) == math.ceil(0.2 * len(again))
    assert {r["house_id"] for r in rows if r["house_id"]} <= {r["house_id"] for r in again if r["house_id"]}
