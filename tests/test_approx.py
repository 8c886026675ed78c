"""Approximate summaries stay within their stated bounds."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from hearth.plans import approx
from hearth.sources.tables import read_table


def test_quantiles_within_rank_error(spark, sf001):
    landed = read_table(spark, sf001, "landed_houses")
    got = approx.approx_column_quantiles(spark, sf001).collect()
    for r in got:
        values = sorted(x[0] for x in landed.select(r["column_name"]).where(F.col(r["column_name"]).isNotNull()).collect())
        n = len(values)
        below = sum(1 for v in values if v < r["value"])
        at_or_below = sum(1 for v in values if v <= r["value"])
        assert r["value"] in set(values)
        assert below <= r["q"] * n + 0.01 * n
        assert at_or_below >= r["q"] * n - 0.01 * n


def test_distinct_houses_within_five_percent(spark, sf001):
    landed = read_table(spark, sf001, "landed_houses")
    exact = {r[0]: r[1] for r in landed.groupBy("file_id").agg(F.count_distinct("house_id")).collect()}
    for r in approx.approx_distinct_houses_per_file(spark, sf001).collect():
        e = exact.get(r["file_id"], 0)
        assert abs(r["est_houses"] - e) <= 0.05 * e


def test_frequent_labels_bounds(spark, sf001):
    landed = read_table(spark, sf001, "landed_houses")
    got = {(r["column_name"], r["label"]): r["est_count"] for r in approx.approx_label_frequencies(spark, sf001).collect()}
    columns = {c for c, _ in got}
    for c in columns:
        counts = Counter(x[0] for x in landed.select(c).where(F.col(c).isNotNull()).collect())
        n = sum(counts.values())
        for label, k in counts.items():
            if k >= 0.01 * n:
                assert abs(got[(c, label)] - k) <= 0.001 * n
            if k < 0.005 * n:
                assert (c, label) not in got
