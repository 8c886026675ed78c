"""Cleaning stages on rows that share an id, repeat or have none."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

WORDS = ["sun", "rain", "wind", "snow", "fog", "ice"]


def _text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 30)) for _ in range(40))


def _rows(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = map(_text, range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a)]
    kept = corpus_pipeline.drop_near_duplicates(spark, _rows(spark, rows), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (2, b), (3, c), (None, d)])


def test_clean_rows_stay_beside_contaminated_ones_of_the_same_id(spark, tmp_path):
    a, b, c = map(_text, range(3))
    items = spark.createDataFrame([(1, a)], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.drop_contaminated(spark, _rows(spark, [(1, a), (1, b), (None, a), (None, c)]), str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, b), (None, c)])


def test_all_stages_on_odd_rows(spark, tmp_path):
    """Made up: toxic, copied, contaminated, boilerplate, repeated, empty and null rows, and columns with clashing names."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    clean = [(i, f"{_text(i)}\nCookie notice") for i in range(30)]
    toxic = [(100 + i, f"{_text(100 + i)} grumbly\nCookie notice") for i in range(30)]
    odd = [(200, clean[0][1]), (201, _text(999)), (5, clean[5][1]), (202, None), (None, _text(300)), (203, "Cookie notice")]
    rows = [(i, t, f"site{n % 15}", "k", "r", "t", 1) for n, (i, t) in enumerate([*clean, *toxic, *odd])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key string, removed string, token_ids string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 0) for i, _ in clean] + [(i, 1) for i, _ in toxic]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, _text(999))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    got = {r["doc_id"]: r for r in out.collect()}
    assert set(got) == {*range(30), 202, None} and out.count() == len(got)
    assert all(got[i]["text"] == _text(i) and got[i]["n_tokens"] > 0 for i in range(30))
    assert out.columns == [*docs.columns, "token_ids_", "n_tokens"] and got[3]["key"] == "k"
