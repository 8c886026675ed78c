"""Languages, ranked search and resampling against direct computations on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.llm import languages, lexical, resampling

TERM = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


# Made up: two invented languages that share no word.
_SYLLABLES = {"aa": ["ta", "ko", "mi", "ru", "shi"], "bb": ["ber", "stom", "gelt", "fru", "zech"]}


def _sentence(rng, name, n):
    return " ".join("".join(rng.choices(_SYLLABLES[name], k=2)) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(_sentence(rng, name, 3 if i % 4 else 900), name) for i in range(120) for name in ("aa", "bb")]
    learned = languages.learn(spark.createDataFrame([*rows, *rows[:1] * 500, (None, "aa"), ("x", None)], "text string, name string"), "text", "name")
    assert [x.name for x in learned] == ["aa", "bb"]
    new = [(_sentence(rng, name, n), name) for n in (4, 40, 3000) for name in ("aa", "bb") for _ in range(5)]
    new += [(None, "und"), ("", "und"), (" 12 ²!?", "und")]
    told = spark.createDataFrame(new, "text string, name string").select("name", languages.identify(F.col("text"), learned).alias("told"))
    for r in told.withColumn("sure", languages.language_or_none(F.col("told"))).collect():
        assert r["told"]["name"] == r["name"] and 0 <= r["told"]["margin"] <= 1
        assert r["sure"] == (None if r["name"] == "und" else r["name"])


def test_languages_without_evidence(spark):
    texts = spark.createDataFrame([("takomi",), (None,)], "text string")
    for rows, expected in (([], "und"), ([("takomi", "aa")], "aa")):
        learned = languages.learn(spark.createDataFrame(rows, "text string, name string"), "text", "name")
        told = [r["told"] for r in texts.select(languages.identify(F.col("text"), learned).alias("told")).collect()]
        assert [(t["name"], t["margin"]) for t in told] == [(expected, 0), ("und", 0)]


def _ranked(docs, items, k):
    """Score every document for every item."""
    held = [(d, Counter(_terms(t))) for d, t in docs]
    sizes = [sum(c.values()) for _, c in held]
    n, total = sum(1 for s in sizes if s), sum(sizes)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for (doc, c), size in zip(held, sizes):
            m = 25 + 75 * size * n // max(total, 1)
            points = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if c[t])
            if points > 0:
                scores.append((-points, doc is None, doc))
        out += [(item, i + 1, doc, -points) for i, (points, _, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [(1_000, 50_000), (2, 50_000), (1_000, 5)])
def test_search_equals_scoring_every_document(spark, monkeypatch, sizes):
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", sizes[0])
    monkeypatch.setattr(lexical, "BLOCK_TERMS", sizes[1])
    rng = random.Random(2)
    words = [f"w{int(rng.expovariate(0.1))}" for _ in range(3000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 200])))) for i in range(300)]
    docs += [(1000 + i, docs[3][1]) for i in range(100)] + [(None, docs[3][1]), (7, None), (8, ""), (9, "!?"), (5, docs[5][1]), (2000, "Ärger W1,W1")]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(5)] + [(10, docs[3][1].upper()), (11, None), (12, "nowhere"), (13, "Ärger w1 w1"), (None, "w1")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    found = lexical.search(frame, spark.createDataFrame([*items, items[0]], "item_id long, text string"), 10)
    assert sorted((tuple(r) for r in found.collect()), key=str) == _ranked(docs, items, 10)


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert lexical.search(docs.limit(0), items).count() == 0
    assert lexical.search(docs, items.limit(0)).count() == 0


def test_runs_of_words_hash_like_their_text():
    n, found = resampling.features_of("Two  WORDS, 3é".encode(), 3)
    runs = ["two", "words", "3é", "two words", "words 3é", "two words 3é"]
    assert n == 3 and found == [zlib.crc32(r.encode()) for r in runs]
    assert resampling.features_of(None, 2) == (0, [])


@pytest.mark.parametrize("size", [1, 2])
def test_draw_equals_direct_computation(spark, tmp_path, size):
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices(["sun", "Rain", "fog", "ice", "Wind"], k=rng.choice([3, 25, 60])))) for i in range(200)]
    docs += [(900, None), (901, ""), (3, docs[3][1]), (None, "fog " * 30)]
    target = [("sun rain " * 9,), (None,)]

    def buckets(text):
        w = _terms(text)
        return [zlib.crc32(" ".join(w[i : i + k]).encode()) % 50 for k in range(1, size + 1) for i in range(len(w) - k + 1)]

    s, t = (Counter(b for row in rows for b in buckets(row[-1])) for rows in (docs, target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s.values()) + 50) / ((s[b] + 1) * (sum(t.values()) + 50)))) for b in range(50)]
    rows = []
    for doc, text in docs:
        h = int(hashlib.sha256(f"9:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets(text))
        rows.append((doc, len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    long_enough = sorted((r for r, d in zip(rows, docs) if len(_terms(d[1])) >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = long_enough[: 30 * len(long_enough) // 100]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string").repartition(3)
    out = resampling.resample(frame, spark.createDataFrame(target, "text string"), str(tmp_path / "a"), 30, size, 50, seed=9).collect()
    assert Counter(tuple(r)[:4] for r in out) == Counter(rows)
    assert [tuple(r)[:4] for r in sorted((r for r in out if r["rank"]), key=lambda r: r["rank"])] == drawn
    assert sorted(r["rank"] for r in out if r["rank"]) == list(range(1, len(drawn) + 1))


def test_draw_from_nothing(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(docs, docs.select("text"), str(tmp_path / "a")).count() == 0
    assert np.all(resampling.gains(np.zeros(4, np.int64), np.zeros(4, np.int64)) == 0)
