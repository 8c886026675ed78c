"""Draw documents that resemble a target: importance resampling by hashed n-grams.

A text is lower-cased (A-Z) and split into words by one byte table; its features
are all runs of up to ``size`` words, hashed into buckets.  A bucket's gain is the
log ratio of its share of the target's features to its share of the documents'.
A document weighs the sum of the gains of its features.  Gumbel noise, fixed by the
seed and the document's id, turns the highest scores into a random draw without
replacement in proportion to the weights.

Everything but the bucket counts stays on the executors: ranks come from a sort
that is spread over many tasks.

Edge cases: null and blank texts have no features and weight 0; repeated rows are
counted, scored and drawn each on its own, with the same score; documents without
an id share one score, and lose ties; without documents or target texts all gains
follow from the counts that there are.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.rows import global_rank

# Letters in lower case, digits and the bytes of other characters; the rest separates words.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def features_of(text: bytes | None, size: int) -> tuple[int, list[int]]:
    """Number of words, and the checksum of every run of 1 to ``size`` words joined by a space."""
    words = (text or b"").translate(WORD_BYTES).split()
    runs = list(map(zlib.crc32, words))
    found = runs[:]
    for longer in range(1, size):
        # A checksum goes on where the shorter run's stopped.
        runs = [zlib.crc32(word, zlib.crc32(b" ", run)) for run, word in zip(runs, words[longer:])]
        found += runs
    return len(words), found


def count_buckets(texts: DataFrame, text: str, size: int, buckets: int) -> np.ndarray:
    """Features of all texts by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()  # ``buckets`` entries at most
        for batch in batches:
            features: Counter[int] = Counter()
            for t in batch.column(0):
                features.update(features_of(t.as_py(), size)[1])
            for feature, n in features.items():
                seen[feature % buckets] += n
        yield pa.RecordBatch.from_pydict(
            {"bucket": pa.array(list(seen.keys()), pa.int64()), "n": pa.array(list(seen.values()), pa.int64())}
        )

    counts = texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for r in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's shares, one feature added to every bucket."""
    n, (s_all, t_all) = len(source), (int(source.sum()), int(target.sum()))
    pairs = zip(source.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n)))) for s, t in pairs], np.int64)


def weigh(docs: DataFrame, text: str, gain: np.ndarray, size: int) -> DataFrame:
    """``docs`` with n_words, n_features and weight in place of the text column."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(*others, F.col(text).cast("binary").alias("text"))
    kept = docs.select(*others).schema

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = []
            for t in batch.column(batch.num_columns - 1):
                n_words, features = features_of(t.as_py(), size)
                hashed = np.array(features, np.int64) % len(gain)
                measured.append((n_words, len(features), int(gain[hashed].sum())))
            columns = [pa.array(c, pa.int64()) for c in (zip(*measured) if measured else ([], [], []))]
            names = [*batch.schema.names[:-1], "n_words", "n_features", "weight"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names)

    out = kept.add("n_words", "long").add("n_features", "long").add("weight", "long")
    return rows.mapInArrow(measure, out)


def gumbel(doc_id: Column, seed: int) -> Column:
    """Noise in thousandths from the first 32 bits of a digest of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(chance)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    work_dir: str,
    percent: int = 10,
    size: int = 1,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_features, weight, score and rank.

    ``percent`` of the documents with at least ``min_words`` words are drawn; the
    others have no rank.  ``target`` has a column text.  ``work_dir`` is a new
    folder that all executors see.
    """
    gain = gains(count_buckets(docs, "text", size, buckets), count_buckets(target, "text", size, buckets))
    weighed = weigh(docs.select("doc_id", "text"), "text", gain, size)
    scored = weighed.select(
        "doc_id", "n_features", "weight", (F.col("weight") + gumbel(F.col("doc_id"), seed)).alias("score"),
        (F.col("n_words") < min_words).alias("short"),
    )
    scored = scored.withColumn("behind", -F.col("score")).withColumn("unnamed", F.col("doc_id").isNull())
    ranked = global_rank(scored, ["short", "behind", "unnamed", "doc_id"], "rank", work_dir)
    drawn = percent * ranked.where("NOT short").count() // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked.select("doc_id", "n_features", "weight", "score", rank)
