"""Benchmark passages in documents: an exact set join over word windows.

A benchmark item is cut into windows of ``window`` consecutive words (an item of
fewer words is one window).  A document word is *hit* if it lies inside an
occurrence of any window.

The join is prefix-filtered.  A document that holds a window holds each of its
shingles, so it is enough to look for the one that is rarest in the corpus.
Documents send only the places of such shingles, with the words around them;
the position of the shingle in the window then bounds where the window can lie,
and its words are compared exactly.

A bitmap of fixed size tells scanning tasks which shingles can matter; a larger
benchmark makes it less selective, never wrong.

Edge cases: null texts and texts without words hold nothing and are held by
nothing; repeated items and windows count once per item id; rows that share an
id but not the text are judged each on its own, and rows that share both give one
result row; a null item id counts as "".
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 3
BITMAP_LOG2 = 22
# ASCII letters in lower case and digits; every byte of other characters belongs to a word.
_WORD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD).split()


def shingles_of(words: list[bytes], size: int = SHINGLE) -> np.ndarray:
    """Hash of the ``size`` words that start at each place."""
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return _join_hashes(h, size)


def _join_hashes(h: np.ndarray, size: int) -> np.ndarray:
    out = np.full(max(len(h) - size + 1, 0), size, np.uint64)
    for i in range(size):
        out = (out ^ h[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _possible(words: list[bytes], bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a text's shingles, of each size, whose bit is set."""
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    places, hashes = [], []
    for size in range(1, SHINGLE + 1):
        s = _join_hashes(h, size)
        top = s >> np.uint64(64 - BITMAP_LOG2)
        at = np.flatnonzero((bitmap[top >> np.uint64(3)] >> (top & np.uint64(7)).astype(np.uint8)) & 1)
        places.append(at)
        hashes.append(s[at])
    return np.concatenate(places), np.concatenate(hashes)


def _windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Distinct windows: words, shingles, items (the ids that have the window)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, hashes = [], [], []
            for i, t in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(t)
                for at in range(max(len(words) - window + 1, min(len(words), 1))):
                    ids.append(i)
                    found.append(part := words[at : at + window])
                    hashes.append(shingles_of(part, min(SHINGLE, len(part))).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.string()),
                    pa.array(found, pa.list_(pa.binary())),
                    pa.array(hashes, pa.list_(pa.int64())),
                ],
                ["item", "words", "shingles"],
            )

    texts = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text).cast("binary"))
    cut_up = texts.mapInArrow(cut, "item string, words array<binary>, shingles array<long>")
    return cut_up.groupBy("words", "shingles").agg(F.collect_set("item").alias("items"))


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """The values that the top bits of the hashes (the only column) take, as 2^22 bits."""
    top = F.shiftrightunsigned(hashes.columns[0], 64 - BITMAP_LOG2)
    octet, bit = F.shiftright(top, 3), F.pow(F.lit(2), top.bitwiseAND(7)).cast("int")
    out = np.zeros(1 << (BITMAP_LOG2 - 3), np.uint8)
    for r in hashes.groupBy(octet.alias("octet")).agg(F.bit_or(bit).alias("bits")).collect():
        out[r["octet"]] = r["bits"]
    return out


def _frequencies(texts: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """How often shingles that may be the benchmark's occur in the corpus: shingle, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_possible(words_of(t.as_py()), bitmap)[1] for t in batch.column(0)]
            values, n = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"shingle": values.view(np.int64), "n": n.astype(np.int64)})

    return texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def window_index(docs_text: DataFrame, items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Windows keyed by their rarest shingle: shingle, offset (of the shingle), words, items."""
    windows = _windows(items, item_id, text, window).checkpoint()
    places = windows.select("words", "items", F.posexplode("shingles").alias("offset", "shingle"))
    known = _frequencies(docs_text, bitmap_of(places.select("shingle")))
    ranked = places.join(known, "shingle", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest")
    return ranked.groupBy("words", "items").agg(rarest).select("rarest.shingle", "rarest.offset", "words", "items")


def find_windows(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    window: int = 13,
) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, items (sorted ids of items with an occurring window)."""
    texts = docs.select(F.col(text).cast("binary").alias("text"))
    index = window_index(texts, items, item_id, text, window).checkpoint()
    bitmap = bitmap_of(index.select("shingle"))
    id_type = docs.schema[doc_id].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, total, at, shingle, first, around = [], [], [], [], [], []
            texts_of = batch.column(1)
            copies = []
            for i in range(len(batch)):
                t = texts_of[i].as_py()
                words = words_of(t)
                copy = xxhash.xxh64_intdigest(t or b"") >> 1
                places, hashes = _possible(words, bitmap)
                # One row stands for the document itself; its key spreads and matches no words.
                row.append(i)
                at.append(-1)
                shingle.append(copy)
                first.append(0)
                around.append([])
                for p, h in zip(places.tolist(), hashes.view(np.int64).tolist()):
                    row.append(i)
                    at.append(p)
                    shingle.append(h)
                    first.append(start := max(p - window + 1, 0))
                    around.append(words[start : p + window])
                total += [len(words)] * (len(places) + 1)
                copies += [copy] * (len(places) + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row, pa.int64())),
                    pa.array(copies, pa.int64()),
                    pa.array(total, pa.int64()),
                    pa.array(at, pa.int64()),
                    pa.array(shingle, pa.int64()),
                    pa.array(first, pa.int64()),
                    pa.array(around, pa.list_(pa.binary())),
                ],
                ["id", "copy", "n_words", "at", "shingle", "first", "around"],
            )

    schema = f"id {id_type}, copy long, n_words long, at long, shingle long, first long, around array<binary>"
    places = docs.select(F.col(doc_id), F.col(text).cast("binary")).mapInArrow(scan, schema)
    start = F.col("at") - F.col("offset")
    length = F.size("words")
    inside = (start >= F.col("first")) & (start + length <= F.col("n_words"))
    same = F.slice("around", F.greatest(start - F.col("first") + 1, F.lit(1)).cast("int"), length) == F.col("words")
    hit = F.when(inside & same, F.struct(start.alias("start"), (start + length).alias("end")))
    found = (
        places.join(index, "shingle", "left")
        .select("id", "copy", "n_words", hit.alias("hit"), F.when(hit.isNotNull(), F.col("items")).alias("items"))
        .groupBy("id", "copy")
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.collect_set("hit")).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    # Hits in order of their start: each adds the words beyond the furthest end so far.
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate(
        "hits",
        nothing,
        lambda s, h: F.struct(
            (s["n"] + F.greatest(h["end"] - F.greatest(s["end"], h["start"]), F.lit(0))).alias("n"),
            F.greatest(s["end"], h["end"]).alias("end"),
        ),
        lambda s: s["n"],
    )
    return found.select(F.col("id").alias("doc_id"), "n_words", covered.alias("n_hit"), "items")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
