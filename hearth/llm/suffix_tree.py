"""Log-probabilities of texts from a probabilistic suffix tree.

A text is a sequence of words and one end mark.  The tree holds contexts: the last one to
``LONGEST`` words before a place, as far as they occur ``frequent`` times and what follows
them differs enough from what follows their parent, the context without its oldest word.
The more text there is, the more contexts the tree holds.  Each predicts the next word by
how often it followed, mixed with the prediction of the longest kept context below it.
What followed a context only once tells how often something new follows, so its share
goes to that mixture (Good-Turing), as does that of words that are not frequent themselves.
The longest kept context makes the prediction.

At the root a word is predicted in two steps: its beginning (two bytes) from the last one
to three bytes before it, then the word among those that begin alike, by its count.  These
short contexts are few, however large the corpus; they form a small tree of their own.

The tree is grown by size: runs of words are counted only where all but their last word
are a frequent context.  Runs of words are known by 64-bit hashes.  They stay in a table
and are joined with each block of documents.

Words that the training texts lack share one symbol, whose probability follows
from the number of rare words (absolute discounting).  The probabilities of all
symbols add up to one at every place.

Edge cases: null, empty and blank texts are an end mark alone; without training
rows every word is unknown with probability one; equal rows are scored each; null
ids stay; word beginnings too rare for a class of their own share one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.contamination import BITMAP_LOG2, bitmap_of
from hearth.session import run_dir

LONGEST = 3  # words of a context
DEPTH = 3  # bytes of a short context
END = b"\n"  # no word holds a line break
BLOCK_BYTES = 16 << 20
PART_BYTES = 1 << 20
_END_FIRST, _END_LAST = int.from_bytes(END + b" ", "big"), int.from_bytes(b" " + END, "big")
# ASCII letters in lower case, white space as spaces.
_PLAIN = bytes(32 if c in b"\t\n\v\f\r" else c for c in range(256)).lower()


class Tree(NamedTuple):
    """Short contexts as (length << 32 | bytes), sorted; log10 chances of each class of beginnings after them."""

    contexts: np.ndarray
    chances: np.ndarray
    class_of: np.ndarray  # by beginning (two bytes)


class Words(NamedTuple):
    """The words of some texts in order, an end mark (hash 0) after each text."""

    hashes: np.ndarray
    first: np.ndarray  # beginning: two bytes
    ending: np.ndarray  # last bytes, a space in front of the whole word included
    place: np.ndarray  # in its text


def words_of(text: bytes | None) -> list[bytes]:
    words = (text or b"").lower().split()
    words.append(END)
    return words


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = _mix(np.arange(1, 257, dtype=np.uint64))


def _read_part(texts: Sequence[bytes | None]) -> Words:
    """``words_of`` for many texts at once."""
    sizes = np.array([len(t or b"") + 1 for t in texts], np.int64)
    data = np.frombuffer(b"  " + b" ".join(t or b"" for t in texts).translate(_PLAIN) + b"  ", np.uint8)
    inside = data != 32
    start = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    end = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    length = end - start
    at = np.cumsum(length) - length
    # A byte counts by its value and its place in the word.
    by_place = _mix(np.arange(1, length.max(initial=0) + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)
    codes = _CODES[data[inside]] * by_place[np.arange(length.sum()) - np.repeat(at, length)]
    hashes = _mix(np.add.reduceat(codes, at)) if len(at) else codes
    wide = data.astype(np.int64)
    ending = np.where(length > 1, wide[end - 3] << 16, 0) | wide[end - 2] << 8 | wide[end - 1]
    ends = np.searchsorted(start, 2 + np.cumsum(sizes))
    n = np.diff(ends, prepend=0) + 1
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    first = np.insert(wide[start] << 8 | wide[start + 1], ends, _END_FIRST)
    return Words(np.insert(hashes, ends, 0), first, np.insert(ending, ends, _END_LAST), place)


def _parts(texts: Sequence[bytes | None], size: int) -> Iterator[Sequence[bytes | None]]:
    part = np.cumsum([len(t or b"") for t in texts]) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (texts[a:b] for a, b in zip(cuts, cuts[1:]))


def read_words(texts: Sequence[bytes | None]) -> Words:
    return Words(*map(np.concatenate, zip(*map(_read_part, _parts(texts, PART_BYTES)))))


def _read_packed(texts: pa.ChunkedArray) -> Iterator[Words]:
    """Words of compressed texts, some texts at a time."""
    for part in _parts(texts.to_pylist(), PART_BYTES):
        yield read_words([decompress(t) for t in part])


def _before(values: np.ndarray, end: int = 0) -> np.ndarray:
    """What stands before each place; ``end``, the value of an end mark, before the first."""
    return np.concatenate([np.array([end], values.dtype), values[:-1]])


def _join(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Hashes of runs of words, from those of the runs without the last word and without the first."""
    return _mix(context * np.uint64(0x9E3779B97F4A7C15) + shorter + np.uint64(1))


def _is_set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    top = hashes >> np.uint64(64 - BITMAP_LOG2)
    return (bitmap[top >> np.uint64(3)] >> (top & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _runs(words: Words, bitmaps: Sequence[np.ndarray], all_words: bool = False) -> Iterator[tuple[np.ndarray, ...]]:
    """For contexts of one word, two and so on, the places where a frequent word (or any) follows a frequent context.

    With each place come hashes: of the context, and of the run that ends with the word, without its first word.
    """
    run = words.hashes
    wanted = all_words or _is_set(bitmaps[0], run) if bitmaps else False
    for size, bitmap in enumerate(bitmaps, 1):
        context = _before(run)
        # The end mark before a text counts as a word.
        at = np.flatnonzero(_is_set(bitmap, context) & wanted & (words.place >= size - 1))
        yield at, context[at], run[at]
        run = _join(context, run)


def _count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs, and (``run`` is null) how often beginnings follow word ends: run, before, beginning, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            words = read_words(batch.column(0).to_pylist())
            runs, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
            short, times = np.unique(_before(words.ending, _END_LAST) << 16 | words.first, return_counts=True)
            columns = [
                pa.concat_arrays([pa.array(runs.view(np.int64)), pa.nulls(len(short), pa.int64())]),
                pa.array(np.concatenate([np.zeros(len(runs), np.int64), short >> 16])),
                pa.array(np.concatenate([words.first[at], short & 0xFFFF])),
                pa.array(np.concatenate([n, times])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["run", "before", "beginning", "n"])

    met = texts.mapInArrow(count, "run long, before long, beginning long, n long")
    return met.groupBy("run", "before", "beginning").agg(F.sum("n").alias("n"))


def _count_contexts(texts: DataFrame, bitmaps: Sequence[np.ndarray]) -> DataFrame:
    """Words that follow contexts of as many words as there are bitmaps, more than once: context, shorter, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            *_, (_, context, shorter) = _runs(read_words(batch.column(0).to_pylist()), bitmaps)
            _, at, n = np.unique(_join(context, shorter), return_index=True, return_counts=True)
            order = np.argsort(context[at])  # equal contexts side by side take little space
            columns = [pa.array(x.view(np.int64)) for x in (context[at][order], shorter[at][order])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n[order])], ["context", "shorter", "n"])

    met = texts.mapInArrow(count, "context long, shorter long, n long")
    return met.groupBy("context", "shorter").agg(F.sum("n").alias("n")).where("n > 1")


def _name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the hash of the run in the place of ``shorter``, the second column."""
    for batch in batches:
        context, shorter = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
        columns = [batch.column(0), pa.array(_join(context, shorter).view(np.int64)), *batch.columns[2:]]
        yield pa.RecordBatch.from_arrays(columns, ["context", "run", *batch.schema.names[2:]])


def grow_contexts(
    texts: DataFrame, words: DataFrame, n_words: int, frequent: int, folder: str, divergence: float = 0.01
) -> tuple[DataFrame, list[np.ndarray]]:
    """The contexts of whole words, and bitmaps of the frequent ones of each size.

    Rows are runs of words with their count ``n``, or contexts with ``total``, their own count,
    and ``rest``, how often something followed that the context does not predict by itself.
    ``words`` are runs of one word, ``n_words`` in all.
    """
    tree, bitmaps = words.select("run", "n"), []
    below = words.select("run", "n", F.lit(n_words).cast("long").alias("total"))
    for size in range(1, LONGEST + 1):
        often = below.where(F.col("n") >= frequent)
        bitmap = bitmap_of(often.select(F.col("run").alias("hash")))
        if not bitmap.any():
            break
        bitmaps.append(bitmap)
        totals = often.select(F.col("run").alias("context"), F.col("n").alias("total"))
        share = F.col("n") / F.col("total")
        parents = (often if size == 1 else below).select(F.col("run").alias("shorter"), share.cast("float").alias("expected"))
        runs = _count_contexts(texts, bitmaps).join(totals, "context").join(parents, "shorter")
        runs = runs.select("context", "shorter", "n", "total", "expected")
        named = runs.mapInArrow(_name_runs, "context long, run long, n long, total long, expected float")
        named.write.parquet(f"{folder}/contexts_{size}")
        below = texts.sparkSession.read.parquet(f"{folder}/contexts_{size}")
        gain = F.sum(share * F.ln(share / F.col("expected")))
        rest = (F.col("total") - F.sum("n")).alias("rest")
        sums = below.groupBy("context", "total").agg(rest, gain.alias("gain"), F.sum("expected").alias("expected"))
        other = F.col("rest") / F.col("total")
        new = F.when(other > 0, other * F.ln(other / F.greatest(1 - F.col("expected"), F.lit(1e-9)))).otherwise(0)
        kept = sums.where(F.col("gain") + new >= divergence).select(F.col("context").alias("run"), "total", "rest")
        tree = tree.unionByName(below.select("run", "n"), allowMissingColumns=True).unionByName(kept, allowMissingColumns=True)
    return tree, bitmaps


def grow_tree(met: DataFrame, mass: float = 1e-4, divergence: float = 0.01) -> Tree:
    """The tree of short contexts.

    At most ``DEPTH`` / ``mass`` contexts come to the driver, with the beginnings that
    follow them; beginnings below ``mass`` are one class, so there are at most 1 / ``mass``.
    """
    by_beginning = met.groupBy("beginning").agg(F.sum("n").alias("n")).collect()  # two bytes: 65,536 rows at most
    total = sum(r["n"] for r in by_beginning)
    frequent = sorted(r["beginning"] for r in by_beginning if r["n"] >= mass * total)
    class_of = np.zeros(1 << 16, np.int64)
    class_of[frequent] = np.arange(1, len(frequent) + 1)

    sizes = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DEPTH).cast("long"))).alias("size")
    context = F.expr("shiftleft(size, 32) | (before & (shiftleft(1L, cast(8 * size as int)) - 1))").alias("context")
    known = F.when(F.col("beginning").isin(frequent), F.col("beginning")).otherwise(-1) if frequent else F.lit(-1)
    suffixes = met.select("before", known.alias("beginning"), "n", sizes).select(context, "beginning", "n")
    by_class = suffixes.groupBy("context", "beginning").agg(F.sum("n").alias("n"))
    contexts = by_class.groupBy("context").agg(F.collect_list(F.struct("beginning", "n")).alias("next"), F.sum("n").alias("n"))
    rows = contexts.where(F.col("n") >= mass * total).select("context", "next").collect()
    return _prune({r["context"]: r["next"] for r in rows}, class_of, divergence)


def _prune(nexts: dict[int, list], class_of: np.ndarray, divergence: float) -> Tree:
    """Smooth every context with its parent and keep those that differ from it."""
    classes = int(class_of.max()) + 1
    kept: dict[int, np.ndarray] = {}
    smooth: dict[int, np.ndarray] = {}
    for context in sorted(nexts):  # shorter ones first
        size = context >> 32
        n = np.zeros(classes)
        for beginning, times in nexts[context]:
            n[class_of[beginning] if beginning >= 0 else 0] += times
        if size == 0:
            kept[0] = smooth[0] = (n + 1) / (n.sum() + classes)
            continue
        below = smooth[((size - 1) << 32) | (context & ((1 << 8 * (size - 1)) - 1))]  # as frequent at least
        new = np.count_nonzero(n)
        smooth[context] = p = (n + new * below) / (n.sum() + new)
        if float((p * np.log(p / below)).sum()) >= divergence:
            kept[context] = p
    kept.setdefault(0, np.full(classes, 1 / classes))
    keys = sorted(kept)
    return Tree(np.array(keys), np.log10(np.array([kept[k] for k in keys])).astype(np.float32), class_of)


def _states(ending: np.ndarray, tree: Tree) -> np.ndarray:
    """The longest kept short context of words with these ends."""
    state = np.zeros(len(ending), np.int64)
    for size in range(1, DEPTH + 1):  # a longer context takes the place of a shorter one
        key = size << 32 | (ending & ((1 << 8 * size) - 1))
        found = np.minimum(np.searchsorted(tree.contexts, key), len(tree.contexts) - 1)
        state = np.where(tree.contexts[found] == key, found, state)
    return state


class _Lookup:
    """Values by run; zero for runs that the table lacks."""

    def __init__(self, rows: pa.Table, *names: str):
        runs = rows.column("run").to_numpy().view(np.uint64)
        order = np.argsort(runs)
        self.runs = np.append(runs[order], np.uint64(2**64 - 1))
        self.values = [np.append(rows.column(name).to_numpy()[order], 0) for name in names]

    def __call__(self, runs: np.ndarray) -> list[np.ndarray]:
        asked, back = np.unique(runs, return_inverse=True)  # in order, the table is searched much faster
        found = np.searchsorted(self.runs, asked)
        found[self.runs[found] != asked] = len(self.runs) - 1
        return [values[found][back] for values in self.values]


def score_texts(
    docs: DataFrame, doc_id: str, text: str, learns: Column, frequent: int = 1_000, **options: float
) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Documents for which ``learns`` is true are the training corpus.  ``base_score``
    is the log10 probability under add-one unigram counts, ``score`` under the tree.
    """
    t = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"), learns.alias("learns"))
    training = t.where("learns").select("text")
    folder = run_dir(docs.sparkSession, "suffix_tree")
    _count_words(training).write.parquet(f"{folder}/words")
    met = docs.sparkSession.read.parquet(f"{folder}/words")
    words = met.where("run IS NOT NULL")
    once, twice = (F.coalesce(F.sum((F.col("n") == i).cast("long")), F.lit(0)) for i in (1, 2))
    n, v, n1, n2 = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), once, twice).first()
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    unknown = (discount * v + 1) / (n + 1)
    short = grow_tree(met.where("run IS NULL"), **options)
    tree, bitmaps = grow_contexts(training, words, n, frequent, folder)
    in_class = np.zeros(int(short.class_of.max()) + 1)
    for r in words.groupBy("beginning").agg(F.sum(F.col("n") - discount).alias("n")).collect():
        in_class[short.class_of[r["beginning"]]] += r["n"]
    in_class = np.maximum(in_class, 1e-9)
    size = t.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    # Every core gets a block, unless blocks would become very small.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(1 + size // BLOCK_BYTES, min(2 * cores, 1 + 16 * size // BLOCK_BYTES))
    block = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(n_blocks)).cast("int")
    id_type = docs.schema[doc_id].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([compress(text or b"", 1) for text in batch.column("text").to_pylist()], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", packed)

    # Texts are most of what is shuffled, and take half the space when packed.
    columns = f"doc_id {id_type}, text binary, learns boolean, block int"
    blocks = t.withColumn("block", block).mapInArrow(pack, columns)

    def distinct(rows: pa.Table) -> pa.Table:
        found = []
        for words in _read_packed(rows.column("text")):
            found += [np.unique(words.hashes), *(np.unique(_join(*run)) for _, *run in _runs(words, bitmaps))]
        runs = np.unique(np.concatenate(found))
        at = np.full(len(runs), rows.column("block")[0].as_py(), np.int32)
        return pa.table([pa.array(at), pa.array(runs.view(np.int64))], ["block", "run"])

    asked = blocks.groupBy("block").applyInArrow(distinct, "block int, run long")
    columns = [F.col(c) if c in tree.columns else F.lit(None).cast("long").alias(c) for c in ("run", "n", "total", "rest")]
    answers = asked.join(tree.select(*columns), "run")

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        is_count = pa.compute.is_valid(known.column("n"))
        counts = _Lookup(known.filter(is_count), "n")
        contexts = _Lookup(known.filter(pa.compute.invert(is_count)), "total", "rest")
        scored = []
        for words in _read_packed(rows.column("text")):
            (c,) = counts(words.hashes)
            classes, state = short.class_of[words.first], _states(_before(words.ending, _END_LAST), short)
            within = np.maximum(c - discount, 1e-9) / in_class[classes]
            chance = np.where(c > 0, (1 - unknown) * 10.0 ** short.chances[state, classes] * within, unknown)
            for at, context, shorter in _runs(words, bitmaps, all_words=True):  # a longer context takes the place of a shorter one
                total, rest = contexts(context)
                is_kept = total > 0
                at, run, total, rest = at[is_kept], _join(context, shorter)[is_kept], total[is_kept], rest[is_kept]
                chance[at] = (counts(run)[0] + (rest + 1) * chance[at]) / (total + 1)
            starts = np.flatnonzero(words.place == 0)
            values = np.ones(len(c), np.int64), (c > 0).astype(np.int64), np.log10((c + 1) / (n + v + 1)), np.log10(chance)
            scored.append([np.add.reduceat(x, starts) for x in values])
        return pa.table(
            [rows.column("doc_id"), rows.column("learns"), *map(np.concatenate, zip(*scored))],
            ["doc_id", "learns", "n_tokens", "n_known", "base_score", "score"],
        )

    schema = f"doc_id {id_type}, learns boolean, n_tokens long, n_known long, base_score double, score double"
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
    held_out = ~F.col("learns")
    train_tokens = F.lit(n).cast("long").alias("train_tokens")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", train_tokens, "base_score", "score")
