"""Ranked lexical search: the best documents of a whole corpus for each query item.

Documents are reduced to the terms that items ask for, most frequent first, with
the number of occurrences (tf).  Sorted, these vectors form a prefix tree whose
branches are runs of neighbours that begin alike.  A branch is bounded by the score
that an imaginary document would get which held every term of the branch as often
as any of its documents and were as short as the shortest.  The search goes through
the tree depth first and leaves out branches in which no item can improve its
``k`` best.

A term scores ``w * (10^9 tf div (1000 tf + 8 m))``: its rarity ``w``, saturating
in tf, less for documents longer (``m``) than the mean.  All but ``w`` is whole
numbers, so results don't depend on the order of work.

Items are looked up in blocks of bounded size, each against all documents.  A task
keeps ``k`` documents for each item of a block.

Edge cases: null texts and texts without terms match nothing; repeated document
rows are ranked each; identical item rows count once; rows that share an item's id
but not its text are ranked each on its own; among equal scores the smaller id comes
first and a null id last.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.contamination import words_of

# Items, and distinct terms unless one item alone has more, that are looked up at once.
BLOCK_ITEMS = 1_000
BLOCK_TERMS = 50_000
# A branch of so few documents is scored without looking for further branches.
LEAF = 16


class Items(NamedTuple):
    """Items by term, the most frequent term first.

    Entries ``first[t]`` to ``first[t + 1]`` of ``item`` and ``times`` name the items
    that hold term t, and how often.
    """

    n: int
    place: np.ndarray  # of a term as documents were reduced, in order of frequency
    weight: np.ndarray
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, Counter[bytes]]]]:
    """(item id, terms) of items that hold any, a bounded number at a time."""
    block, terms = [], set()
    for item_id, text in items.distinct().toLocalIterator():
        asked = Counter(words_of(text))
        if not asked:
            continue
        if block and (len(block) == BLOCK_ITEMS or len(terms | asked.keys()) > BLOCK_TERMS):
            yield block
            block, terms = [], set()
        block.append((item_id, asked))
        terms |= asked.keys()
    if block:
        yield block


def restrict(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Per document (doc_id, binary text): doc_id, n (all its terms), terms and tf (those in ``terms``, by place)."""

    def reduce_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {t: i for i, t in enumerate(terms)}
        for batch in batches:
            n, found, tf = [], [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                held = Counter(words)
                shared = held.keys() & place.keys()
                n.append(len(words))
                found.append([place[t] for t in shared])
                tf.append([held[t] for t in shared])
            numbers = [pa.array(n, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(tf, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers], ["doc_id", "n", "terms", "tf"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(reduce_texts, f"doc_id {id_type}, n long, terms array<int>, tf array<int>")


def _index(block: list[tuple[object, Counter[bytes]]], terms: list[bytes], df: dict[int, int], n_docs: int) -> Items:
    order = sorted(range(len(terms)), key=lambda t: (-df.get(t, 0), t))
    place = np.empty(len(terms), np.int64)
    place[order] = np.arange(len(terms))
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df.get(t, 0) + 1))) for t in order]
    at = {t: int(place[i]) for i, t in enumerate(terms)}
    entries = sorted((at[t], item, times) for item, (_, asked) in enumerate(block) for t, times in asked.items())
    term, item, times = np.array(entries, np.int64).T
    first = np.searchsorted(term, np.arange(len(terms) + 1))
    return Items(len(block), place, np.array(weight, np.int64), first, item, times)


def score(owner: np.ndarray, term: np.ndarray, tf: np.ndarray, m: np.ndarray, items: Items) -> np.ndarray:
    """Scores of documents (rows, one for each of ``m``) for every item; ``owner`` is the row of each term."""
    value = items.weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[owner]))
    asked = items.first[term + 1] - items.first[term]
    ends = np.cumsum(asked)
    entry = np.arange(ends[-1] if len(ends) else 0) + np.repeat(items.first[term] + asked - ends, asked)
    out = np.zeros(len(m) * items.n, np.int64)
    np.add.at(out, np.repeat(owner * items.n, asked) + items.item[entry], np.repeat(value, asked) * items.times[entry])
    return out.reshape(len(m), items.n)


class Tree:
    """Restricted documents sorted by their terms; neighbours that begin alike are a branch."""

    def __init__(self, ids: list, terms: pa.ListArray, tf: pa.ListArray, m: np.ndarray, items: Items):
        sizes = np.diff(terms.offsets.to_numpy())
        owner = np.repeat(np.arange(len(ids)), sizes)
        term = items.place[terms.flatten().to_numpy()]
        by_term = np.lexsort((term, owner))
        term, tf = term[by_term], tf.flatten().to_numpy().astype(np.int64)[by_term]
        ends = np.cumsum(sizes)
        spelled = term.astype(">u4").tobytes()  # sorts like the terms
        paths = [spelled[4 * (end - size) : 4 * end] for end, size in zip(ends.tolist(), sizes.tolist())]
        order = sorted(range(len(ids)), key=paths.__getitem__)
        self.items = items
        self.ids = [ids[i] for i in order]
        self.m = m[order]
        self.paths = [np.frombuffer(paths[i], ">u4") for i in order]
        self.start = np.concatenate([[0], np.cumsum(sizes[order])])
        moved = np.concatenate([np.arange(ends[i] - sizes[i], ends[i]) for i in order]) if ids else np.empty(0, np.int64)
        self.term, self.tf = term[moved], tf[moved]

    def bound(self, low: int, high: int) -> np.ndarray:
        """The most that documents low to high can score for each item."""
        part = slice(self.start[low], self.start[high])
        order = np.argsort(self.term[part], kind="stable")
        term, tf = self.term[part][order], self.tf[part][order]
        at = np.flatnonzero(np.diff(term, prepend=-1))
        most = np.maximum.reduceat(tf, at) if len(at) else tf
        return score(np.zeros(len(at), np.int64), term[at], most, self.m[low:high].min(keepdims=True), self.items)[0]

    def branches(self, low: int, high: int) -> list[tuple[int, int]]:
        """Documents low to high by the first term in which they differ; none if all are alike."""
        a, b = self.paths[low], self.paths[high - 1]
        both = min(len(a), len(b))
        differs = np.flatnonzero(a[:both] != b[:both])
        depth = int(differs[0]) if len(differs) else both
        if depth == both and len(a) == len(b):
            return []
        here = [int(p[depth]) if len(p) > depth else -1 for p in self.paths[low:high]]
        cuts = [low, *(np.flatnonzero(np.diff(here)) + low + 1).tolist(), high]
        return list(zip(cuts, cuts[1:]))

    def scores(self, low: int, high: int) -> np.ndarray:
        part = slice(self.start[low], self.start[high])
        owner = np.repeat(np.arange(high - low), np.diff(self.start[low : high + 1]))
        return score(owner, self.term[part], self.tf[part], self.m[low:high], self.items)


class Best:
    """The ``k`` best documents of every item so far."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.found: list[list[tuple]] = [[] for _ in range(n_items)]
        self.needed = np.ones(n_items, np.int64)  # the least score that can still change an item's result

    def search(self, tree: Tree) -> None:
        open_branches = [(0, len(tree.ids))] if tree.ids else []
        while open_branches:
            low, high = open_branches.pop()
            if not (tree.bound(low, high) >= self.needed).any():
                continue
            parts = tree.branches(low, high) if high - low > LEAF else []
            if parts:
                open_branches.extend(reversed(parts))
                continue
            for at in range(low, high, LEAF):
                scores = tree.scores(at, min(at + LEAF, high))
                for doc, item in np.argwhere(scores >= self.needed).tolist():
                    self.offer(item, int(scores[doc, item]), tree.ids[at + doc])

    def offer(self, item: int, points: int, doc_id: object) -> None:
        found = self.found[item]
        insort(found, (-points, doc_id is None, doc_id))
        if len(found) > self.k:
            found.pop()
        if len(found) == self.k:
            self.needed[item] = -found[-1][0]


def _search_block(docs: DataFrame, block: list[tuple[object, Counter[bytes]]], k: int) -> DataFrame:
    terms = sorted(set().union(*(asked for _, asked in block)))
    vectors = restrict(docs, terms).checkpoint()
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = {r["term"]: r["count"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    items = _index(block, terms, df, n_docs)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(items.n, k)
        schema = None
        for batch in batches:
            schema = batch.schema
            m = np.array([25 + 75 * n * n_docs // n_terms for n in batch.column(1).to_pylist()], np.int64)
            best.search(Tree(batch.column(0).to_pylist(), batch.column(2), batch.column(3), m, items))
        if schema is not None:
            rows = [(item, x[2], -x[0]) for item, found in enumerate(best.found) for x in found]
            item, doc_id, points = zip(*rows) if rows else ([], [], [])
            columns = [pa.array(item, pa.int32()), pa.array(doc_id, schema.field("doc_id").type), pa.array(points, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    held = vectors.where(F.size("terms") > 0)
    return held.mapInArrow(search, f"item int, doc_id {id_type}, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Per item (item_id, text) its ``k`` best documents (doc_id, text): item_id, rank, doc_id, score.

    Only documents that share a term with an item, at a score above 0, are ranked.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    parts = [spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")]
    order = [F.desc("score"), F.col("doc_id").asc_nulls_last()]
    for block in _blocks(items.select("item_id", F.col("text").cast("binary"))):
        rank = F.row_number().over(Window.partitionBy("item").orderBy(*order))
        found = _search_block(texts, block, k).withColumn("rank", rank).where(F.col("rank") <= k)
        ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"item int, item_id {id_type}")
        parts.append(found.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, parts)
