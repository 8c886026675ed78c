"""Approximate nearest neighbours with robust-pruned graphs.

Distinct vectors are dealt into shards.  Each shard builds a directed graph
once: a greedy search from the middle of the shard proposes neighbours for every
vector, and robust pruning drops those that lie closer to a neighbour already
kept than to the vector itself (by the factor ``ALPHA``), so edges point in
diverse directions.  A query walks the graph of every shard with a beam of the
best candidates; the shards' finds are merged.

Graphs are written to the checkpoint folder.  Blocks of queries are read against
them, so a shard's queries spread over tasks and are never copied per shard.  A
walk takes hardly longer in a larger graph, so shards grow with the square root
of the table, up to the size that a task can hold.

Equal vectors are one node of the graph and are listed by id afterwards, so any
number of copies neither crowds the graph nor hides other neighbours.  Distances
of results are computed from the original vectors in double precision.

Edge cases: vectors that are null, empty or zero or have null, NaN or infinite
components take no part; vectors of different lengths never meet; with fewer
than k candidates all are returned; equal distances go by smaller id; a repeated
id is one vector if its copies are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.session import bound_text_batches

DEGREE = 32
ALPHA = 1.2
BATCH = 512
SMALLEST_SHARD = 8192
QUERY_BLOCK = 1024
TASK_BLOCKS = 32


def _distances(x: np.ndarray, ids: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared distances of queries (b, d) to their candidates (b, m); -1 stands for no candidate."""
    near = x[ids]
    d = np.einsum("bmd,bmd->bm", near, near) - 2 * np.einsum("bmd,bd->bm", near, q) + np.einsum("bd,bd->b", q, q)[:, None]
    d[ids < 0] = np.inf
    return d


def beam_search(x: np.ndarray, graph: np.ndarray, start: int, q: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``beam`` candidates of each query, nearest first, and their squared distances.

    All queries of a batch take a step together: each opens its nearest unopened
    candidates, and their neighbours join the beam.
    """
    b = len(q)
    seen = np.zeros((b, len(x) + 1), bool)  # the last column takes the missing neighbours, -1
    ids = np.full((b, beam), -1)
    ids[:, 0] = start
    seen[:, [start, -1]] = True
    dist = _distances(x, ids, q)
    opened = ids < 0
    rows = np.arange(b)
    while True:
        waiting = np.where(opened, np.inf, dist)
        nearest = np.argpartition(waiting, 3, axis=1)[:, :4] if beam > 4 else waiting.argmin(1)[:, None]
        go = np.isfinite(np.take_along_axis(waiting, nearest, 1))
        active = go.any(1)
        if not active.any():
            return ids, dist
        np.put_along_axis(opened, nearest, True, 1)
        r = rows[active]
        new = np.where(go[active][:, :, None], graph[np.take_along_axis(ids, nearest, 1)[active]], -1).reshape(len(r), -1)
        new = np.sort(new, 1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[r[:, None], new]] = -1
        seen[r[:, None], new] = True
        all_ids = np.concatenate([ids[r], new], 1)
        all_dist = np.concatenate([dist[r], _distances(x, new, q[r])], 1)
        all_open = np.concatenate([opened[r], new < 0], 1)
        best = np.argsort(all_dist, 1, kind="stable")[:, :beam]
        ids[r], dist[r], opened[r] = (np.take_along_axis(a, best, 1) for a in (all_ids, all_dist, all_open))


def robust_prune(x: np.ndarray, at: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours among each vector's candidates (-1: none)."""
    p = x[at]
    candidates = np.sort(np.where(candidates == at[:, None], -1, candidates), 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    dist = _distances(x, candidates, p)
    order = np.argsort(dist, 1)
    candidates, dist = np.take_along_axis(candidates, order, 1), np.take_along_axis(dist, order, 1)
    v = x[candidates]
    square = np.einsum("bmd,bmd->bm", v, v)
    between = square[:, :, None] + square[:, None, :] - 2 * v @ v.transpose(0, 2, 1)
    out = np.full((len(at), degree), -1)
    alive, rows = np.isfinite(dist), np.arange(len(at))
    for k in range(degree):
        pick = alive.argmax(1)
        some = alive[rows, pick]
        if not some.any():
            break
        out[some, k] = candidates[rows, pick][some]
        alive &= ALPHA**2 * between[rows, pick] > dist
        alive[rows, pick] = False
    return out


def build_graph(x: np.ndarray, beam: int, degree: int = DEGREE) -> tuple[np.ndarray, int]:
    """Neighbours of each vector (-1: none) and the vector where searches start."""
    n = len(x)
    rng = np.random.default_rng(0)
    start = int(((x - x.mean(0)) ** 2).sum(1).argmin())
    graph = rng.integers(0, n, (n, degree))
    for at in np.array_split(rng.permutation(n), -(-n // BATCH)):
        found, _ = beam_search(x, graph, start, x[at], beam)
        graph[at] = robust_prune(x, at, np.concatenate([found, graph[at]], 1), degree)
        _link_back(x, graph, at, degree)
    return graph, start


def _link_back(x: np.ndarray, graph: np.ndarray, at: np.ndarray, degree: int) -> None:
    """Let the neighbours of new vectors point back at them, pruned to the degree."""
    source, target = np.repeat(at, degree), graph[at].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    first = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]])[: len(target)])
    place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
    for low in range(0, int(place.max(initial=-1)) + 1, degree):  # a popular vector takes its links in portions
        part = (place >= low) & (place < low + degree)
        nodes, row = np.unique(target[part], return_inverse=True)
        links = np.full((len(nodes), degree), -1)
        links[row, place[part] - low] = source[part]
        for some in np.array_split(np.arange(len(nodes)), -(-len(nodes) // BATCH)):
            both = np.concatenate([links[some], graph[nodes[some]]], 1)
            graph[nodes[some]] = robust_prune(x, nodes[some], both, degree)


def _graphs(nodes: DataFrame, shard_rows: int, beam: int) -> DataFrame:
    """One row per shard and vector length: vectors, their ids, and the graph over them with its start."""
    n = nodes.count()
    shards = 1 + n // min(shard_rows, max(SMALLEST_SHARD, 10 * isqrt(n)))
    shard = F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        lengths = pc.list_value_length(table.column("v"))
        for d in pc.unique(lengths):
            part = table.filter(pc.equal(lengths, d))
            x = _matrix(part.column("v").combine_chunks())
            graph, start = build_graph(x.astype(np.float32), beam)
            ids = pa.array([part.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64())))
            columns = {"x": [x.tobytes()], "ids": ids, "graph": [graph.astype(np.int32).tobytes()], "start": [start]}
            yield pa.RecordBatch.from_pydict(columns)

    schema = "x binary, ids array<array<long>>, graph binary, start long"
    dealt = nodes.select(shard.alias("shard"), "v", "ids").repartitionById(shards, "shard")  # a task for each shard
    return dealt.select("v", "ids").mapInArrow(build, schema).checkpoint()


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return np.array(vectors.flatten()).reshape(len(vectors), -1)


def _search_shard(
    x: np.ndarray, ids: pa.ListArray, graph: np.ndarray, start: int, q: np.ndarray, query_ids: list[int], k: int, beam: int
) -> Iterator[tuple[int, int, float]]:
    """Query id, vector id and distance of each query's k nearest in one shard."""
    single = x.astype(np.float32)
    for at in range(0, len(q), BATCH):
        found, _ = beam_search(single, graph, start, q[at : at + BATCH].astype(np.float32), beam)
        for i, near in enumerate(found[:, : 2 * k + 1], at):
            near = near[near >= 0]
            score = np.sqrt(((x[near] - q[i]) ** 2).sum(1)).tolist()
            ranked = sorted((s, j) for s, n in zip(score, near.tolist()) for j in ids[n].as_py() if j != query_ids[i])
            yield from ((query_ids[i], j, s) for s, j in ranked[:k])


def nearest(
    vectors: DataFrame,
    is_query: str,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    k: int = 10,
    beam: int = 128,
    shard_rows: int = 32_768,
) -> DataFrame:
    """For each row for which the SQL condition ``is_query`` holds, its k nearest other rows.

    ``shard_rows`` bounds the vectors of a shard.  Columns: query_id, rank (from
    1), vec_id, score (Euclidean distance).
    """
    bound_text_batches(vectors.sparkSession)
    v = F.transform(F.col(vector), lambda a: a.cast("double"))
    sound = F.forall(v, lambda a: a.isNotNull() & ~F.isnan(a) & (F.abs(a) < float("inf"))) & F.exists(v, lambda a: a != 0)
    rows = vectors.where(F.col(vec_id).isNotNull() & F.coalesce(sound, F.lit(False)))
    # A query needs at most k + 1 copies of a vector (one may be itself): those with the smallest ids.
    same = Window.partitionBy("v").orderBy("id")
    first = rows.select(F.col(vec_id).alias("id"), v.alias("v")).distinct().withColumn("copy", F.row_number().over(same))
    nodes = first.where(F.col("copy") <= k + 1).groupBy("v").agg(F.collect_list("id").alias("ids")).checkpoint()
    graphs = _graphs(nodes, shard_rows, min(beam, 64))

    queries = rows.where(is_query).select(F.col(vec_id).alias("id"), v.alias("v")).distinct()
    blocks = 1 + queries.count() // QUERY_BLOCK
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    asked = queries.groupBy(F.size("v"), block).agg(F.collect_list(F.struct("id", "v")).alias("asked")).select("asked")
    asked = asked.coalesce(1 + blocks // TASK_BLOCKS).checkpoint()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held, ids, links, start, wanted in zip(*batch.columns):
                q = _matrix(wanted.values.field("v"))
                x = np.frombuffer(held.as_buffer(), np.float64)
                graph = np.frombuffer(links.as_buffer(), np.int32).reshape(-1, DEGREE)
                if len(x) != len(graph) * q.shape[1]:  # vectors of another length
                    continue
                x, query_ids = x.reshape(len(graph), -1), wanted.values.field("id").to_pylist()
                found = list(_search_shard(x, ids.values, graph, start.as_py(), q, query_ids, k, beam))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    # The hint keeps either side from being broadcast: each task reads some graphs and some blocks.
    found = graphs.crossJoin(asked.hint("shuffle_replicate_nl")).mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
