"""Near-duplicate documents by SimHash fingerprints.

Each text becomes 64 bits: a bit is set if more than half of its shingles'
hashes set it.  Fingerprints that differ in at most ``distance`` bits are
linked, and linked documents form one group.

Candidates come from the generalised pigeonhole principle.  The bits are split
into parts, bits that vary together in one part, and each part gets its own
number of tolerated differences, such that any linked pair stays within it in
some part.  A dynamic program picks the cheapest split for the fingerprints at
hand.  Every candidate is verified on all 64 bits, so no link is lost or
invented.  Only distinct fingerprints are compared, and a bucket of similar ones
yields a tree of links, not all its pairs.

Edge cases: null, empty and blank texts have fingerprint 0, which links like any
other; texts shorter than a shingle are one shingle; repeated rows share their
group; null ids are kept and never name a group unless it has no other id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import connected_components

SEED = 42
# What a bucket key costs against a comparison of two fingerprints.
KEY_COST = 300.0
# Buckets up to this size are compared side by side, larger ones by a walk.
SMALL = 8
_BLOCK = 100_000


def fingerprint_of(text: bytes | None, shingle: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - shingle + 1].tolist()
    ends = ends[shingle - 1 :].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), _BLOCK):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK])]
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text column as a 64-bit integer."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: fingerprint_of(t, shingle)).astype("int64")

    return simhash(text.cast("binary"))


def as_hex(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(fp)), 16, "0")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints (column fp), and how many set bits i and j both (64 x 64)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((64, 64))
        n = 0
        for batch in batches:
            octets = batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            n += len(bits)
        cells = np.append(both.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(cells)), "n": cells})

    sums = prints.select("fp").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(64 * 64 + 1)
    for r in sums.collect():
        cells[r["cell"]] = r["n"]
    return int(cells[-1]), cells[:-1].reshape(64, 64)


def _parts(likeness: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of about equal size; each grows by the bit most like those it has."""
    left, out = set(range(64)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [min(left, key=lambda b: (-likeness[b, list(left)].sum(), b))]
        left.discard(group[0])
        while len(group) < size:
            nearest = max(left, key=lambda b: (likeness[b, group].sum(), -b))
            group.append(nearest)
            left.discard(nearest)
        out.append(group)
    return out


def plan_masks(n: int, both: np.ndarray, distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` agree under at least one.

    Part i tolerates t[i] differences (-1: unused); the t[i] + 1 add up to
    ``distance`` + 1.  The program minimises keys plus estimated candidates,
    taken from how often each bit differs between two fingerprints.
    """
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    likeness = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(likeness, 0)
    differs = 2 * share * (1 - share)
    best: tuple[float, list[int]] | None = None
    for parts in range(2, distance + 2):
        groups = _parts(likeness, parts)
        # cheapest[k]: cost and thresholds of the parts so far that use k of the distance + 1 units
        cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            exactly = np.array([1.0])  # chance that so many bits of the group differ
            for q in differs[group]:
                exactly = np.convolve(exactly, [1 - q, q])
            costs = [0.0] + [
                n * comb(len(group), t) * KEY_COST + n * n / 2 * float(exactly[: t + 1].sum())
                for t in range(min(distance, len(group)) + 1)
            ]
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in cheapest.items():
                for units in range(min(distance + 2 - used, len(costs))):
                    option = (cost + costs[units], [*chosen, units - 1])
                    if used + units not in step or option < step[used + units]:
                        step[used + units] = option
            cheapest = step
        cost, thresholds = cheapest[distance + 1]
        if best is None or cost < best[0]:
            masks = []
            for group, t in zip(groups, thresholds):
                if t >= 0:
                    masks += [sum(1 << b for b in set(group) - set(free)) for free in combinations(group, t)]
            best = (cost, masks)
    return best[1]


def _differ(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def tree_of_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected within ``distance``: each fingerprint is reached once."""
    rest, source, target = prints, [], []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = _differ(rest, at) <= distance
            found = rest[near]
            if len(found):
                source.append(np.full(len(found), at))
                target.append(found)
                reached.extend(found)
                rest = rest[~near]
    empty = [np.empty(0, np.uint64)]
    return np.concatenate(source or empty), np.concatenate(target or empty)


def _bucket_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside each run of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes <= SMALL, sizes)
    a, b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for shift in range(1, SMALL):
        same = (keys[shift:] == keys[:-shift]) & small[shift:]
        if not same.any():
            break
        x, y = prints[:-shift][same], prints[shift:][same]
        near = _differ(x, y) <= distance
        a.append(x[near])
        b.append(y[near])
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        x, y = tree_of_links(prints[start : start + size], distance)
        a.append(x)
        b.append(y)
    return np.concatenate(a), np.concatenate(b)


def link_prints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column fp) within ``distance`` bits of each other."""
    masks = plan_masks(*bit_statistics(prints), distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.transform(F.lit(signed), lambda m, i: F.xxhash64(i, F.col("fp").bitwiseAND(m)))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(k: np.ndarray, f: np.ndarray) -> pa.RecordBatch:
            a, b = _bucket_links(k, f.view(np.uint64), distance)
            return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the bucket that may go on in the next batch
        for batch in batches:
            k, f = (batch.column(i).to_numpy() for i in range(2))
            if not len(k):
                continue
            last = int(np.searchsorted(k, k[-1]))
            if last or (held and held[-1][0][-1] != k[0]):
                held.append((k[:last], f[:last]))
                yield found(*(np.concatenate(x) for x in zip(*held)))
                held = []
            held.append((k[last:], f[last:]))
        if held:
            yield found(*(np.concatenate(x) for x in zip(*held)))

    return (
        prints.select(F.explode(keys).alias("key"), "fp")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(link, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Per document: doc_id, fingerprint (64-bit integer), component_id (smallest id in its group)."""
    marked = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fp")).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = connected_components(link_prints(prints.select("fp"), distance))
    grouped = prints.join(roots, F.col("fp") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fp"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = grouped.join(least, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")
