"""Filters, deduplication, shards and search against brute force on small rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.llm import contamination, lines, neighbours, shards, simhash, toxicity, urls
from hearth.llm.components import connected_components


def _texts(rng: random.Random, n: int) -> list[str]:
    return [" ".join(rng.choice(["sun", "rain", "wind", "snow", "fog", "ice"]) + str(rng.randint(0, 30)) for _ in range(40)) for _ in range(n)]


def test_window_hits_equal_brute_force(spark):
    rng = random.Random(3)
    passages = _texts(rng, 4)
    items = [(0, passages[0]), (1, passages[0]), (2, "Short ITEM"), (3, None), (4, "?!"), (5, "fog1")]
    rows = list(enumerate([*_texts(rng, 20), None, "", passages[0].upper(), "so " + passages[0][:130] + " end", "a short item, a short item"]))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, items string")
    found = contamination.find_windows(docs, spark.createDataFrame(items, "item_id long, text string"))
    windows = {(str(i), tuple(w[a : a + 13])) for i, t in items if (w := contamination.words_of((t or "").encode())) for a in range(max(len(w) - 12, 1))}
    for r in found.collect():
        words = contamination.words_of((dict(rows)[r["doc_id"]] or "").encode())
        hit, held = set(), set()
        for item, w in windows:
            for a in range(len(words) - len(w) + 1):
                if tuple(words[a : a + len(w)]) == w:
                    hit.update(range(a, a + len(w)))
                    held.add(item)
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(held))
    assert contamination.find_windows(docs.limit(0), docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_masks_catch_every_pair_within_the_distance():
    rng = random.Random(5)
    for n in (100, 10**6, 10**10):
        masks = simhash.plan_masks(n, np.full((64, 64), n / 4) + np.eye(64) * n / 4, 4)
        for _ in range(300):
            a = rng.getrandbits(64)
            b = a
            for bit in rng.sample(range(64), 4):
                b ^= 1 << bit
            assert any(a & m == b & m for m in masks)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(7)
    texts = _texts(rng, 15)
    texts += [t + " end" for t in texts[:5]] + [texts[0]] * 40 + [None, "", "one", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs, distance=8).collect()}
    prints = [simhash.fingerprint_of((t or "").encode(), 4) & (2**64 - 1) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 8) for i in range(len(texts))]
    assert [got[i]["component_id"] for i in range(len(texts))] == group


def test_large_buckets_are_connected_without_all_pairs():
    chain = np.cumsum(np.array([1 << i for i in range(40)], dtype=np.uint64), dtype=np.uint64)
    a, b = simhash.tree_of_links(chain, 1)
    assert len(a) == 39 and set(a) | set(b) == set(chain)


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("select 100L, 102L"))
    roots = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert roots == {i: 0 for i in range(61)} | {100: 100, 102: 100}


def test_boilerplate_goes_and_copied_documents_stay(spark):
    rng = random.Random(11)
    rows = [(i, f"{t}\n  Cookie notice \n", f"site{i % 12}", 1) for i, t in enumerate(_texts(rng, 60))]
    copy = "\n".join(_texts(rng, 3))
    rows += [(100 + i, copy, f"site{i}", 1) for i in range(12)] + [(200, None, None, 1), (201, "\n\n", "site1", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line int")
    out = {r["doc_id"]: r for r in lines.remove_lines(docs, lines.boilerplate_lines(docs), removed="gone").collect()}
    for i, text, *_ in rows:
        assert out[i]["text"] == (text.replace("  Cookie notice \n", "") if i < 60 else text)
        assert out[i]["gone"] == (i < 60)


def test_boilerplate_goes_despite_hot_copies_and_shared_lines(spark):
    rng = random.Random(12)
    texts = _texts(rng, 13)
    rows = [(i, f"Site menu\n{t}\nAbout us\nAll rights reserved", f"site{i}") for i, t in enumerate(texts[:12])]
    rows += [(100 + i, f"{texts[12]}\nAbout us", f"site{i % 12}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {r["doc_id"]: r["text"] for r in lines.remove_lines(docs, lines.boilerplate_lines(docs)).collect()}
    assert out == {i: texts[min(i, 12)] for i, *_ in rows}


def test_shards_are_even_and_positions_gapless(spark):
    sizes = {s: (s % 7) * 100 for s in range(shards.SLOTS)}
    first = shards.plan_map(sizes, 10)
    load = Counter()
    for slot, shard in enumerate(first):
        load[shard] += sizes[slot]
    assert max(load.values()) - min(load.values()) <= 600
    grown = shards.rebalance(first, sizes, 11)
    moved = sum(sizes[s] for s in sizes if first[s] != grown[s])
    assert set(grown) == set(range(11)) and moved < 0.15 * sum(sizes.values())
    records = spark.range(500).select("id", shards.slot_of(F.col("id")).alias("vslot"))
    placed = shards.place(records, shards.map_frame(spark, first), "id").groupBy("shard").agg(F.sort_array(F.collect_list("position")))
    assert all(positions == list(range(len(positions))) for _, positions in placed.collect())


def test_records_follow_one_version_of_the_stored_map(spark, tmp_path):
    sizes = dict.fromkeys(range(shards.SLOTS), 1)
    first = shards.plan_map(sizes, 4)
    second = shards.rebalance(first, sizes, 5)
    shards.save_map(spark, str(tmp_path / "maps"), first)
    maps = shards.save_map(spark, str(tmp_path / "maps"), second, version=2)
    records = spark.range(300).select("id", shards.slot_of(F.col("id")).alias("vslot"))
    for version, expected in ((None, second), (1, first), (2, second)):
        placed = shards.place(records, maps, "id", version).collect()
        assert len(placed) == 300 and all(r["shard"] == expected[r["vslot"]] for r in placed)


def test_filter_entries_apply_from_addition_to_removal(spark):
    changes = [("ads", "ads.example.com", d, a) for d, a in (("2025-01-01", "add"), ("2025-02-01", "remove"), ("2025-03-01", "add"))]
    changes += [("ads", "b.org/x", "2025-01-01", "add"), ("ads", None, "2025-01-01", "add")]
    intervals = urls.validity_intervals(spark.createDataFrame(changes, "list string, pattern string, changed_at string, action string"))
    rows = [
        ("http://user@WWW.Ads.Example.com:80/p", "2025-01-15", 1), ("http://a.ads.example.com", "2025-02-01", 0),
        ("http://ads.example.com", "2025-03-01", 1), ("http://badads.example.com", "2025-01-15", 0), ("https://b.org/x/y?z", "2025-05-01", 1),
        ("https://b.org/xy", "2025-05-01", 0), (None, "2025-01-15", 0), ("", "2025-01-15", 0), ("https://b.org/x", None, 0),
    ]
    captures = spark.createDataFrame(rows, "url string, fetched_at string, pattern int")
    judged = urls.judge_captures(captures, intervals).collect()
    assert len(judged) == len(rows) and all(len(r["matches"]) == r["pattern"] for r in judged)


def test_filter_paths_match_at_any_depth_and_in_any_case(spark):
    changes = [("ads", p, "2025-01-01", "add") for p in ("example.com/a/b/c/d", "b.org/Ads")]
    intervals = urls.validity_intervals(spark.createDataFrame(changes, "list string, pattern string, changed_at string, action string"))
    rows = [
        ("http://example.com/a/b/c/d/e?q", 1), ("http://example.com/a/b/c", 0), ("http://example.com/a/b/c/dd", 0),
        ("http://b.org/ads/x", 1), ("HTTP://B.org/ADS", 1), ("http://b.org", 0),
    ]
    captures = spark.createDataFrame([(u, "2025-02-01", n) for u, n in rows], "url string, fetched_at string, n int")
    judged = urls.judge_captures(captures, intervals).collect()
    assert len(judged) == len(rows) and all(len(r["matches"]) == r["n"] for r in judged)


def test_search_finds_the_nearest_despite_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 8)).round(3)
    x[100:200] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, "vec_id % 50 = 0", shard_rows=200)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 600, 50):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(600), d)) if i != q][:10]
        hits += len(set(want) & set(got[q]))
    assert set(got) == set(range(0, 600, 50)) and hits >= 0.95 * 120
    assert got[0] == list(range(100, 110))


def test_search_keeps_vectors_of_different_lengths_apart(spark):
    rows = [(i, [float(i + 1)] * (2 + i % 2)) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, "vec_id in (0, 7)", k=3, shard_rows=10).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in found] == [(0, 2), (0, 4), (0, 6), (7, 5), (7, 9), (7, 3)]
    assert neighbours.nearest(vectors.limit(0), "true").count() == 0
    assert neighbours.nearest(vectors, "false").count() == 0


def test_toxicity_learns_from_labels(spark):
    rng = random.Random(13)
    rows = [(t + (" grumbly" + rng.choice(["", "er", "est"]) if i % 5 == 0 else ""), int(i % 5 == 0)) for i, t in enumerate(_texts(rng, 300))]
    labelled = spark.createDataFrame([*rows[:200], (None, 1), ("fog1", None)], "text string, toxic int")
    model = toxicity.fit(labelled, "text", "toxic")
    new = spark.createDataFrame([*rows[200:], (None, 0), ("", 0)], "text string, toxic int")
    scored = new.select("toxic", toxicity.score(F.col("text"), model).alias("p")).collect()
    assert all((r["p"] >= toxicity.TOXIC) == bool(r["toxic"]) for r in scored)
    empty = toxicity.fit(labelled.limit(0), "text", "toxic")
    assert new.select(toxicity.score(F.col("text"), empty)).first()[0] == pytest.approx(0)


@pytest.mark.parametrize("others", [0, 300])
def test_toxicity_learns_pairs_of_words_that_are_neutral_alone(spark, others):
    rng = random.Random(14)

    def text(*words: str) -> str:
        return " ".join([*_texts(rng, 1)[0].split()[:20], *words])

    # Made up: "them" and "send" are toxic only together; ``others`` texts are toxic by a word of their own.
    rows = [(text("them", "send"), 1) for _ in range(40)] + [(text("grumbly"), 1) for _ in range(others)]
    rows += [(text(rng.choice(["them", "send"])), 0) for _ in range(2000)] + [(text(), 0) for _ in range(1000)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"), "text", "toxic")
    new = [(text("send", "them"), 1) for _ in range(50)] + [(text(w), 0) for w in ("them", "send", "fog") for _ in range(50)]
    scored = spark.createDataFrame(new, "text string, toxic int").select("toxic", toxicity.score(F.col("text"), model).alias("p"))
    assert all((r["p"] >= toxicity.TOXIC) == bool(r["toxic"]) for r in scored.collect())


def test_helper_columns_do_not_meet_those_of_the_input(spark):
    names = "_id", "_lines", "lines", "doc", "found_id", "_hashes", "part"
    rng = random.Random(15)
    rows = [(i, f"{t}\nCookie notice", f"site{i}", *names) for i, t in enumerate(_texts(rng, 12))]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    out = lines.remove_lines(docs, lines.boilerplate_lines(docs)).orderBy("doc_id").collect()
    assert [tuple(r) for r in out] == [(i, t.removesuffix("\nCookie notice"), *rest) for i, t, *rest in rows]
    names = "_url", "_at", "_matches", "matches", "capture", "pattern"
    captures = spark.createDataFrame([("http://a.org", "2025-01-02", *names)], ["url", "fetched_at", *names])
    changes = spark.createDataFrame([("ads", "a.org", "2025-01-01", "add")], "list string, pattern string, changed_at string, action string")
    judged = urls.judge_captures(captures, urls.validity_intervals(changes), matches="hits").first()
    assert tuple(judged)[2:8] == names and [tuple(m) for m in judged["hits"]] == [("ads", "a.org")]
    assert urls.judge_captures(captures, urls.validity_intervals(changes)).columns.count("matches") == 1


def test_each_saved_map_is_a_new_version(spark, tmp_path):
    slot_map = [0] * shards.SLOTS
    shards.save_map(spark, str(tmp_path / "maps"), slot_map)
    maps = shards.save_map(spark, str(tmp_path / "maps"), slot_map)
    assert sorted(r[0] for r in maps.select("version").distinct().collect()) == [1, 2]
    with pytest.raises(ValueError, match="version 2"):
        shards.save_map(spark, str(tmp_path / "maps"), slot_map, version=2)
    records = spark.createDataFrame([(None, i) for i in range(50)], "id long, n long").withColumn("vslot", shards.slot_of(F.col("id")))
    positions = [{r["n"]: r["position"] for r in shards.place(records.repartition(k), maps, "id").collect()} for k in (1, 7)]
    assert positions[0] == positions[1] and len(positions[0]) == 50
