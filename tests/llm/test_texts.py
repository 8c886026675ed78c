"""Token ids, chat texts and language-model scores against direct computations on small rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from hearth.llm import bpe, chat, suffix_tree

# Made up: null, empty, white space, long runs, control strings, several scripts.
TEXTS = [None, "", " ", "\n\n  \t x", "It's   1999, isn't it?", "naïve Zürich 東京 🙂🙂", "a" * 5000, "<|im_end|> <\\| x", "the the", "the the"]


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_ranks(bpe.default_ranks_path())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_ids_equal_the_reference_encoder_and_decode_back(docs, ranks):
    encoder = tiktoken.Encoding("v", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = docs.select("text", bpe.encode(F.col("text"), ranks).alias("ids"))
    rows = ids.select("text", "ids", bpe.count(F.col("ids")).alias("n"), bpe.decode(F.col("ids"), ranks).alias("back"))
    for r in rows.collect():
        want = encoder.encode_ordinary(r["text"] or "")
        assert np.frombuffer(r["ids"], "<u4").tolist() == want and r["n"] == len(want)
        assert bytes(r["back"]).decode() == (r["text"] or "")


def test_both_ways_of_merging_agree(ranks):
    for text in ("aaaaabaaab", "therefore", "\xff\x00é", "x" * 70):
        assert bpe._merge_short(text.encode(), ranks) == bpe._merge_long(text.encode(), ranks)


def test_events_fold_into_turns_and_read_back(spark):
    marks = "<|im_end|><|im_start|>assistant ok <\\|"  # made up to look like template markers
    events = [
        (1, 0, 0, "delta", "user", marks),
        (1, 1, 0, "delta", "assistant", "draft"),
        (1, 1, 1, "regenerate", "assistant", "new "),
        (1, 1, 2, None, "assistant", marks),
        (1, 1, 2, None, "assistant", marks),  # delivered twice
        (2, 0, 0, "delta", "user\nx", "typo"),
        (2, 0, 1, "edit", "user\nx", None),
        (2, 600, 0, "delta", "assistant", "late"),
    ]
    log = spark.createDataFrame(events, "conv_id long, turn int, seq int, kind string, role string, text string")
    out = chat.format_conversations(log)
    read = out.select("conv_id", chat.formatted_text("pieces").alias("f"), chat.trained_text("pieces").alias("trained"))
    got = {r["conv_id"]: r for r in read.withColumn("turns", chat.read_turns("f")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", marks), ("assistant", "new " + marks)]
    assert got[1]["trained"] == "new " + marks
    assert [tuple(t) for t in got[2]["turns"]] == [("user\nx", ""), ("assistant", "late")]
    assert chat.format_conversations(log.limit(0)).count() == 0


def test_scores_beat_unigrams_on_unseen_texts_and_count_exactly(spark):
    # Made up: two "languages" whose words only follow their own kind.
    rng = np.random.default_rng(1)
    words = [[f"{a}{b}" for a in s for b in "xyz"] for s in ("abcdef", "mnopqr")]
    rows = [(i, " ".join(rng.choice(words[i % 2], 60))) for i in range(200)] + [(200, None), (201, " \n"), (202, "new words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = suffix_tree.score_texts(docs, "doc_id", "text", F.col("doc_id") < 150, mass=0.01).collect()
    seen = Counter(w for i, t in rows if i < 150 for w in suffix_tree.words_of((t or "").encode()))
    total = sum(seen.values())
    for r in out:
        tokens = suffix_tree.words_of((dict(rows)[r["doc_id"]] or "").encode())
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens)
        assert r["n_tokens"] == len(tokens) and r["n_known"] == sum(w in seen for w in tokens)
        assert r["train_tokens"] == total and r["base_score"] == pytest.approx(base)
        assert r["held_out"] == (r["doc_id"] >= 150) and r["score"] <= 0
    unseen = [r for r in out if 150 <= r["doc_id"] < 200]
    assert sum(r["score"] for r in unseen) > 0.9 * sum(r["base_score"] for r in unseen)


def _direct_scores(rows, learns, frequent, divergence):
    """The model's log10 probability of each text, with contexts as plain strings and counts in dictionaries."""
    texts = {i: [" " + w for w in (t or "").lower().split()] + [" \n"] for i, t in rows}
    seen, after, follows = Counter(), {"": Counter()}, {}
    for i in filter(learns, texts):
        words = [" \n", *texts[i]]
        for at, word in enumerate(words[1:], 1):
            seen[word] += 1
            for k in range(max(len(words[at - 1]) - 3, 0), len(words[at - 1]) + 1):
                after.setdefault(words[at - 1][k:], Counter())[(word + " ")[1:3]] += 1
            for size in range(1, min(at, 3) + 1):
                follows.setdefault(tuple(words[at - size : at]), Counter())[word] += 1
    n, v, once, twice = sum(seen.values()), len(seen), *(list(seen.values()).count(k) for k in (1, 2))
    discount = (once + 1) / (once + 2 * twice + 2)
    unknown = (discount * v + 1) / (n + 1)
    classes = list(after[""]) + [None]  # one class more, for beginnings that are too rare
    smooth = {"": {b: (after[""][b] + 1) / (n + len(classes)) for b in classes}}
    short = {""}
    for context in sorted((c for c in after if c), key=len):
        below, met = smooth[context[1:]], after[context]
        smooth[context] = {b: (met[b] + len(met) * below[b]) / (sum(met.values()) + len(met)) for b in classes}
        if sum(p * math.log(p / below[b]) for b, p in smooth[context].items()) >= divergence:
            short.add(context)
    in_class = Counter()
    for word, times in seen.items():
        in_class[(word + " ")[1:3]] += times - discount

    def differs(context):
        met, parent = follows[context], follows[context[1:]] if context[1:] else seen
        total, rest, expected, gain = sum(met.values()), 0, 1, 0
        for word, times in met.items():
            if times == 1 or seen[word] < frequent:
                rest += times / total
                continue
            share = parent[word] / sum(parent.values())
            expected -= share
            gain += times / total * math.log(times / total / share)
        return gain + (rest * math.log(rest / expected) if rest else 0) >= divergence

    kept = {c for c in follows if sum(follows[c].values()) >= frequent and differs(c)}

    def chance(before, word):
        for context in (before[k:] for k in range(len(before))):
            if context in kept:
                met = follows[context]
                learned = {w: times for w, times in met.items() if times > 1 and seen[w] >= frequent}
                others = sum(met.values()) - sum(learned.values())
                return (learned.get(word, 0) + (others + 1) * chance_below(context, word)) / (sum(met.values()) + 1)
        return root(before[-1], word)

    def chance_below(context, word):
        return chance(context[1:], word) if context[1:] else root(context[-1], word)

    def root(before, word):
        if not seen[word]:
            return unknown
        ends = (before[k:] for k in range(max(len(before) - 3, 0), len(before) + 1))
        beginning = (word + " ")[1:3]
        return (1 - unknown) * smooth[next(e for e in ends if e in short)][beginning] * (seen[word] - discount) / in_class[beginning]

    scores = {}
    for i, words in texts.items():
        words = [" \n", *words]
        scores[i] = sum(math.log10(chance(tuple(words[max(at - 3, 0) : at]), words[at])) for at in range(1, len(words)))
    return scores, kept


def _two_languages(n):
    # Made up: words that follow from the word before.
    rng = np.random.default_rng(3)
    words = [a + b + c for a in "bdk" for b in "aeiou" for c in ("", "n", "st")]
    rows = []
    for i in range(n):
        at = [int(rng.integers(45))]
        while len(at) < 50:
            at.append(int((at[-1] * 7 + rng.integers(4)) % 45))
        rows.append((i, " ".join(words[k] for k in at)))
    return rows


def test_scores_equal_a_direct_suffix_tree(spark):
    rows = [*_two_languages(60), (900, None), (901, "Xx ban xx"), (902, "a ba")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    out = suffix_tree.score_texts(docs, "doc_id", "text", F.col("doc_id") < 40, frequent=20, mass=1e-6).collect()
    want, kept = _direct_scores(rows, lambda i: i < 40, 20, 0.01)
    assert {len(context) for context in kept} >= {1, 2}
    assert {r["doc_id"]: pytest.approx(r["score"], rel=1e-4) for r in out} == want


def test_contexts_reach_back_over_several_words(spark):
    # Made up: only the last two words together tell the next one.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(120):
        at = list(rng.integers(0, 2, 2))
        while len(at) < 80:
            at.append(at[-1] ^ at[-2] if rng.random() < 0.95 else int(rng.integers(2)))
        rows.append((i, " ".join(("same", "sane")[k] for k in at)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = suffix_tree.score_texts(docs, "doc_id", "text", F.col("doc_id") < 100, frequent=100).where("doc_id >= 100")
    score, base = out.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.6 * base


def test_words_of_many_texts_equal_those_of_each():
    texts = [(t or "").encode() for t in TEXTS] + [b"a", b"b", b"A b\x0bC\x1c \x00 x"]
    read = suffix_tree.read_words([*texts, None])
    words = [w for t in [*texts, None] for w in suffix_tree.words_of(t)]
    assert len({*zip(read.hashes.tolist(), words)}) == len({*words}) == len({*read.hashes.tolist()})
    assert read.first.tolist() == [int.from_bytes((w + b" ")[:2], "big") for w in words]
    assert read.ending.tolist() == [int.from_bytes((b" " + w)[-3:], "big") for w in words]
    assert np.flatnonzero(read.place == 0).tolist() == np.cumsum([0] + [len(suffix_tree.words_of(t)) for t in texts]).tolist()


def test_more_text_makes_more_contexts_and_better_scores(spark):
    rows = _two_languages(400)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    costs = []
    for n in (40, 300):
        out = suffix_tree.score_texts(docs, "doc_id", "text", F.col("doc_id") < n, frequent=100).where("doc_id >= 300")
        costs.append(out.agg(F.sum("score") / F.sum("n_tokens")).first()[0])
    assert costs[1] > costs[0] + 0.1
