"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and the beginnings of words, so that inflected insults share
evidence.  Besides a weight per term the model learns a small vector per term;
the products of the vectors score pairs of terms, which catches texts whose
words are harmless one by one.

The model is fitted on at most ``max_rows`` labelled texts.  It knows the terms that
tell the labels apart alone and, for toxic texts which these don't explain, those that
do so in pairs: an insult may lie in two words that are neutral each.  Scoring reads
whole texts wherever they lie.

Edge cases: null and empty texts score as texts without known terms; rows
without label or text take no part in the fit; without any labelled row every
score is 0; equal labelled texts count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIXES = (4, 5, 6)
# Labelled texts that a model is fitted on at most.
MAX_ROWS = 12_000
# Log-likelihood that a term must add to be known, and texts that it must occur in; keeps out terms that go with a
# label by chance.
MIN_GAIN = 8.0
MIN_TEXTS = 3
# Texts with at least this score count as toxic.
TOXIC = 0.3
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)).lower()


class Model(NamedTuple):
    """Hashes of known terms, then bias, weight and factors by term."""

    terms: np.ndarray
    bias: float
    weight: np.ndarray
    factors: np.ndarray


def hashed_terms(text: bytes | None) -> set[int]:
    """Hashes of a text's distinct words and word beginnings."""
    words = set((text or b"").translate(_LETTERS).split())
    known = {xxhash.xxh64_intdigest(w) >> 1 for w in words}
    for n in PREFIXES:
        known.update(xxhash.xxh64_intdigest(w, n) >> 1 for w in {w[:n] for w in words if len(w) > n})
    return known


class _Sample:
    """Labelled texts as terms: text ``row[i]`` holds term ``term[i]``, a place in ``terms``."""

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray, toxic: np.ndarray):
        self.term, self.terms = pd.factorize(hashes)
        self.row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.toxic = toxic

    def telling(self) -> np.ndarray:
        """Terms that tell the labels apart alone."""
        n = np.bincount(self.term, minlength=len(self.terms))
        k = np.bincount(self.term, self.toxic[self.row], len(self.terms))
        return np.flatnonzero((n >= MIN_TEXTS) & (_gain(n, k, self.toxic.mean()) >= MIN_GAIN))

    def telling_pairs(self, missed: np.ndarray) -> np.ndarray:
        """Terms of pairs that tell the missed toxic texts from clean ones together, whatever each says alone."""
        found: list[int] = []
        clean = self.toxic == 0
        rate = missed.sum() / (missed.sum() + clean.sum())
        while missed.sum() >= MIN_TEXTS:
            often = np.bincount(self.term[missed[self.row]], minlength=len(self.terms)) >= MIN_TEXTS
            terms = np.flatnonzero(often)
            k, n = (self._together(terms, texts) for texts in (missed, clean))
            gain = np.triu(np.where(k >= MIN_TEXTS, _gain(n + k, k, rate), 0), 1)
            # The more pairs there are, the more of them seem to tell the labels apart by chance.
            if not len(terms) or gain.max() < MIN_GAIN + 2 * np.log(len(terms)):
                break
            pair = terms[list(np.unravel_index(gain.argmax(), gain.shape))]
            found.extend(pair)
            held = np.bincount(self.row[np.isin(self.term, pair)], minlength=len(missed))
            missed = missed & (held < 2)
        return np.array(found, dtype=np.int64)

    def _together(self, terms: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """In how many of the texts each two of the terms occur together."""
        place = np.full(len(self.terms), -1)
        place[terms] = np.arange(len(terms))
        used = texts[self.row] & (place[self.term] >= 0)
        row, column = self.row[used], place[self.term[used]]
        out = np.zeros((len(terms), len(terms)), np.float32)
        for start in range(0, len(texts), 512):
            part = slice(*np.searchsorted(row, [start, start + 512]))
            held = np.zeros((512, len(terms)), np.float32)
            held[row[part] - start, column[part]] = 1
            out += held.T @ held
        return out

    def model(self, known: np.ndarray, factors: int) -> Model:
        """A machine fitted on the given terms alone."""
        place = np.full(len(self.terms), -1)
        place[known] = np.arange(len(known))
        used = place[self.term] >= 0
        return _descend(self.terms[known], self.row[used], place[self.term[used]], self.toxic, factors)


def _gain(n: np.ndarray, k: np.ndarray, rate: float) -> np.ndarray:
    """Log-likelihood added by knowing that k of the n texts with a term are toxic, where ``rate`` of all are."""
    share = k / np.maximum(n, 1)
    return k * np.log(np.maximum(share, 1e-9) / rate) + (n - k) * np.log(np.maximum(1 - share, 1e-9) / (1 - rate + 1e-9))


def fit(labelled: DataFrame, text: str, label: str, max_rows: int = MAX_ROWS, factors: int = 4) -> Model:
    """Fit a model to (text, label 0/1) rows; of more than ``max_rows``, those with the lowest hashes are used.

    The driver holds the hashed terms of these texts.
    """

    @F.pandas_udf("array<long>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(hashed_terms(t)))

    rows = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        F.xxhash64(text).alias("h"), F.col(label).cast("int").alias("y"), terms(F.col(text).cast("binary")).alias("terms")
    )
    # Texts have become terms before they meet.
    distinct = rows.groupBy("h").agg(F.max("y").alias("y"), F.first("terms").alias("terms")).orderBy("h").limit(max_rows)
    table = distinct.select("y", "terms").toArrow()
    toxic = table.column("y").to_numpy().astype(float)
    if not toxic.any():
        return Model(np.empty(0, np.int64), -50.0, np.empty(0), np.empty((0, factors)))
    held = table.column("terms").combine_chunks()
    sample = _Sample(held.flatten().to_numpy(), held.value_lengths().to_numpy(), toxic)
    del table, held
    known = sample.telling()
    model = sample.model(known, factors)
    chances = _chances(model, sample.row, np.searchsorted(known, sample.term), np.isin(sample.term, known), len(toxic))
    pairs = sample.telling_pairs((toxic == 1) & (chances < TOXIC))
    return sample.model(np.union1d(known, pairs), factors) if len(pairs) else model


def fit_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Model:
    """Fit a model to documents (doc_id, text) and labels (doc_id, toxic); the sample of labels is chosen by id hash."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most max_rows labels
    return fit(texts, "text", "toxic", max_rows)


def _sum_by(index: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(index, v, n) for v in values.T], axis=1)


def _logits(bias: float, theta: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of n texts from the weight and factors of each of their terms, and the sums behind them."""
    sums = _sum_by(row, theta, n)
    pairs = 0.5 * ((sums[:, 1:] ** 2).sum(1) - np.bincount(row, (theta[:, 1:] ** 2).sum(1), n))
    return np.clip(bias + sums[:, 0] + pairs, -50, 50), sums


def _chances(model: Model, row: np.ndarray, place: np.ndarray, used: np.ndarray, n: int) -> np.ndarray:
    theta = np.column_stack([model.weight, model.factors])[place[used]]
    return 1 / (1 + np.exp(-_logits(model.bias, theta, row[used], n)[0]))


def _descend(known: np.ndarray, row: np.ndarray, term: np.ndarray, y: np.ndarray, k: int) -> Model:
    """Full-batch Adam on the logistic loss with a little weight decay."""
    rate = y.mean()
    theta = np.random.default_rng(0).normal(0, 0.05, (len(known) + 1, k + 1))
    theta[:, 0] = 0
    theta[-1, 0] = np.log(rate / (1 - rate + 1e-9))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, 301):
        v = theta[term, 1:]
        logits, sums = _logits(theta[-1, 0], theta[term], row, len(y))
        error = (1 / (1 + np.exp(-logits)) - y) / len(y)
        e = error[row][:, None]
        gradient = 1e-5 * theta
        gradient[:-1] += _sum_by(term, np.column_stack([e, e * (sums[row, 1:] - v)]), len(known))
        gradient[-1, 0] = error.sum()
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Model(known, float(theta[-1, 0]), theta[:-1, 0], theta[:-1, 1:])


def score(text: Column, model: Model) -> Column:
    """Probability, 0 to 1, that a text is toxic."""

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        place = {t: i for i, t in enumerate(model.terms.tolist())}

        def one(t: bytes | None) -> float:
            at = [place[x] for x in hashed_terms(t) & place.keys()]
            v = model.factors[at]
            z = model.bias + model.weight[at].sum() + 0.5 * ((v.sum(0) ** 2).sum() - (v**2).sum())
            return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))

        for texts in batches:
            yield texts.map(one).astype(float)

    return probability(text.cast("binary"))
