"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams.

A text's features are the 64-bit hashes of its words, of neighbouring word
pairs and of pairs with one word left out between them (skip-grams), each
present or absent.  FTRL-proximal learns one weight per feature with its own
learning rate; the L1 penalty leaves most weights at exactly zero, so the model
is a short sorted list of hashes and weights that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.samples import bounded_sample
from shelfscope.llm.words import (FOLDED_VALUES, U64, RangeHash, byte_chunks, find_words,
                                  list_column, mix, without_marks)


@dataclass
class SparseWeights:
    """Non-zero weights by ascending feature hash, and the weight all texts share."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        # Most hashes are in no weight; one look at 16 of their bits rules those out.
        self._maybe = np.zeros(1 << 16, bool)
        self._maybe[self.features & U64(0xFFFF)] = True

    def scores(self, hashes: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
        """Probability of each of ``rows`` texts; ``owner`` names the text of each hash."""
        total = np.full(rows, self.bias)
        if len(self.features):
            near = np.flatnonzero(self._maybe[hashes & U64(0xFFFF)])
            at = np.minimum(np.searchsorted(self.features, hashes[near]), len(self.features) - 1)
            hit = self.features[at] == hashes[near]
            found = np.unique(np.stack([owner[near[hit]], at[hit]], axis=1), axis=0)
            total += np.bincount(found[:, 0], self.weights[found[:, 1]], minlength=rows)
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of some texts and the index of the text each belongs to."""
    words = without_marks(data, find_words(data, offsets))
    single = RangeHash(data, FOLDED_VALUES)(words.start, words.end)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
    features, owners = [single], [owner]
    for gap, salt in ((1, U64(0xD1B54A32D192ED03)), (2, U64(0xABC98388FB8FAC03))):
        if len(single) > gap:
            same = owner[gap:] == owner[:-gap]
            features.append(mix(single[:-gap] * salt + single[gap:])[same])
            owners.append(owner[gap:][same])
    return np.concatenate(features), np.concatenate(owners)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in byte_chunks(batch.column("text")):
            features, owner = text_features(data, offsets)
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(last - first + 1))
            rows = [np.unique(features[order[a:b]]).view(np.int64) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(first, last - first), list_column(rows, pa.int64())],
                names=["label", "features"])


def fit_weights(features: list[np.ndarray], labels: np.ndarray, epochs: int = 3, alpha: float = 1.5,
                beta: float = 1.0, l1: float = 4.0, l2: float = 0.1, fewest: int = 3) -> SparseWeights:
    """FTRL-proximal over rows of feature hashes.

    Features held by fewer than ``fewest`` rows are left out.  Each coordinate's
    rate is ``alpha / (beta + sqrt(sum of its squared gradients))``.
    """
    if not features:
        return SparseWeights(np.zeros(0, U64), np.zeros(0), 0.0)
    names, counts = np.unique(np.concatenate(features), return_counts=True)
    names = names[counts >= fewest]
    z, n = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    rows = []
    for row in features:  # last coordinate: the weight all rows share
        at = np.searchsorted(names, row)
        at = at[at < len(names)] if len(names) else at[:0]
        rows.append(np.append(at[np.isin(names[at], row)], len(names)))

    def weight(i):
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - np.where(i == len(names), 0, l1), 0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    shuffle = np.random.default_rng(0)
    for _ in range(epochs):
        for k in shuffle.permutation(len(rows)):
            i = rows[k]
            w = weight(i)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            sigma = (np.sqrt(n[i] + gradient * gradient) - np.sqrt(n[i])) / alpha
            z[i] += gradient - sigma * w
            n[i] += gradient * gradient
    w = weight(np.arange(len(names) + 1))
    used = np.flatnonzero(w[:-1])
    return SparseWeights(names[used].view(U64), w[used], float(w[-1]))


def train(labelled: DataFrame, sample_rows: int = 8_000) -> SparseWeights:
    """Weights from at most ``sample_rows`` rows of ``labelled`` (``doc_id``, ``text``, ``label``).

    Features are made where the rows are; one task fits the weights, and only
    the non-zero ones reach the driver.  Rows without a label are passed over.
    """
    rows = bounded_sample(labelled.where("label is not null").select("doc_id", "text", "label"), sample_rows)

    def fit(batches):
        features, labels = [], []
        for batch in batches:
            features += batch.column("features").to_numpy(zero_copy_only=False).tolist()
            labels.append(batch.column("label").to_numpy())
        model = fit_weights(features, np.concatenate(labels) if labels else np.zeros(0))
        order = np.argsort(model.features)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(model.features[order].view(np.int64), 0)),
             pa.array(np.append(model.weights[order], model.bias)),
             pa.array([False] * len(order) + [True])], names=["feature", "weight", "shared"])

    fitted = (rows.select("text", F.col("label").cast("double").alias("label"))
              .mapInArrow(_feature_rows, "label double, features array<long>")
              .coalesce(1).mapInArrow(fit, "feature long, weight double, shared boolean")
              .toArrow())
    shared = fitted.column("shared").to_numpy()
    feature = fitted.column("feature").to_numpy()[~shared].view(U64)
    weight = fitted.column("weight").to_numpy()
    order = np.argsort(feature)
    return SparseWeights(feature[order], weight[~shared][order], float(weight[shared].sum()))


def score_toxicity(docs: DataFrame, model: SparseWeights) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row of ``docs``.

    Scores depend on the text alone.  Null and empty texts get the score of a
    text without any known feature.  Repeated rows are each scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.features, model.weights, model.bias))

    def score(batches):
        known = SparseWeights(*shared.value)
        for batch in batches:
            for first, last, data, offsets in byte_chunks(batch.column("text")):
                features, owner = text_features(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first),
                     pa.array(known.scores(features, owner, last - first))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
