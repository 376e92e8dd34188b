"""Text quality by positive-unlabelled learning.

A small network is trained on trusted good texts and on unlabelled ones, whose share of good texts
is estimated.  It minimises the non-negative unbiased risk: the loss of taking unlabelled texts for
bad, less the part that the good ones among them cause, which must not fall below zero.  A final
logistic scale turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskpanel.llm.arrow import extended, utf8_buffer
from riskpanel.llm.sampling import hashed_sample
from riskpanel.llm.shingles import shingle_sets
from riskpanel.session import ship_package

#: Texts of each kind that the model is trained on, at most (about).
SAMPLE_ROWS = 12_000
HIDDEN, STEPS, RATE = 16, 600, 0.01

_SYMBOLS = [b for b in range(33, 127) if not chr(b).isalnum()]


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares of kinds of characters, single symbols, words and repeats of each whole text."""
    data, offsets = utf8_buffer(texts)
    out = np.zeros((len(texts), 12 + len(_SYMBOLS)), np.float32)
    for i, shingles in enumerate(shingle_sets(texts)):
        own = data[offsets[i]:offsets[i + 1]]
        size = max(len(own), 1)
        counts = np.bincount(own, minlength=256)
        space = own <= 32
        words = int((space[:-1] & ~space[1:]).sum()) + int(len(own) > 0 and not space[0])
        upper, lower = counts[65:91].sum(), counts[97:123].sum()
        letters = upper + lower + counts[192:].sum()
        out[i, :12] = (
            np.log1p(words) / 5, size / max(words, 1) / 10, upper / size, lower / size,
            counts[48:58].sum() / size, counts[128:].sum() / size, counts[10] / size * 10,
            letters / size, upper / max(letters, 1), len(shingles) / max(words - 4, 1),
            words == 0, counts[:32].sum() / size)
        out[i, 12:] = np.sqrt(counts[_SYMBOLS] / max(words, 1))
    return out


@dataclass
class QualityModel:
    """Weights of the network, the scaling of its inputs and the scale of its output."""

    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    slope: float = 1.0
    shift: float = 0.0

    def _hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.layers[0] + self.layers[1], 0)

    def raw(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.spread, -8, 8)
        return self._hidden(x) @ self.layers[2] + self.layers[3]

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.raw(features) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def non_negative_fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0
                     ) -> QualityModel:
    """Minimise the non-negative risk of taking good texts for bad or bad ones for good.

    The loss is the sigmoid one.  Where the estimated risk on bad texts falls below zero, the
    step goes the other way for that part, which undoes overfitting.
    """
    both = np.concatenate([good, unlabelled])
    random = np.random.default_rng(seed)
    model = QualityModel(both.mean(axis=0), both.std(axis=0) + 0.01, [
        random.normal(0, both.shape[1] ** -0.5, (both.shape[1], HIDDEN)), np.zeros(HIDDEN),
        random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)])
    x = np.clip((both - model.mean) / model.spread, -8, 8)
    known = np.arange(len(both)) < len(good)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.layers]
    for step in range(1, STEPS + 1):
        hidden = model._hidden(x)
        p = _sigmoid(hidden @ model.layers[2] + model.layers[3])
        slope = p * (1 - p)
        bad_risk = p[~known].mean() - prior * p[known].mean()
        as_good = np.where(known, -prior * slope / len(good), 0)
        as_bad = np.where(known, -prior * slope / len(good), slope / len(unlabelled))
        grad = as_good + as_bad if bad_risk >= 0 else -as_bad
        back = grad[:, None] * model.layers[2] * (hidden > 0)
        grads = [x.T @ back, back.sum(axis=0), hidden.T @ grad, np.array([grad.sum()])]
        for w, g, (m, v) in zip(model.layers, grads, moments):
            g = g + 1e-5 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def _scale(model: QualityModel, features: np.ndarray, labels: np.ndarray) -> None:
    """Fit the logistic scale of the output to labelled texts, both classes weighing in full."""
    raw = model.raw(features)
    x = np.stack([raw, np.ones_like(raw)])
    weights = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(weights @ x)
        curve = (x * (p * (1 - p))) @ x.T + np.diag([1e-2, 1e-2])
        weights -= np.linalg.solve(curve, x @ (p - labels) + 1e-2 * (weights - [1, 0]))
    model.slope, model.shift = max(float(weights[0]), 0.1), float(weights[1])


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> QualityModel:
    """Train on about ``most`` labelled and as many unlabelled texts of ``docs``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad).  The share of good texts among
    its rows is the class prior.  Rows with a null in these columns are ignored.  Without any
    usable label every text scores 1.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = labels.select("doc_id", "quality").filter("doc_id is not null and quality in (0, 1)")
    known = F.broadcast(hashed_sample(labels, most))  # bounded by the sample size
    marked = hashed_sample(docs.select("doc_id", "text"), most, seed=1) \
        .select(F.lit(-1).alias("quality"), "text") \
        .unionByName(docs.join(known, "doc_id").select("quality", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), pa.array(list(rows), pa.list_(pa.float32()))],
                names=["quality", "features"])

    rows = marked.mapInArrow(run, "quality int, features array<float>").toArrow()
    width = 12 + len(_SYMBOLS)
    kind = rows.column("quality").to_numpy()
    x = rows.column("features").combine_chunks().flatten().to_numpy().reshape(-1, width)
    order = np.lexsort([*x.T[:8], kind])  # the same model whatever order the rows come in
    kind, x = kind[order], x[order].astype(np.float64)
    if not (kind == 1).any() or not (kind == -1).any():
        return QualityModel(np.zeros(width), np.ones(width), [
            np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)], 1.0, 30.0)
    prior = float((kind == 1).sum() / (kind >= 0).sum())
    model = non_negative_fit(x[kind == 1], x[kind == -1], prior)
    _scale(model, x[kind >= 0], kind[kind >= 0])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a whole text is good, to all columns of ``docs``.

    An input column of that name is replaced.  Null and empty texts are scored as texts without
    words.  An empty table stays empty.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(text_features(batch.column("text"))).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)],
                                             names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, extended(docs.schema, score=DoubleType()))
