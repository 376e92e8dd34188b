"""Language identification with a small convolutional network over bytes.

Filters of two, three and four bytes slide over fixed-length windows of the text.  Each filter's
highest response in a window goes through a softmax layer.  A filter on single bytes is a table
with one row per byte value, so responses are sums of table rows.  A text's windows vote with their
log-probabilities, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from riskpanel.llm.arrow import extended, row_slices, utf8_buffer
from riskpanel.llm.sampling import hashed_sample_per_group
from riskpanel.session import ship_package

WINDOW, WIDEST = 256, 4
#: Filters of two, three and four bytes.
FILTERS = (8, 12, 12)
#: Labelled texts of each language used for training, at most (about), so that a rare language is
#: learned however large the table is, and the language of texts without letters.
SAMPLE_ROWS = 4_000
UNDETERMINED = "und"
EPOCHS, BATCH, RATE = 12, 128, 0.02
LEAST_VOTE = -5.0

#: 1 where a filter has a weight at an offset: the narrower ones stop earlier.
_USED = np.array([[offset < width for width, n in zip((2, 3, 4), FILTERS) for _ in range(n)]
                  for offset in range(WIDEST)], np.float32)


@dataclass
class LanguageModel:
    """Languages, filter tables (offset, byte, filter) and the softmax layer."""

    languages: list[str]
    tables: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, padded: np.ndarray) -> np.ndarray:
        """Filter responses at each position of rows of bytes padded by ``WIDEST`` - 1."""
        size = padded.shape[1] - WIDEST + 1
        total = self.tables[0].take(padded[:, :size], axis=0)
        for offset in range(1, WIDEST):
            first = int(np.argmax(_USED[offset] > 0))  # narrower filters come first
            total[:, :, first:] += self._later[offset].take(
                padded[:, offset:offset + size], axis=0)
        return total

    def prepare(self) -> LanguageModel:
        """Refresh the tables of the later offsets, which leave out filters that end earlier."""
        self._later = [np.ascontiguousarray(t[:, int(np.argmax(u > 0)):])
                       for t, u in zip(self.tables, _USED)]
        return self

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled + self.bias, 0) @ self.output + self.output_bias
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each whole text, and its probability."""
        data, offsets = utf8_buffer(texts)
        votes = np.zeros((len(texts), len(self.languages)))
        for a, b in row_slices(offsets, 1 << 18):
            sizes = np.diff(offsets[a:b + 1])
            windows = -(-sizes // WINDOW)
            for first, last in row_slices(np.append(0, np.cumsum(windows)), 4096):
                self._vote(data, offsets[a + first:a + last], sizes[first:last],
                           votes[a + first:a + last])
        total = np.exp(votes - votes.max(axis=1, keepdims=True))
        return votes.argmax(axis=1), total.max(axis=1) / total.sum(axis=1)

    def _vote(self, data, starts, sizes, votes) -> None:
        windows = -(-sizes // WINDOW)
        text = np.repeat(np.arange(len(sizes)), windows)
        number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        at, end = starts[text] + number * WINDOW, (starts + sizes)[text]
        for i in range(0, len(text), 256):
            place = at[i:i + 256, None] + np.arange(WINDOW + WIDEST - 1)
            inside = place < end[i:i + 256, None]
            rows = np.where(inside, data.take(place, mode="clip"), 0)
            logs = self.log_probabilities(self.responses(rows).max(axis=1))
            logs = np.maximum(logs, LEAST_VOTE)  # no single window outvotes all others
            share = np.minimum(end[i:i + 256] - at[i:i + 256], WINDOW) / WINDOW
            np.add.at(votes, text[i:i + 256], logs * share[:, None])


def train(windows: np.ndarray, classes: np.ndarray, languages: list[str], seed: int = 0
          ) -> LanguageModel:
    """Fit the network to padded windows of bytes by Adam steps on the cross-entropy."""
    random = np.random.default_rng(seed)
    filters = sum(FILTERS)
    tables = random.normal(0, 0.3, (WIDEST, 256, filters)).astype(np.float32) * _USED[:, None]
    model = LanguageModel(languages, tables, np.zeros(filters, np.float32),
                          random.normal(0, 0.2, (filters, len(languages))).astype(np.float32),
                          np.zeros(len(languages), np.float32)).prepare()
    weights = [model.tables, model.bias, model.output, model.output_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(windows))
        for i in range(0, len(order), BATCH):
            x, y = windows[order[i:i + BATCH]], classes[order[i:i + BATCH]]
            responses = model.responses(x)
            best = responses.argmax(axis=1)
            pooled = np.take_along_axis(responses, best[:, None], 1)[:, 0]
            error = np.exp(model.log_probabilities(pooled))
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            active = np.maximum(pooled + model.bias, 0)
            back = (error @ model.output.T) * (active > 0)
            grads = [np.zeros_like(model.tables), back.sum(axis=0), active.T @ error,
                     error.sum(axis=0)]
            for offset in range(WIDEST):
                np.add.at(grads[0][offset], (np.take_along_axis(x, best + offset, 1),
                                             np.arange(filters)), back * _USED[offset])
            step += 1
            for w, g, (m, v) in zip(weights, grads, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            model.prepare()
    return model


def fit_languages(docs: DataFrame, most: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Train on about ``most`` rows of each language of ``docs`` with a ``text`` and a ``lang``.

    One window is taken from the middle of each text and a short one from its start, so that the
    network also learns short texts.  Returns None if no row is labelled.
    """
    labelled = docs.filter("lang is not null and length(text) > 0").select("doc_id", "text", "lang")
    rows = hashed_sample_per_group(labelled, "lang", most).select(
        "lang", F.lower(F.substring("text", 1, WINDOW)).alias("start"),
        F.lower(F.expr(f"substring(text, cast(length(text) / 2 as int), {WINDOW})"))
        .alias("middle")).toArrow().to_pylist()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], r["start"], r["middle"]))
    languages = sorted({r["lang"] for r in rows})
    windows = np.zeros((2 * len(rows), WINDOW + WIDEST - 1), np.uint8)
    for i, r in enumerate(rows):
        short = r["start"].encode()[:24 + 8 * (i % 16)]
        middle = r["middle"].encode()[:WINDOW]
        windows[2 * i, :len(short)] = np.frombuffer(short, np.uint8)
        windows[2 * i + 1, :len(middle)] = np.frombuffer(middle, np.uint8)
    classes = np.repeat([languages.index(r["lang"]) for r in rows], 2)
    return train(windows, classes, languages)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) of each whole text to ``docs``.

    Input columns of these names are replaced.  Null and empty texts and texts without letters
    are ``und`` with score 1, and so is every text if there is no model.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score").withColumn("__lower", F.lower("text"))
    schema = extended(docs.drop("__lower").schema, lang_pred=StringType(), score=DoubleType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None:
                name, score = [UNDETERMINED] * batch.num_rows, np.ones(batch.num_rows)
            else:
                best, score = model.prepare().texts(batch.column("__lower"))
                name = [model.languages[i] for i in best]
            kept = batch.drop_columns(["__lower"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(name, pa.string()), pa.array(score, pa.float64())],
                names=[*kept.schema.names, "lang_pred", "score"])

    found = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.mapInArrow(run, schema) \
        .withColumn("score", F.when(found, F.col("score")).otherwise(1.0)) \
        .withColumn("lang_pred", F.when(found, F.col("lang_pred")).otherwise(UNDETERMINED))
