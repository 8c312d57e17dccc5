"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table of log-odds by bin, and some pairs of
features have one by two bins. The tables are learned by boosting: in turn, each
feature gets a shallow tree over its own bins that follows the remaining error,
added with a small step. A score is a sum of table entries, so every part of it
can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from linecraft.llm.hashing import blocks, mix, slices, text_bytes, words
from linecraft.llm.labelled import labelled_sample

#: Labelled documents used to fit the tables, at most about.
SAMPLE_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, STEP = 150, 60, 0.1

FEATURES = [
    "bytes", "words", "word_length", "upper", "digits", "marks", "symbols", "pipes", "outside_ascii",
    "line_length", "repeated_next", "different_words", "stops",
]

_SPACED = np.ones(256, bool)
_SPACED[[9, 10, 11, 12, 13, 32]] = False


def _table(characters: str | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) if isinstance(c, str) else c for c in characters]] = True
    return table


_UPPER, _DIGITS, _LINES, _OUTSIDE = _table(range(65, 91)), _table(range(48, 58)), _table("\n"), _table(range(128, 256))
_MARKS, _SYMBOLS, _PIPES, _STOPS = _table("!?;:,'\"()-"), _table("#$%&*+<=>@\\^_`~{}[]/"), _table("|"), _table(".")


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` for each text; null is empty."""
    rows = [np.zeros((0, len(FEATURES)))]
    for a, b in blocks(texts):
        part = texts[a:b]
        content, bounds = text_bytes(part)
        found = words(part, _SPACED)
        size, n_words = np.diff(bounds), np.diff(found.bounds)

        def count(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[at])

        text = np.repeat(np.arange(b - a, dtype=np.uint64), n_words)
        again = np.append(False, (found.codes[1:] == found.codes[:-1]) & (text[1:] == text[:-1]))[: len(text)]
        _, first = np.unique(found.codes ^ mix(text), return_index=True)
        different = np.bincount(text[first].astype(np.int64), minlength=b - a)
        share = [count(t[content], bounds) / np.maximum(size, 1) for t in (_UPPER, _DIGITS, _MARKS, _SYMBOLS, _PIPES, _OUTSIDE)]
        lines, stops = count(_LINES[content], bounds) + 1, count(_STOPS[content], bounds)
        per_word = np.maximum(n_words, 1)
        rows.append(
            np.column_stack(
                [size, n_words, size / per_word, *share, size / lines, count(again, found.bounds) / per_word, different / per_word, stops / per_word]
            )
        )
    return np.concatenate(rows)


@dataclass
class AdditiveModel:
    """Lookup tables of log-odds by feature bins and by pairs of them."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, f, "right") for e, f in zip(self.edges, features.T)]) if len(features) else np.zeros((0, len(self.edges)), int)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        bins = self.bins(features)
        total = self.base + self.tables[np.arange(len(self.edges)), bins].sum(axis=1)
        for i, j, table in self.pairs:
            total += table[bins[:, i] * PAIR_BINS // BINS, bins[:, j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _leaf(slope: float, curve: float) -> float:
    return slope / (curve + 1.0)


def _gain(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return slope**2 / (curve + 1.0)


def _shallow_tree(slope: np.ndarray, curve: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values by bin of a tree of ``depth`` that cuts the ordered bins where it gains most."""
    left_slope, left_curve = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
    if not depth or not len(left_slope):
        return np.full(len(slope), _leaf(slope.sum(), curve.sum()))
    cut = int(np.argmax(_gain(left_slope, left_curve) + _gain(slope.sum() - left_slope, curve.sum() - left_curve))) + 1
    return np.concatenate([_shallow_tree(slope[:cut], curve[:cut], depth - 1), _shallow_tree(slope[cut:], curve[cut:], depth - 1)])


def _quadrants(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """The best pair of cuts, one in each direction: its gain, and values by bin pair."""
    s, c = slope.cumsum(0).cumsum(1), curve.cumsum(0).cumsum(1)

    def parts(t: np.ndarray) -> list[np.ndarray]:
        inner, right, down = t[:-1, :-1], t[:-1, -1:], t[-1:, :-1]
        return [inner, right - inner, down - inner, t[-1, -1] - right - down + inner]

    gains = sum(_gain(a, b) for a, b in zip(parts(s), parts(c)))
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    values = np.empty(slope.shape)
    for rows in (slice(0, i + 1), slice(i + 1, None)):
        for columns in (slice(0, j + 1), slice(j + 1, None)):
            values[rows, columns] = _leaf(slope[rows, columns].sum(), curve[rows, columns].sum())
    return float(gains[i, j]), values


def fit_tables(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables of an additive model. Without both labels every text scores the share of ones."""
    share = float(np.clip(labels.mean(), 1e-6, 1 - 1e-6)) if len(labels) else 0.5
    width = features.shape[1]
    edges = [np.unique(np.quantile(f, np.linspace(0, 1, BINS + 1)[1:-1])) if len(labels) else np.zeros(0) for f in features.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((width, BINS)), [])
    if len(np.unique(labels)) < 2:
        return model
    bins, total = model.bins(features), np.full(len(labels), model.base)

    def error() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i in range(width):
            slope, curve = (np.bincount(bins[:, i], x, BINS) for x in error())
            change = STEP * _shallow_tree(slope, curve)
            model.tables[i] += change
            total += change[bins[:, i]]
    coarse = bins * PAIR_BINS // BINS

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        cell = coarse[:, i] * PAIR_BINS + coarse[:, j]
        return _quadrants(*(np.bincount(cell, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in error()))

    chosen = sorted(combinations(range(width), 2), key=lambda p: -grid(*p)[0])[:PAIRS]
    model.pairs = [(i, j, np.zeros((PAIR_BINS, PAIR_BINS))) for i, j in chosen]
    for _ in range(PAIR_ROUNDS):
        for i, j, table in model.pairs:
            change = STEP * grid(i, j)[1]
            table += change
            total += change[coarse[:, i], coarse[:, j]]
    return model


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = text_features(batch.column("text")).tolist()
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.list_(pa.float64()))], ["label", "features"])


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) of at most about ``rows`` documents."""
    sample = labelled_sample(docs, labels, "quality", rows).select("label", "text")
    known = sample.mapInArrow(_sample_features, "label int, features array<double>").orderBy("label", "features").collect()
    return fit_tables(np.array([r["features"] for r in known]).reshape(-1, len(FEATURES)), np.array([r["label"] for r in known], float))


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with a column ``quality_score``, the probability that ``text`` is good.

    All columns and rows stay; one named ``quality_score`` is replaced. A null
    text counts as empty.
    """
    docs = docs.drop("quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.append_column("quality_score", pa.array(shared.value.scores(text_features(batch.column("text"))), pa.float64()))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("quality_score", DoubleType())]))
