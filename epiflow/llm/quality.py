"""Text quality by a generalised additive model with pairwise interactions."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.labels import held_out, labelled, sigmoid
from epiflow.llm.tables import documents, saved
from epiflow.llm.words import slices, text_bytes, window_hashes, word_hashes
from epiflow.session import ship_package

FOLDS, HELD_OUT_FOLD = 4, 2
SAMPLE_ROWS = 20_000  # labelled rows that the model is fitted on, at most
GOOD_SCORE = 0.7
BINS = 32
PAIR_BINS = 8
PAIRS = 8
ROUNDS = 150
RATE = 0.1

FEATURES = (
    "words", "word_bytes", "upper_share", "digit_share", "punctuation_share", "exclamation_share", "symbol_share",
    "bar_share", "words_a_line", "distinct_words", "distinct_windows", "sentence_words",
)
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "punctuation": b".,;:!?'\"()-",
    "exclamation": b"!", "symbol": b"#$%&*+<=>@^_~", "bar": b"|", "line": b"\n", "sentence": b".?!",
}


def text_features(texts: pa.Array) -> np.ndarray:
    """FEATURES of each whole text, one row a text; shares are of the text's bytes without separators."""
    parts = []
    for start, stop in slices(texts):
        part = texts.slice(start, stop - start)
        data, offsets = text_bytes(part)
        words, first = word_hashes(part)
        counts = {}
        for name, members in _CLASSES.items():
            table = np.zeros(256, bool)
            table[list(members)] = True
            at = np.flatnonzero(table[data])
            counts[name] = np.diff(np.searchsorted(at, offsets))
        n = np.diff(first)
        windows = window_hashes(words, 3)
        distinct = [(len(np.unique(words[a:b])), len(np.unique(windows[a:max(a, b - 2)]))) for a, b in zip(first, first[1:])]
        distinct = np.array(distinct, float).reshape(-1, 2)
        size, some = np.maximum(np.diff(offsets) - n, 1), np.maximum(n, 1)
        shares = [counts[c] / size for c in ("upper", "digit", "punctuation", "exclamation", "symbol", "bar")]
        parts.append(
            np.column_stack(
                [
                    n, size / some, *shares, n / (counts["line"] + 1), distinct[:, 0] / some,
                    distinct[:, 1] / np.maximum(n - 2, 1), n / (counts["sentence"] + 1),
                ]
            )
        )
    return np.concatenate(parts) if parts else np.empty((0, len(FEATURES)))


class AdditiveModel:
    """A lookup table of log-odds for each feature's bins, and for the cells of some pairs of features."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        grid = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(c, grid)) if len(c) else np.empty(0) for c in x.T]
        self.coarse = [e[np.linspace(0, len(e) - 1, min(len(e), PAIR_BINS - 1)).astype(int)] if len(e) else e for e in self.edges]
        self.tables = np.zeros((len(self.edges), BINS))
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables = np.zeros((0, PAIR_BINS * PAIR_BINS))
        rate = (y.sum() + 1) / (len(y) + 2)
        self.bias = float(np.log(rate / (1 - rate)))
        if len(np.unique(y)) == 2:
            self._fit(x, y)

    def _bins(self, x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)])

    def _fit(self, x: np.ndarray, y: np.ndarray) -> None:
        bins, raw = self._bins(x, self.edges), np.full(len(y), self.bias)
        for _ in range(ROUNDS):  # each feature in turn gets a shallow tree
            for f in range(len(self.edges)):
                step = RATE * _tree(*_sums(bins[:, f], raw, y, BINS))
                self.tables[f] += step
                raw += step[bins[:, f]]
        coarse = self._bins(x, self.coarse)
        cells = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i, j in combinations(range(x.shape[1]), 2)}
        gain = {}
        for pair, cell in cells.items():
            g, h = _sums(cell, raw, y, PAIR_BINS**2)
            gain[pair] = float((g**2 / (h + 1)).sum())
        self.pairs = sorted(gain, key=gain.get, reverse=True)[:PAIRS]
        self.pair_tables = np.zeros((len(self.pairs), PAIR_BINS**2))
        for _ in range(ROUNDS):
            for k, pair in enumerate(self.pairs):
                step = RATE * _grid_tree(*_sums(cells[pair], raw, y, PAIR_BINS**2))
                self.pair_tables[k] += step
                raw += step[cells[pair]]

    def score(self, x: np.ndarray) -> np.ndarray:
        bins, coarse = self._bins(x, self.edges), self._bins(x, self.coarse)
        raw = self.bias + sum(table[bins[:, f]] for f, table in enumerate(self.tables))
        for (i, j), table in zip(self.pairs, self.pair_tables):
            raw = raw + table[coarse[:, i] * PAIR_BINS + coarse[:, j]]
        return sigmoid(raw)


def _sums(bins: np.ndarray, raw: np.ndarray, y: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    p = sigmoid(raw)
    return np.bincount(bins, y - p, size), np.bincount(bins, p * (1 - p), size)


def _split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gains = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1)
    return (float(gains.max()), int(gains.argmax()) + 1) if len(gains) else (0.0, 0)


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Newton steps of a tree with three leaves over one feature's bins."""
    cut = _split(g, h)[1]
    better = []
    for a, b in ((0, cut), (cut, len(g))):
        gain, place = _split(g[a:b], h[a:b])
        better.append((gain - g[a:b].sum() ** 2 / (h[a:b].sum() + 1), a + place))
    second = max(better)[1]
    out = np.zeros(len(g))
    first, last = sorted((cut, second))
    for a, b in ((0, first), (first, last), (last, len(g))):
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1)
    return out


def _grid_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Newton steps of a tree with four leaves: one cut of the first feature, then one of the second on each side."""
    g, h = g.reshape(PAIR_BINS, PAIR_BINS), h.reshape(PAIR_BINS, PAIR_BINS)
    out, cut = np.zeros(g.shape), _split(g.sum(axis=1), h.sum(axis=1))[1]
    for rows in (slice(0, cut), slice(cut, None)):
        across = _split(g[rows].sum(axis=0), h[rows].sum(axis=0))[1]
        for columns in (slice(0, across), slice(across, None)):
            out[rows, columns] = g[rows, columns].sum() / (h[rows, columns].sum() + 1)
    return out.ravel()


def _measured(batches):
    for batch in batches:
        values = pa.array(list(text_features(batch.column(2))), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], values], ["doc_id", "row_key", "features"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))


def _scored(model: AdditiveModel):
    def score(batches):
        for batch in batches:
            scores = pa.array(model.score(_matrix(batch.column(2))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], scores], ["doc_id", "row_key", "score"])

    return score


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted, row_key)`` for every row of ``docs``; a higher score is likelier good.

    Features are counts over whole texts; empty and null texts have zeros. The
    model is fitted on the SAMPLE_ROWS labelled rows with the smallest hashes;
    labels of the held-out fold are never read. Without labels of both kinds,
    every score is near the base rate. ``row_key`` identifies a row's id and text.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    features = saved(texts.mapInArrow(_measured, "doc_id long, row_key long, features array<double>"), "text-features")
    known = labelled(features, labels, "quality", FOLDS, HELD_OUT_FOLD)
    rows = known.orderBy("row_key", "label").limit(SAMPLE_ROWS).select("features", "label").collect()
    x = np.array([r.features for r in rows]).reshape(len(rows), len(FEATURES))
    model = AdditiveModel(x, np.array([r.label for r in rows]))
    scored = features.mapInArrow(_scored(model), "doc_id long, row_key long, score double")
    return scored.select(
        "doc_id",
        held_out(FOLDS, HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
        "row_key",
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the model predicts to be good."""
    good = quality(docs, labels).where("predicted = 1").select(F.col("row_key").alias("__row")).distinct()
    return docs.withColumn("__row", F.xxhash64("doc_id", "text")).join(good, "__row", "left_semi").drop("__row")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")).drop("row_key")
