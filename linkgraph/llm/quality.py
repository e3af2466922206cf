"""Text quality by gradient-boosted trees over document statistics.

Each whole text is described by a few numbers (lengths, shares of character
kinds, repetition).  Trees are grown on histograms of those numbers and flattened
into arrays, so a batch of texts walks down all of them with numpy indexing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.labels import labelled_sample
from linkgraph.sources.shipping import ship_package

#: Most labelled rows that the trees are grown on.
SAMPLE_ROWS = 20_000
STATISTICS = ("bytes", "words", "word_length", "longest_word", "upper", "digits", "space", "marks", "symbols", "pipes",
              "high_bytes", "distinct_words", "top_word", "repeated_next", "lines", "distinct_lines", "marked_words")
_MARKS = b".,;:!?'\"()-"
_ASCII = np.arange(256)
_KINDS = np.stack([
    (_ASCII >= 65) & (_ASCII <= 90), (_ASCII >= 48) & (_ASCII <= 57), np.isin(_ASCII, list(b" \t\n\r")),
    np.isin(_ASCII, list(_MARKS)), np.isin(_ASCII, list(b"#$%&*+/<=>@[\\]^_`{}~")), _ASCII == ord("|"), _ASCII >= 128,
]).astype(float)


def statistics(text: str | None) -> list[float]:
    """The numbers named in ``STATISTICS`` for a whole text; all zero if it has no word."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    kinds = _KINDS @ np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) / len(raw)
    lines = raw.split(b"\n")
    n = len(words)
    return [
        float(len(raw)), float(n), sum(map(len, words)) / n, float(max(map(len, words))), *kinds,
        len(counts) / n, max(counts.values()) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
        float(len(lines)), len(set(lines)) / len(lines), sum(w[-1] in _MARKS for w in words) / n]


@dataclass
class Trees:
    """All nodes of all trees in flat arrays; a leaf has feature -1."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        at = np.repeat(self.roots[None, :], len(rows), axis=0)
        while len(rows) and (self.feature[at] >= 0).any():
            feature = self.feature[at]
            goes_left = np.take_along_axis(rows, np.maximum(feature, 0), axis=1) <= self.limit[at]
            at = np.where(feature < 0, at, np.where(goes_left, self.left[at], self.right[at]))
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(axis=1))))


def grow_trees(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, trees: int = 80, depth: int = 4,
               rate: float = 0.15, bins: int = 64, least_weight: float = 5.0, damping: float = 1.0) -> Trees:
    """Boost trees for the logistic loss; each split is searched over at most ``bins`` quantiles of each number."""
    weights = np.ones(len(rows)) if weights is None else weights
    mean = (weights @ labels + 1) / (weights.sum() + 2)
    base = float(np.log(mean / (1 - mean)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T] if len(rows) else []
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1) if len(rows) else None
    nodes: list[list[float]] = []
    roots: list[int] = []
    margin = np.full(len(rows), base)

    def grow(own: np.ndarray, slope: np.ndarray, curve: np.ndarray, level: int) -> int:
        at = len(nodes)
        total, weight = slope[own].sum(), curve[own].sum()
        nodes.append([-1, 0.0, at, at, rate * total / (weight + damping)])
        best = (1e-6, -1, 0)
        for f in range(rows.shape[1] if level < depth else 0):
            s = np.cumsum(np.bincount(binned[own, f], slope[own], minlength=len(edges[f]) + 1))[:-1]
            c = np.cumsum(np.bincount(binned[own, f], curve[own], minlength=len(edges[f]) + 1))[:-1]
            n = np.cumsum(np.bincount(binned[own, f], minlength=len(edges[f]) + 1))[:-1]
            gain = s**2 / (c + damping) + (total - s)**2 / (weight - c + damping) - total**2 / (weight + damping)
            gain[(n < least_weight) | (len(own) - n < least_weight)] = 0
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), f, int(gain.argmax()))
        if best[1] < 0:
            margin[own] += nodes[at][4]
            return at
        goes_left = binned[own, best[1]] <= best[2]
        left, right = (grow(part, slope, curve, level + 1) for part in (own[goes_left], own[~goes_left]))
        nodes[at] = [best[1], edges[best[1]][best[2]], left, right, 0.0]
        return at

    for _ in range(trees if len(rows) else 0):
        chance = 1 / (1 + np.exp(-margin))
        roots.append(grow(np.arange(len(rows)), weights * (labels - chance), weights * chance * (1 - chance), 0))
    flat = np.array(nodes).reshape(-1, 5)
    return Trees(flat[:, 0].astype(int), flat[:, 1], flat[:, 2].astype(int), flat[:, 3].astype(int), flat[:, 4],
                 np.array(roots, dtype=int), base)


def _statistics_rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([statistics(t.as_py()) for t in batch.column(0)]).reshape(-1, len(STATISTICS))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Trees fitted on a sample of the documents with a label; without any, every text scores 0.5."""
    ship_package(docs.sparkSession)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(_statistics_rows(batch)), pa.list_(pa.float64())), batch.column(1)], names=["x", "y"])

    known = labels.where(F.col(label).isin(0, 1))
    ones, all_known = known.agg(F.sum(label), F.count(F.lit(1))).first()
    sample = labelled_sample(docs, labels, label, sample_rows).mapInArrow(described, "x array<double>, y int").toPandas()
    if sample.empty:
        return grow_trees(np.zeros((0, len(STATISTICS))), np.zeros(0))
    rows, y = np.stack(sample["x"]), sample["y"].to_numpy(float)
    order = np.lexsort([y, *rows.T])
    rows, y = rows[order], y[order]
    # The sample holds the labels half and half; weights bring back their true shares.
    weights = np.where(y == 1, ones / max(y.sum(), 1), (all_known - ones) / max((1 - y).sum(), 1)) * len(y) / all_known
    return grow_trees(rows, y, weights)


def score_quality(df: DataFrame, trees: Trees, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, score)``: the chance that each whole text has label 1.  NULL and empty texts score alike."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(trees)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(shared.value.probability(_statistics_rows(batch)))], names=[id, "score"])

    return df.select(F.col(text).alias("_text"), F.col(id)).mapInArrow(
        scored, f"{id} {df.schema[id].dataType.simpleString()}, score double")
