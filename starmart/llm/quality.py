"""Text quality scores from histogram gradient-boosted trees over document statistics.

The statistics of every whole text are computed in one pass.  Trees are complete, of equal
depth, and stored as flat arrays: node n of a tree has children 2n + 1 and 2n + 2, so a
batch of rows moves down all levels with a few numpy lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starmart.llm.shingles import joined, slices, word_hashes

_KINDS = ("upper", "lower", "digit", "space", "newline", "stop", "loud", "quote", "bracket", "high", "symbol")
FEATURES = ("log_bytes", "log_words", "word_bytes", "upper_of_letters", *_KINDS[2:], "distinct_words",
            "repeated_next", "distinct_triples", "words_per_stop")
TRAINING_ROWS = 50_000
BINS = 64
DEPTH = 4
TREES = 60
RATE = 0.15


def _kinds() -> np.ndarray:
    kind = np.full(256, _KINDS.index("symbol"))
    for name, characters in (("upper", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("lower", "abcdefghijklmnopqrstuvwxyz"),
                             ("digit", "0123456789"), ("space", " \t\r"), ("newline", "\n"), ("stop", ".,;:"),
                             ("loud", "!?"), ("quote", "'\"-"), ("bracket", "()[]{}<>")):
        kind[[ord(c) for c in characters]] = _KINDS.index(name)
    kind[128:] = _KINDS.index("high")
    return kind


_KIND = _kinds()


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text of a slice."""
    rows = len(offsets) - 1
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(rows), sizes)
    counts = np.bincount(owner * len(_KINDS) + _KIND[data], minlength=rows * len(_KINDS)).reshape(rows, -1)
    words, bounds = word_hashes(data, offsets)
    n_words = np.diff(bounds)
    triples = joined(words, np.arange(max(0, len(words) - 2)), 3)
    distinct, again, varied = np.zeros(rows), np.zeros(rows), np.zeros(rows)
    for row, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        distinct[row] = len(np.unique(words[begin:end]))
        again[row] = (words[begin + 1:end] == words[begin:max(begin, end - 1)]).sum()
        varied[row] = len(np.unique(triples[begin:max(begin, end - 2)]))
    some, letters = np.maximum(sizes, 1), np.maximum(counts[:, 0] + counts[:, 1], 1)
    return np.column_stack([
        np.log1p(sizes), np.log1p(n_words), sizes / np.maximum(n_words, 1), counts[:, 0] / letters,
        counts[:, 2:] / some[:, None], distinct / np.maximum(n_words, 1), again / np.maximum(n_words, 1),
        varied / np.maximum(n_words - 2, 1), n_words / (1 + counts[:, _KINDS.index("stop")])]).astype(np.float32)


def text_statistics(text: Column) -> Column:
    """An array of FEATURES for each whole text; null counts as empty."""
    @F.arrow_udf("array<float>")
    def measure(texts: pa.Array) -> pa.Array:
        found = [_statistics(data, offsets) for _, data, offsets in slices(texts)]
        table = np.concatenate(found) if found else np.zeros((0, len(FEATURES)), np.float32)
        return pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * len(FEATURES), table.ravel())

    return measure(text)


@dataclass(frozen=True)
class Forest:
    """Flat trees: split feature and threshold per inner node, value per leaf, and the prior log-odds."""

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        total, every = np.full(len(rows), self.prior), np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _best_splits(binned, node, gradient, hessian, nodes):
    """Best (feature, bin) of each node by the usual second-order gain; bin BINS means no split."""
    width = binned.shape[1]
    sums = np.empty((2, width, nodes, BINS))
    for feature in range(width):
        place = node * BINS + binned[:, feature]
        for side, weight in enumerate((gradient, hessian)):
            sums[side, feature] = np.bincount(place, weight, nodes * BINS).reshape(nodes, BINS)
    left = sums.cumsum(-1)
    right = left[..., -1:] - left
    gain = (left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)
            - left[0][..., -1:] ** 2 / (left[1][..., -1:] + 1))
    gain[(left[1] < 1) | (right[1] < 1)] = 0
    flat = gain.transpose(1, 0, 2).reshape(nodes, -1)
    best = flat.argmax(1)
    return best // BINS, np.where(flat[np.arange(nodes), best] > 1e-6, best % BINS, BINS)


def fit(rows: np.ndarray, labels: np.ndarray) -> Forest:
    """Boost TREES trees on the logistic loss; with one class or no rows there are no trees."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    prior, inner = float(np.log(share / (1 - share))), 2 ** DEPTH - 1
    features, thresholds, leaves = [], [], []
    if 0 < labels.sum() < len(labels):
        edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).astype(np.float32)
        binned = np.column_stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(rows.shape[1])])
        limits = np.vstack([edges, np.full((2, rows.shape[1]), np.inf, np.float32)])
        total, every = np.full(len(rows), prior), np.arange(len(rows))
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-total))
            gradient, hessian = chance - labels, chance * (1 - chance)
            feature, cut = np.zeros(inner, np.int64), np.full(inner, BINS)
            node = np.zeros(len(rows), np.int64)
            for level in range(DEPTH):
                first = 2 ** level - 1
                found = _best_splits(binned, node - first, gradient, hessian, first + 1)
                feature[first:2 * first + 1], cut[first:2 * first + 1] = found
                node = 2 * node + 1 + (binned[every, feature[node]] > cut[node])
            leaf = -RATE * np.bincount(node - inner, gradient, inner + 1) / (
                np.bincount(node - inner, hessian, inner + 1) + 1)
            total += leaf[node - inner]
            features.append(feature)
            thresholds.append(limits[cut, feature])
            leaves.append(leaf)
    return Forest(prior, np.array(features, np.int64).reshape(-1, inner),
                  np.array(thresholds, np.float32).reshape(-1, inner), np.array(leaves).reshape(-1, inner + 1))


def learn_quality(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> Forest:
    """Fit a forest on rows of ``statistics`` and ``label`` (0 or 1).

    At most ``training_rows`` rows are used, those with the smallest hash of their content,
    so the choice does not depend on partitioning.  Rows with a null label are left out.
    """
    order = F.xxhash64("statistics", "label")
    sample = (labelled.where("label IN (0, 1) AND statistics IS NOT NULL").select("statistics", "label")
              .orderBy(order, "label").limit(training_rows).toPandas())
    rows = np.array(sample["statistics"].tolist(), np.float32).reshape(-1, len(FEATURES))
    return fit(rows, sample["label"].to_numpy(np.float64))


def quality_score(statistics: Column, forest: Forest) -> Column:
    """The chance, 0 to 1, that a text with these statistics is of good quality."""
    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(forest.predict(np.asarray(values.flatten()).reshape(-1, len(FEATURES))))

    return score(statistics)
