"""Toxic passages by a linear-chain conditional random field over the words of a text.

Each word is clean or toxic.  The chain scores a word by its whole form and its beginnings,
and a pair of neighbours by their two states; forward and backward messages give the chance
that a word is toxic within its text.  A document's score follows from the expected number of
toxic words, and neighbouring toxic words form its offending passages.

All texts of a slice form one chain, in which every text starts as if after a clean word.  Messages are
prefix products of 2 x 2 matrices, built by pairwise combination, so one very long text costs
no more than many short ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starmart.llm.shingles import mix, slices

TRAINING_ROWS = 1_500
TRAINING_CHARACTERS = 20_000
LETTERS_READ = 12
BEGINNINGS = (4, 5, 6, 7)
TABLE = 2 ** 18
EPOCHS = 12
RATE = 1.0
TOXIC_DOCUMENTS = 3
TOXIC_ODDS = 20
FAINT = 0.1
LEAST = 0.5

_LOWER = np.zeros(256, np.uint64)
for _first in (ord("A"), ord("a")):
    _LOWER[_first:_first + 26] = np.arange(1, 27)
_LOWER[128:] = np.arange(128, 256)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Words of several texts: first byte, end, bounds per text, and one column of feature keys per kind."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of letters (A-Z, a-z and all characters beyond ASCII), with A-Z read as a-z.

    Keys are hashes of the first bytes of a word; its whole form counts up to LETTERS_READ
    bytes and its length.  A beginning that the word does not outgrow has key 0.
    """
    letter = np.append(_LOWER[data] > 0, False)
    before = np.append(False, letter[:-1])
    edges = offsets[:-1]
    first = letter & ~before
    first[edges] |= letter[edges]
    last = ~letter & before
    last[offsets[1:]] |= before[offsets[1:]]
    last[0] = False
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    keys, state = np.zeros((len(BEGINNINGS) + 1, len(starts)), np.int64), np.zeros(len(starts), np.uint64)
    padded = np.append(data, np.zeros(LETTERS_READ, np.uint8))
    for place in range(LETTERS_READ):
        inside = starts + place < ends
        state = (state + np.where(inside, _LOWER[padded[starts + place]], np.uint64(0))) * _MULTIPLIER
        if place + 1 in BEGINNINGS:
            column = BEGINNINGS.index(place + 1) + 1
            longer = starts + place + 1 < ends
            keys[column] = np.where(longer, 1 + (mix(state + np.uint64(column)) % np.uint64(TABLE - 1)).astype(np.int64), 0)
    keys[0] = 1 + (mix(state + (ends - starts).astype(np.uint64)) % np.uint64(TABLE - 1)).astype(np.int64)
    return Words(starts, ends, np.searchsorted(starts, offsets), keys)


def _products(steps: np.ndarray) -> np.ndarray:
    """All prefix products of a (2, 2, n) row of matrices, each scaled to a largest entry of 1."""
    n = steps.shape[2]
    if n < 2:
        return steps
    result = np.empty_like(steps)
    result[:, :, :1] = steps[:, :, :1]
    result[:, :, 1::2] = _products(_combined(steps[:, :, 0:n - 1:2], steps[:, :, 1::2]))
    result[:, :, 2::2] = _combined(result[:, :, 1:n - 1:2], steps[:, :, 2::2])
    return result


def _combined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, 0, None] * right[None, 0] + left[:, 1, None] * right[None, 1]
    return product / product.max((0, 1))


@dataclass(frozen=True)
class Tagger:
    """Weights of words and beginnings, transition weights, and how counts become a document score."""

    weights: np.ndarray
    transitions: np.ndarray
    scoring: np.ndarray

    def messages(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Step matrices (from, to, word), forward messages and backward messages of all words."""
        push = np.clip(self.weights[words.keys].sum(0), -30, 30)
        own = np.stack([np.exp(-np.maximum(push, 0)), np.exp(np.minimum(push, 0))])
        steps = np.exp(self.transitions)[:, :, None] * own[None]
        firsts = words.bounds[:-1][np.diff(words.bounds) > 0]
        steps[1, :, firsts] = steps[0, :, firsts]
        forward = _products(steps)[0]
        back = _products(steps.transpose(1, 0, 2)[:, :, ::-1])[:, :, ::-1].sum(0)
        backward = np.ones_like(back)
        backward[:, :-1] = back[:, 1:]
        return steps, forward, backward

    def chances(self, words: Words) -> np.ndarray:
        """The chance of each word to be toxic."""
        if not len(words.starts):
            return np.zeros(0)
        _, forward, backward = self.messages(words)
        both = forward * backward
        return both[1] / both.sum(0)

    def score(self, words: Words, chances: np.ndarray) -> np.ndarray:
        """One score per text."""
        return 1 / (1 + np.exp(-_document_features(words, chances) @ self.scoring))


def _document_features(words: Words, chances: np.ndarray) -> np.ndarray:
    """Constant, expected number of toxic words, and their share of all words.

    Words under FAINT do not count, or a long text would gather a toxic word from traces.
    """
    totals, sizes = np.append(0, np.cumsum(np.where(chances < FAINT, 0, chances))), np.diff(words.bounds)
    expected = np.maximum(np.diff(totals[words.bounds]), 0)
    return np.column_stack([np.ones(len(expected)), np.log1p(10 * expected),
                            np.log1p(1000 * expected / np.maximum(sizes, 50))])


def _word_labels(texts: list[Words], toxic: list[np.ndarray]) -> list[np.ndarray]:
    """Label words from document labels: toxic if typical of toxic texts and inside one.

    A key is typical if enough toxic texts hold it, at TOXIC_ODDS times the rate of clean ones.
    """
    holders = np.zeros((2, len(BEGINNINGS) + 1, TABLE))
    for words, labels in zip(texts, toxic):
        owner = np.repeat(np.arange(len(labels)), np.diff(words.bounds))
        for kind, keys in enumerate(words.keys):
            text, key = np.divmod(np.unique(owner * TABLE + keys), TABLE)
            for label in (0, 1):
                holders[label, kind] += np.bincount(key[labels[text] == label], minlength=TABLE)
    sizes = [sum((labels == label).sum() for labels in toxic) + 1 for label in (0, 1)]
    typical = (holders[1] >= TOXIC_DOCUMENTS) & (
        (holders[1] + 0.5) / sizes[1] > TOXIC_ODDS * (holders[0] + 0.5) / sizes[0])
    typical[:, 0] = False
    return [np.any([typical[kind][keys] for kind, keys in enumerate(words.keys)], axis=0)
            * np.repeat(labels, np.diff(words.bounds)) for words, labels in zip(texts, toxic)]


def _fit_chain(texts: list[Words], marked: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Climb the conditional likelihood of the word labels, one slice of texts at a time.

    Transitions start at the share of toxic words, which is what an unseen word is judged by.
    """
    toxic, total = (sum(count(labels) for labels in marked) for count in (np.sum, len))
    weights, transitions = np.zeros(TABLE), np.zeros((2, 2))
    transitions[:, 1] = np.log((toxic + 1) / (total + 2))
    seen, seen_pairs = np.full(TABLE, 1e-3), np.full((2, 2), 1e-3)
    for _ in range(EPOCHS):
        for words, labels in zip(texts, marked):
            steps, forward, backward = Tagger(weights, transitions, np.zeros(3)).messages(words)
            both = forward * backward
            error = labels - both[1] / both.sum(0)
            slope = sum(np.bincount(keys, error, TABLE) for keys in words.keys)
            slope[0] = 0
            inner = np.ones(len(labels), bool)
            inner[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
            inner = np.flatnonzero(inner)
            pairs = forward[:, None, inner - 1] * steps[:, :, inner] * backward[None, :, inner]
            actual = np.bincount(2 * labels[inner - 1] + labels[inner], minlength=4).reshape(2, 2)
            pair_slope = actual - (pairs / pairs.sum((0, 1))).sum(2)
            seen += slope ** 2
            seen_pairs += pair_slope ** 2
            weights = weights + RATE * slope / np.sqrt(seen)
            transitions = transitions + RATE * pair_slope / np.sqrt(seen_pairs)
    return weights, transitions


def _fit_scoring(features: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression with a small ridge, by Newton steps."""
    found, ridge = np.zeros(features.shape[1]), np.diag([1e-6, 1e-2, 1e-2])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ found, -30, 30)))
        slope = features.T @ (weight * (toxic - chance)) - ridge @ found
        bend = (features * (weight * chance * (1 - chance))[:, None]).T @ features + ridge
        step = np.linalg.solve(bend, slope)
        found = found + step * min(1, 5 / np.abs(step).max())
    return found


def _sliced(texts: list[str]) -> list[tuple[int, Words]]:
    return [(first, words_of(data, offsets)) for first, data, offsets in slices(pa.array(texts, pa.string()))]


def _chain_of(texts: list[str], toxic: np.ndarray) -> Tagger:
    """A tagger without document scoring."""
    parts = [(words, toxic[first:first + len(words.bounds) - 1]) for first, words in _sliced(texts) if len(words.starts)]
    if not parts:
        return Tagger(np.zeros(TABLE), np.zeros((2, 2)), np.zeros(3))
    texts_of, labels = [list(side) for side in zip(*parts)]
    return Tagger(*_fit_chain(texts_of, _word_labels(texts_of, labels)), np.zeros(3))


def fit(texts: list[str], toxic: np.ndarray, weight: np.ndarray) -> Tagger:
    """Fit on texts with labels 0 or 1; weights say how many documents each text stands for.

    Document scoring is fitted on chances from a chain that has not seen the text, one for each
    half of the texts, as chances of known texts are too sure.
    """
    order = np.random.default_rng(0).permutation(len(texts))
    texts, toxic, weight = [texts[i] for i in order], toxic[order].astype(np.int64), weight[order]
    features = np.zeros((len(texts), 3))
    for half in (0, 1):
        chain = _chain_of(texts[1 - half::2], toxic[1 - half::2])
        found = [_document_features(words, chain.chances(words)) for _, words in _sliced(texts[half::2])]
        features[half::2] = np.concatenate(found) if found else 0
    chain = _chain_of(texts, toxic)
    return Tagger(chain.weights, chain.transitions, _fit_scoring(features, toxic, weight))


def learn_toxicity(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> Tagger:
    """Fit on rows of ``text`` and ``label`` (0 or 1).

    At most ``training_rows`` distinct texts of each label are used, chosen by a hash of the text
    among those of up to TRAINING_CHARACTERS characters; scores follow the share of each label in all
    rows.  Rows with another label or none are left out.  Without any usable row every text
    scores 0.5.
    """
    usable = labelled.where("label IN (0, 1)").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label")).where(
        F.length("text") <= TRAINING_CHARACTERS)
    counts = {row["label"]: row["count"] for row in usable.groupBy("label").count().collect()}
    order, samples = F.xxhash64("text"), []
    for label, count in counts.items():
        rows, share = usable.where(F.col("label") == label), 1.2 * training_rows / count
        if share < 1:  # leaves little more than the wanted rows to sort
            rows = rows.where(order < int((2 * share - 1) * 2 ** 63))
        samples.append(rows.distinct().orderBy(order).limit(training_rows).toPandas())
    texts = [text for sample in samples for text in sample["text"]]
    toxic = np.concatenate([sample["label"].to_numpy() for sample in samples]) if samples else np.zeros(0)
    weight = np.concatenate([np.full(len(s), counts[label] / max(len(s), 1)) for label, s in zip(counts, samples)]
                            ) if samples else np.zeros(0)
    return fit(texts, toxic, weight)


def toxic_passages(text: Column, tagger: Tagger, least: float = LEAST) -> Column:
    """A struct of ``score`` (0 to 1) and ``passages``: start and end in code points (end exclusive) and chance.

    Neighbouring words with a chance of at least ``least`` form one passage, whose chance is that
    of its most toxic word.  Null, empty and wordless texts have a score and no passages.
    """
    shape = "struct<score: double, passages: array<struct<start: int, end: int, chance: double>>>"

    @F.arrow_udf(shape)
    def tag(texts: pa.Array) -> pa.Array:
        scores, counts, starts, ends, highest = [], [], [], [], []
        for _, data, offsets in slices(texts):
            words = words_of(data, offsets)
            chances = tagger.chances(words)
            scores.append(tagger.score(words, chances))
            hit = np.flatnonzero(chances >= least)
            owner = np.searchsorted(words.bounds, hit, "right") - 1
            opens = np.ones(len(hit), bool)
            opens[1:] = (np.diff(hit) > 1) | (np.diff(owner) > 0)
            first = np.flatnonzero(opens)
            last = np.append(first[1:], len(hit))[:len(first)] - 1
            points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            base = points[offsets[owner[first]]]
            starts.append(points[words.starts[hit[first]]] - base)
            ends.append(points[words.ends[hit[last]]] - base)
            highest.append(np.maximum.reduceat(chances[hit], first) if len(first) else np.zeros(0))
            counts.append(np.bincount(owner[first], minlength=len(offsets) - 1))
        joined = [np.concatenate(x) if x else np.zeros(0) for x in (scores, counts, starts, ends, highest)]
        passages = pa.StructArray.from_arrays([
            pa.array(joined[2].astype(np.int32)), pa.array(joined[3].astype(np.int32)), pa.array(joined[4])],
            ["start", "end", "chance"])
        places = np.append(0, np.cumsum(joined[1])).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(joined[0]), pa.ListArray.from_arrays(places, passages)],
                                          ["score", "passages"])

    return tag(text)
