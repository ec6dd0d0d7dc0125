"""Language identification with hyperdimensional letter n-gram profiles.

Every letter has a fixed random vector of +1 and -1.  An n-gram is bound into one vector by
multiplying its letters' vectors, each rolled by its place.  A text is the sum (bundle) of
its n-grams, a language the sum over its training texts, and a text has the language whose
profile lies closest by cosine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

UNDETERMINED = "und"
DIMENSIONS = 1024
GRAM = 3
SYMBOL_BITS = 7
_TEXTS_AT_ONCE = 256
_GRAMS_AT_ONCE = 2048


@dataclass(frozen=True)
class Profiles:
    """Unit-length language prototypes; ``names[i]`` belongs to ``vectors[:, i]``."""

    names: tuple[str, ...]
    vectors: np.ndarray


@lru_cache(1)
def _symbols() -> np.ndarray:
    """Symbol of every code point: 0 for anything but letters, which share 127 symbols."""
    table = np.zeros(0x110000, np.uint8)
    letters = np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)
    points = np.flatnonzero(letters)
    table[points] = 1 + points % 127
    return table


@lru_cache(1)
def _letter_vectors() -> list[np.ndarray]:
    signs = np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (1 << SYMBOL_BITS, DIMENSIONS))
    return [np.roll(signs, GRAM - 1 - place, axis=1) for place in range(GRAM)]


def _grams(text: str | None) -> np.ndarray:
    """Codes of the letter n-grams of a text; runs of other characters count as one gap."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = np.concatenate(([0], _symbols()[points], [0])).astype(np.int32)
    symbols = symbols[np.concatenate(([True], (symbols[1:] > 0) | (symbols[:-1] > 0)))]
    if not symbols.any():
        return np.zeros(0, np.int32)
    codes = np.zeros(len(symbols) - GRAM + 1, np.int32)
    for place in range(GRAM):
        codes = (codes << SYMBOL_BITS) | symbols[place:place + len(codes)]
    return codes


def _bundles(texts: list[str | None]) -> np.ndarray:
    """The vector of each text; a text without letters has a zero vector."""
    grams = [_grams(text) for text in texts]
    codes = np.concatenate(grams)
    present = np.flatnonzero(np.bincount(codes, minlength=1)) if len(codes) else codes
    rank = np.zeros(int(present[-1]) + 1 if len(present) else 1, np.int64)
    rank[present] = np.arange(len(present))
    owner = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
    position = rank[codes]
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    mask = (1 << SYMBOL_BITS) - 1
    for first in range(0, len(present), _GRAMS_AT_ONCE):
        some = present[first:first + _GRAMS_AT_ONCE]
        bound = np.ones((len(some), DIMENSIONS), np.int8)
        for place, vectors in enumerate(_letter_vectors()):
            bound *= vectors[(some >> (SYMBOL_BITS * (GRAM - 1 - place))) & mask]
        here = (position >= first) & (position < first + len(some))
        counts = np.bincount(owner[here] * len(some) + position[here] - first, minlength=len(texts) * len(some))
        out += counts.reshape(len(texts), len(some)).astype(np.float32) @ bound.astype(np.float32)
    return out


def _blocks(texts: pa.Array):
    for first in range(0, len(texts), _TEXTS_AT_ONCE):
        yield first, texts.slice(first, _TEXTS_AT_ONCE).to_pylist()


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Learn one prototype per non-null language from all given texts.

    Each task sums its texts per language, and Spark adds the sums per language and
    dimension, so the driver receives (languages x 1024) numbers whatever the corpus size.
    Sums are of whole numbers and do not depend on partitioning.  Null texts and texts
    without letters add nothing; without any training text there are no languages.
    """
    def bundle(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, texts in _blocks(batch.column(1)):
                vectors = _bundles(texts)
                for name in set(names[first:first + len(texts)]):
                    rows = [i for i, other in enumerate(names[first:first + len(texts)]) if other == name]
                    totals[name] = totals.get(name, 0) + vectors[rows].sum(0, dtype=np.float64)
        for name, total in totals.items():
            yield pa.record_batch({"lang": pa.array([name] * DIMENSIONS),
                                   "dimension": pa.array(range(DIMENSIONS), pa.int32()),
                                   "total": pa.array(total.astype(np.int64))})

    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sums = (known.mapInArrow(bundle, "lang string, dimension int, total long")
            .groupBy("lang", "dimension").agg(F.sum("total").alias("total")).toPandas())
    table = sums.pivot(index="dimension", columns="lang", values="total").sort_index()
    vectors = table.to_numpy(np.float64)
    lengths = np.sqrt((vectors ** 2).sum(0))
    useful = lengths > 0
    return Profiles(tuple(np.array(table.columns, object)[useful]),
                    (vectors[:, useful] / lengths[useful]).astype(np.float32))


def language_of(text: Column, profiles: Profiles) -> Column:
    """A struct of ``lang`` and ``score`` (cosine with that language's profile, 0 to 1).

    Null and empty texts, texts without letters, and every text when there are no profiles
    are ``und`` with score 0.  The whole text counts; equal cosines go to the first name in
    sorted order.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, block in _blocks(texts):
            vectors = _bundles(block)
            lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
            if not profiles.names:
                lengths[:] = 0
                cosines = np.zeros((len(block), 1))
            else:
                cosines = (vectors @ profiles.vectors) / np.maximum(lengths, 1)[:, None]
            best = cosines.argmax(1)
            names += [profiles.names[b] if length else UNDETERMINED for b, length in zip(best, lengths)]
            scores.append(np.where(lengths > 0, np.clip(cosines[np.arange(len(block)), best], 0, 1), 0.0))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
            ["lang", "score"])

    # Spark computes a non-deterministic column once, also where a filter reads the result.
    return identify.asNondeterministic()(text)
