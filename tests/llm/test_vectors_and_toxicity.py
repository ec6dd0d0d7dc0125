"""Whitening, hard negatives and toxic passages."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives as hard_negatives_module, meetings
from starmart.llm.hard_negatives import exact_products, hard_negatives, primes_for
from starmart.llm.toxicity import Tagger, learn_toxicity, toxic_passages, words_of
from starmart.llm.whitening import orthogonal_columns, pivoted_cholesky, whitened

ODD_VECTORS = [(900, None), (901, []), (902, [float("nan")] * 6), (903, [None] * 6), (904, [float("inf")] * 6), (905, [1.0])]


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, (i or 0) % 3, 7) for i, v in rows], "vec_id long, embedding array<float>, label int, id int")


@pytest.mark.parametrize("rank", [0, 1, 4, 5])
def test_factor_and_rotation_give_eigenpairs(rank):
    basis = np.random.default_rng(rank).normal(size=(5, rank))
    scatter = basis @ basis.T
    factor = pivoted_cholesky(scatter)
    assert factor.shape[1] == rank and np.allclose(factor @ factor.T, scatter)
    columns = orthogonal_columns(factor)
    norms = (columns ** 2).sum(0)
    assert np.allclose(norms, np.sort(np.linalg.eigvalsh(scatter))[::-1][:rank])
    assert np.allclose(scatter @ columns, columns * norms)


def test_whitened_equals_eigen_decomposition_of_distinct_vectors(spark):
    values = np.random.default_rng(1).normal(size=(60, 6)) * [5, 4, 3, 2, 1, 0.5]
    values[40:] = values[3]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + ODD_VECTORS
    found = whitened(vectors(spark, rows), components=3).toPandas()
    whole = np.floor(values.astype(np.float32).astype(float) * 256)
    distinct = np.unique(whole, axis=0)
    size, sums = len(distinct), distinct.sum(0)
    eigenvalues, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (whole - sums / size) @ (directions[:, :2:-1] / np.sqrt(eigenvalues[:2:-1]))
    table = found.pivot(index="vec_id", columns="component", values="whitened")
    assert table.index.tolist() == list(range(60))
    signs = np.sign((table.to_numpy() * expected).sum(0))
    assert np.allclose(table.to_numpy() * signs, expected, atol=1e-9)
    first = found[found.component == 1].sort_values("vec_id")
    assert [int(d) for d in first.deviation] == ((size * whole - sums) ** 2).sum(1).astype(int).tolist()
    assert np.allclose(first.explained, eigenvalues[-1] / eigenvalues.sum()) and found.identity_error.max() < 1e-9
    assert set(found.n) == {size}


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitened(vectors(spark, rows)).count() == 0
    line = whitened(vectors(spark, [(1, [1.0, 2.0]), (None, [3.0, 2.0]), (1, [1.0, 2.0])]))
    assert sorted((str(r.vec_id), r.component, abs(round(r.whitened, 9))) for r in line.collect()) == [
        ("1", 1, 1), ("1", 1, 1), ("None", 1, 1)]


@pytest.mark.parametrize("width, size", [(3, 2 ** 20), (64, 200), (2500, 3000)])
def test_residue_products_are_exact(width, size):
    rng = np.random.default_rng(width)
    left, right = (rng.integers(-size, size, (n, width)) for n in (4, 5))
    bound = int(max((m ** 2).sum(1).max() for m in (left, right)))
    assert (exact_products(left, right, primes_for(width, bound)) == left @ right.T).all()


def expected_negatives(ids, values, labels, anchors):
    whole, found = np.floor(values * 256).astype(int), set()
    for anchor in anchors:
        scores = whole @ whole[anchor]
        order = np.lexsort((ids, -scores))
        same = [i for i in order if i != anchor and labels[i] == labels[anchor]][:5]
        for positive in same:
            window = [i for i in order if labels[i] != labels[anchor]
                      and 80 * scores[positive] <= 100 * scores[i] <= 100 * scores[positive]][:5]
            found |= {(ids[anchor], ids[positive], rank, ids[i], scores[positive], scores[i]) for rank, i in enumerate(window, 1)}
    return found


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    values = np.round(rng.normal(size=(250, 6)), 1)
    values[100:160] = values[20]  # copies under several labels
    ids, labels = np.arange(250), np.arange(250) % 3
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + ODD_VECTORS + [(None, values[0].tolist()), (8, values[8].tolist())]
    frame = vectors(spark, rows).repartition(3)
    found = hard_negatives(frame, F.col("vec_id") % 10 == 0, F.col("label")).collect()
    assert len(found) == len(set(found))
    values = values.astype(np.float32).astype(float)
    assert {tuple(r) for r in found} == expected_negatives(ids, values, labels, range(0, 250, 10))
    assert hard_negatives(frame.limit(0), F.lit(True), F.col("label")).count() == 0
    assert hard_negatives(frame, F.lit(True), F.lit(None)).count() == 0


def test_chain_equals_enumeration_of_all_taggings():
    rng = np.random.default_rng(5)
    texts = ["one two three four", "", "five", "six seven eight"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    words = words_of(data, np.cumsum([0] + [len(t) for t in texts]))
    tagger = Tagger(rng.normal(size=2 ** 18), rng.normal(size=(2, 2)), np.zeros(3))
    push, expected = tagger.weights[words.keys].sum(0), []
    for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
        toxic, total = np.zeros(end - begin), 0
        for states in itertools.product((0, 1), repeat=end - begin):
            weight = np.exp(sum(push[begin + i] for i, s in enumerate(states) if s)
                            + sum(tagger.transitions[a, b] for a, b in zip((0, *states), states)))
            total += weight
            toxic += weight * np.array(states)
        expected += (toxic / total).tolist()
    assert len(expected) == 8 and np.allclose(tagger.chances(words), expected)


def test_toxic_texts_are_found_with_their_passages(spark, documents):
    rng = random.Random(6)
    plain = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    insults = ["zorkface", "quimbly", "xarnpot"]  # made up for the test

    def text(toxic):
        words = rng.choices(plain, k=rng.randint(8, 60))
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        return " ".join(words) + "."

    rows = [(i, text(i % 4 == 0)) for i in range(400)]
    odd = [(1000, None), (1001, ""), (1002, "... 12 !"), (1003, "é ZORKFACE zorkface, " * 3), (1004, "abc " * 50_000)]
    docs = documents(rows + odd)
    labelled = docs.where("doc_id < 300 OR doc_id > 1000").withColumn(
        "label", F.expr("CASE WHEN doc_id < 300 THEN CAST(doc_id % 4 = 0 AS INT) END"))
    found = {r.doc_id: r.found for r in docs.select(
        "doc_id", toxic_passages(F.col("text"), learn_toxicity(labelled)).alias("found")).collect()}
    held_out = [i for i, _ in rows if i >= 300]
    assert np.mean([(found[i].score >= 0.5) == (i % 4 == 0) for i in held_out]) > 0.95
    for i, words in rows[300:]:
        assert all(any(insult in words[p.start:p.end] for insult in insults) for p in found[i].passages) or i % 4
    assert all(found[i].score < 0.5 and not found[i].passages for i in (1000, 1001, 1002, 1004))
    assert [(p.start, p.end) for p in found[1003].passages][0][0] in (0, 2)
    nothing = learn_toxicity(labelled.where("false"))
    assert {r.found.score for r in docs.select(toxic_passages(F.col("text"), nothing).alias("found")).collect()} == {0.5}


def test_hard_negatives_over_many_small_cells(spark, monkeypatch):
    for name, size in (("ANCHORS_PER_BLOCK", 3), ("ROWS_PER_BLOCK", 20)):
        monkeypatch.setattr(hard_negatives_module, name, size)
    monkeypatch.setattr(meetings, "COMPONENTS_PER_SIDE", 400)
    test_hard_negatives_equal_brute_force(spark)


def test_blocks_meet_once_in_bounded_cells_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(meetings, "COMPONENTS_PER_SIDE", 40)

    def compare(asking, rows):
        assert len(asking) <= 4 and len(rows) <= 2
        pairs = [(a, r) for a in asking.column("block").to_pylist() for r in rows.column("block").to_pylist()]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "r": pa.array([r for _, r in pairs], pa.int64())})

    asking, rows = (spark.range(n).select((F.col("id") * 3).alias("block")) for n in (17, 9))
    met = meetings.meet(asking, rows, compare, "a long, r long", 2, 5, 10)
    assert sorted(map(tuple, met.collect())) == [(3 * a, 3 * r) for a in range(17) for r in range(9)]
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
