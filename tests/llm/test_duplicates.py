"""Near duplicates and components, against all pairs and a plain search."""

import random

import pytest

from starmart.llm import near_duplicates as near_duplicates_module
from starmart.llm.components import connected_components
from starmart.llm.near_duplicates import half_keys_needed, near_duplicates

SPACES = " \t\n\x0b\x0c\r"


def _shingles(text, width):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = "".join(" " if c in SPACES else c for c in lowered).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _groups(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == _groups({n for e in edges for n in e}, edges)


def test_no_edges_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block_shingles", [300_000, 1_500])
def test_groups_equal_all_pairs(documents, monkeypatch, block_shingles):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_SHINGLES", block_shingles)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(25):
        words = rng.choices(vocabulary, k=rng.choice([8, 60, 150]))
        for _ in range(60 if base < 4 else 8):
            rows.append(" ".join(w if rng.random() > rng.choice([0, .01, .04]) else "X" for w in words))
    odd = [None, "", " \n\t ", "one", "ONE", "One two", "one\x0btwo", "é É", "É É", "a b", "a b", "z " * 30_000]
    rows = list(enumerate(rows + odd + odd))
    sets = {i: _shingles(t, 3) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = _groups(sets, links)
    found = near_duplicates(documents(rows), width=3, percent=85).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)


def test_pairs_inside_a_large_template_are_found(documents):
    # All texts share 160 of 180 words (similarity 0.8); every tenth also shares 8 more with the next.
    template = [f"t{i}" for i in range(160)]
    rows = []
    for n in range(1000):
        own = [f"o{n}x{i}" for i in range(20)]
        if n % 10 == 1:
            own[:8] = [f"o{n - 1}x{i}" for i in range(8)]
        rows.append((n, " ".join(template + own)))
    found = near_duplicates(documents(rows), width=1, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == {n: n - (n % 10 == 1) for n in range(1000)}


def test_empty_table_and_missing_ids(spark, documents):
    assert near_duplicates(documents([])).count() == 0
    kept = near_duplicates(documents([(None, "a b c"), (None, "a b c"), (3, "a b c")])).collect()
    assert [r.kept for r in kept] == [True] * 3


def test_half_keys_follow_the_threshold():
    assert half_keys_needed(100) == 1
    assert half_keys_needed(85) < half_keys_needed(80)
