"""Operators on embeddings and the trie against brute force over small tables made up for the tests."""

from __future__ import annotations

import mmap
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.llm import near_vectors, top_vectors
from dugout.llm.ngram_trie import DISCOUNT, NgramTrie

SCHEMA = "vec_id long, embedding array<float>, label int, node long, score double"


@pytest.fixture(scope="module")
def vectors() -> dict[int, tuple[list | None, int | None]]:
    rng = np.random.default_rng(8)
    base = rng.standard_normal((300, 16)).astype(np.float32)
    base[100:130] = base[:30] + 0.05 * rng.standard_normal((30, 16)).astype(np.float32)
    base[130:140] = base[5]
    out = {i: (v.tolist(), i % 2 if i < 100 else (i - 100) % 2) for i, v in enumerate(base)}
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [None] * 16, [nan] * 16, [inf] * 16, [0.0] * 16]
    return out | {300 + i: (v, 0) for i, v in enumerate(odd)} | {310: (base[0].tolist(), None), 311: (base[0].tolist()[:8], 0)}


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(i, v, label, 1, 0.5) for i, (v, label) in vectors.items()], SCHEMA).repartition(3)


def usable(v) -> bool:
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


def test_top_products_as_by_brute_force(table, vectors, monkeypatch):
    for name, size in (("SHARD", 64), ("BLOCK", 8), ("QUERIES", 4)):
        monkeypatch.setattr(top_vectors, name, size)
    rows = top_vectors.top_inner_products(table, F.col("vec_id") % 10 == 0).collect()
    whole = {i: np.floor(256 * np.array(v + [0.0] * (16 - len(v)), float)).astype(int) for i, (v, _) in vectors.items() if usable(v)}
    wanted = [(q, rank, i, -score) for q in whole if q % 10 == 0 for rank, (score, i) in enumerate(
        sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:5], 1)]
    assert sorted(map(tuple, rows)) == sorted(wanted)
    assert top_vectors.top_inner_products(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert top_vectors.top_inner_products(table.where("vec_id in (0, 1)"), F.col("vec_id") == 0).count() == 1


def test_near_vectors_as_by_brute_force(table, vectors):
    rows = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(table).collect()}
    able = {i: np.array(v, float) for i, (v, label) in vectors.items() if usable(v) and any(v) and label is not None}
    close = lambda i, j: vectors[i][1] == vectors[j][1] and len(able[i]) == len(able[j]) and able[i] @ able[j] >= 0.98 * np.linalg.norm(able[i]) * np.linalg.norm(able[j])
    linked = {i: [j for j in able if j != i and close(i, j)] for i in able}
    group = {i: i for i in vectors}
    for _ in range(20):
        group |= {i: min([group[i], *(group[j] for j in linked[i])]) for i in able}
    assert max(map(len, linked.values())) >= 6
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in rows.items()} == {
        i: (len(linked.get(i, [])), group[i], group[i] == i) for i in vectors}
    assert near_vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_trie_round_trip_through_a_mapped_file(tmp_path):
    rnd = random.Random(6)
    counts = {(rnd.choice([0, 5, 1 << 63, rnd.getrandbits(64)]), rnd.getrandbits(48)): rnd.randint(1, 50) for _ in range(3000)}
    pairs = sorted(counts)
    contexts, followers = (np.array(x, np.uint64) for x in zip(*pairs))
    path = tmp_path / "trie"
    path.write_bytes(NgramTrie.pack(contexts, followers, np.array([counts[p] for p in pairs])))
    with path.open("rb") as file:
        trie = NgramTrie(memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)))
        totals = {c: sum(n for (k, _), n in counts.items() if k == c) for c in (0, 5, 1 << 63)}
        found, _ = trie.counts(np.array([*totals, 17], np.uint64))
        assert found.tolist() == [*totals.values(), 0]
        asked = [p for p in pairs if p[0] in totals]
        logs = trie.log_probability(*(np.array(x, np.uint64) for x in zip(*asked)))
        assert np.allclose(logs, [np.log10((counts[p] - DISCOUNT) / totals[p[0]]) for p in asked], atol=2e-4)
        assert np.isnan(trie.log_probability(contexts, followers + np.uint64(1))).mean() > 0.99
    empty = np.zeros(0, np.uint64)
    assert np.isnan(NgramTrie(NgramTrie.pack(empty, empty, np.zeros(0, int))).log_probability(contexts, followers)).all()


def test_large_values_give_exact_scores(spark):
    rows = [(0, [1_000_000.0, -3.0]), (1, [1_000_000.0, 1.0]), (2, [4e7, 0.5]), (3, [-1_000_000.0, 7.0]), (4, [0.25, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id): r.score for r in top_vectors.top_inner_products(vectors, F.col("vec_id") < 4).collect()}
    whole = {i: [int(256 * x) for x in v] for i, v in rows}
    assert found == {(q, i): sum(a * b for a, b in zip(whole[q], whole[i])) for q in range(4) for i in range(5) if i != q}


def test_scores_beyond_64_bits_are_an_error():
    ids, rows = np.arange(2), np.array([[3e9 * 256, 0.0], [3e10 * 256, 0.0]])
    with pytest.raises(OverflowError, match="64 bits"):
        top_vectors.block_search(ids, rows, ids, rows, 1)
    assert top_vectors.inner_products(np.array([[2.0**62, 2.0**62]]), np.array([[1.0, -1.0]])).tolist() == [[0]]
