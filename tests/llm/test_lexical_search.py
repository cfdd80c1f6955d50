"""Ranked lexical search against scoring every document."""

from collections import Counter
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from dugout.llm import lexical_search
from dugout.llm.lexical_search import TERM, best_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(TERM, (text or "").translate(LOWER))


def expected(docs, items, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n_docs, total = sum(n > 0 for n in lengths), sum(lengths)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item in {i for i, _ in items}:
        asked = Counter(t for text in {text for i, text in items if i == item} for t in terms(text))
        scored = []
        for (doc, own), n in zip(counts, lengths):
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 8 * (25 + 75 * n * n_docs // total))) for t, times in asked.items() if own[t])
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored, key=lambda s: s[:3])[:k], 1)]
    return sorted(out, key=str)


def found(result):
    return sorted(((r.item_id, r["rank"], r.doc_id, r.score) for r in result.collect()), key=str)


def invented_texts(rng, n, most):
    words = [f"W{i}é" if i % 7 == 0 else f"w{i}" for i in range(60)]
    return [" ".join(rng.choices(words, [1 / (i + 1) for i in range(60)], k=rng.randint(0, most))) for _ in range(n)]


@pytest.mark.parametrize("block", [1, 3, 16])
def test_bounds_never_reject_a_winner(monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    rng = random.Random(block)
    texts = invented_texts(rng, 300, 80) + ["w59 " * 300]
    docs = list(enumerate(texts))
    table = pa.table({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    rows = lexical_search.index_segment(table, 0, np.ones(lexical_search.HASH_MASK + 1, bool)).to_pylist()
    n_docs, n_terms = rows[0]["docs"], rows[0]["terms"]
    for item, text in enumerate(invented_texts(rng, 60, 12)):
        weights = {t: n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["docs"] + 1)))
                   for t, n in Counter(terms(text)).items() for row in rows if row["term"] == t}
        ids, scores = lexical_search.Segment(rows, n_docs, n_terms).search({t: w for t, w in weights.items() if w > 0}, 5, 0)
        best = sorted(zip((-scores).tolist(), ids.tolist()))[:5]
        assert [(item, i, doc, -score) for i, (score, doc) in enumerate(best, 1)] == [
            row for row in sorted(expected(docs, [(item, text)], 5), key=lambda row: row[1])]


@pytest.mark.parametrize("segment, shard", [(32 << 20, 128 << 20), (600, 2000), (5000, 1)])
def test_equals_scoring_every_document(spark, monkeypatch, segment, shard):
    # The sizes are made small here, so that a few documents fill many segments and shards.
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", segment)
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", shard)
    monkeypatch.setattr(lexical_search, "SHARD_TERMS", 60)
    rng = random.Random(3)
    docs = list(enumerate(invented_texts(rng, 400, 60))) + [(400, None), (401, ""), (402, "w1 " * 2000), (None, "w30 w30")]
    docs += [(500 + i, "w3 copied text w40") for i in range(30)]
    items = list(enumerate(invented_texts(rng, 12, 25))) + [(20, None), (21, "unknown words only"), (22, "w40 w40 text"), (23, "w1"), (22, "w5"), (22, "w5")]
    result = best_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    assert found(result) == expected(docs, items, 10)


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1)], "doc_id long, text string, term string, item_id int")
    items = spark.createDataFrame([(1, "a", 5), (None, "b", 5)], "item_id long, text string, doc_id int")
    assert found(best_documents(docs, items)) == expected([(1, "a b")], [(1, "a"), (None, "b")], 10)
    assert best_documents(docs.limit(0), items).count() == best_documents(docs, items.limit(0)).count() == 0
