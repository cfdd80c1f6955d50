"""Source divergence against a plain recomputation with exact integers."""

from collections import Counter
from itertools import groupby
import re

import pyarrow as pa
import pytest

from dugout.llm import divergence, terms
from dugout.llm.divergence import source_divergence

WORDS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least=3, most=200):
    rows = [(lang or "", source or "", WORDS.findall((text or "").translate(LOWER))) for lang, source, text in rows]
    out = set()
    for lang in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == lang]
        docs = Counter(t for _, _, found in own for t in set(found))
        kept = {t for t, n in docs.items() if n >= least}

        def shares(found):
            counts = Counter(t for t in found if t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (sum(counts.values()) + len(kept)) for t in kept}, counts

        every, _ = shares([t for r in own for t in r[2]])
        groups = {s: shares([t for r in own if r[1] == s for t in r[2]]) for s in {r[1] for r in own}}
        gain = lambda p, q: (p - q) ** 2 // q
        for source, (p, counts) in groups.items():
            pairs = [(o, sum(gain(p[t], q[t]) for t in kept)) for o, (q, _) in groups.items() if o != source]
            own_terms = [(t, gain(p[t], every[t])) for t in kept if counts[t] and p[t] > every[t]]
            for part, items, limit in (("pair", pairs, None), ("term", own_terms, most)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(items[:limit], 1)}
    return out


# Invented rows: words shared by all, by some and by one source, other scripts, nulls and texts without terms.
ROWS = ([("en", f"s{i % 4}", f"The cat{'s' * (i % 3)} and THE dog-{i % 5} saw été ÉTÉ {'rare ' * (i % 4)}") for i in range(40)]
        + [("de", "s1", "der Hund"), ("de", "s2", "der Hund und der Hund"), ("de", None, "DER hund"), ("de", "empty", None),
           ("de", "signs", "123 ... --"), (None, "s1", "once"), (None, "s2", ""), ("xx", "lone", "a a a"), ("xx", "lone", "a"), ("xx", "lone", "a b")])
SCHEMA = "lang string, source string, text string"


@pytest.mark.parametrize("small", [False, True])
def test_equals_a_plain_recomputation(spark, monkeypatch, small):
    if small:  # many batches and portions in one task
        monkeypatch.setattr(divergence, "BATCH_BYTES", 1)
        monkeypatch.setattr(divergence, "RUN_BYTES", 1)
    docs = spark.createDataFrame(ROWS * 2, SCHEMA).repartition(3)
    assert {tuple(r) for r in source_divergence(docs, most_terms=3).collect()} == expected(ROWS * 2, most=3)


def test_clashing_columns_and_an_empty_table(spark):
    docs = spark.createDataFrame([(*row, 1, "x") for row in ROWS], SCHEMA + ", n int, term string")
    assert {tuple(r) for r in source_divergence(docs).collect()} == expected(ROWS)
    assert source_divergence(docs.limit(0)).count() == 0


def test_terms_of_a_batch_equal_those_of_a_pattern(monkeypatch):
    monkeypatch.setattr(terms, "PIECE_BYTES", 5)
    texts = ["Abc", "dEF12 gh", None, "", "x" * 40, "é1É ... ", "12"]
    for digits, pattern in ((False, WORDS), (True, re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))):
        distinct, codes, owners = terms.term_codes(pa.array(["?", *texts]).slice(1), digits)
        found = [(int(o), distinct[int(c)].as_py().decode()) for c, o in zip(codes, owners)]
        assert found == [(i, t) for i, text in enumerate(texts) for t in pattern.findall((text or "").translate(LOWER))]


def test_portions_never_divide_a_term():
    rows = pa.table({"lang": ["a"] * 6 + ["b"], "term": list("xxyyyzz"), "source": list("1212312")})
    cut = list(divergence.whole_terms(iter(rows.to_batches(max_chunksize=2))))
    keys = [(r["lang"], r["term"]) for part in cut for r in part.to_pylist()]
    assert sum(map(len, cut)) == 7 and len(cut) > 1
    assert len([k for part in cut for k, _ in groupby(part.to_pylist(), lambda r: (r["lang"], r["term"]))]) == len(set(keys))
