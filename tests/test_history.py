"""Prior-only window operators against brute-force Python over small invented histories.

The histories include a null entity key, null dates (ordered last), several rows on one day,
null values, and one long entity so that chunked computations cross chunk boundaries.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dugout.operators import history as H


def _rows(seed: int = 7, long_entity: int = 700):
    rnd = random.Random(seed)
    rows, rid = [], 0
    start = dt.date(2024, 3, 1)
    for user, n in [("a", long_entity), ("b", 15), ("c", 1), (None, 4)]:
        day = 0
        for _ in range(n):
            day += rnd.choice([0, 0, 1, 1, 2, 5])
            date = None if rnd.random() < 0.05 else start + dt.timedelta(days=day)
            value = None if rnd.random() < 0.1 else float(rnd.randint(-3, 20))
            rows.append((rid, user, date, value))
            rid += 1
    rnd.shuffle(rows)
    return rows


SCHEMA = "id long, user string, date date, value double"


def _ordered(rows):
    """Per user, rows sorted by date (nulls last) then id, as the operators order them."""
    out = {}
    for r in rows:
        out.setdefault(r[1], []).append(r)
    for user in out:
        out[user].sort(key=lambda r: (r[2] is None, r[2] or dt.date.min, r[0]))
    return out


def _order():
    return [F.col("date").asc_nulls_last(), F.col("id")]


@pytest.fixture(scope="module")
def events(spark):
    rows = _rows()
    return rows, spark.createDataFrame(rows, SCHEMA)


def _collect(df, col):
    return {r["id"]: r[col] for r in df.select("id", col).collect()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_prior_totals_and_means(events):
    rows, df = events
    out = H.prior_means(df, ["user"], _order(), H.day_block(F.col("date")), {"m": F.col("value")}, min_obs=2,
                        count_suffix="_n")
    got_m, got_n = _collect(out, "m"), _collect(out, "m_n")
    for user, hist in _ordered(rows).items():
        seen = []
        for r in hist:
            if user is None:
                assert got_m[r[0]] is None
            else:
                want = sum(seen) / len(seen) if len(seen) >= 2 else None
                assert _close(got_m[r[0]], want), (r, got_m[r[0]], want)
                assert got_n[r[0]] == len(seen)
            if r[3] is not None:
                seen.append(r[3])


def test_trailing_window_crosses_chunks(events):
    rows, df = events
    d = H.with_position(df, ["user"], _order(), H.day_block(F.col("date")), "pos")
    out = H.trailing(d, ["user"], "pos", {"s": (10, F.sum("value")), "a": (3, F.avg("value"))}, chunk_rows=16)
    got_s, got_a = _collect(out, "s"), _collect(out, "a")
    for user, hist in _ordered(rows).items():
        for i, r in enumerate(hist):
            if user is None:
                assert got_s[r[0]] is None
                continue
            prev10 = [x[3] for x in hist[max(0, i - 10):i] if x[3] is not None]
            prev3 = [x[3] for x in hist[max(0, i - 3):i] if x[3] is not None]
            assert _close(got_s[r[0]], sum(prev10) if prev10 else None)
            assert _close(got_a[r[0]], sum(prev3) / len(prev3) if prev3 else None)


def test_prior_ewma_matches_full_sum(events):
    rows, df = events
    out = H.prior_ewma(df, ["user"], _order(), H.day_block(F.col("date")), F.col("value"), "e", span=10.0)
    got = _collect(out, "e")
    r = 1 - 2 / 11
    for user, hist in _ordered(rows).items():
        seen = []
        for row in hist:
            if user is None:
                assert got[row[0]] is None
            elif not seen:
                assert got[row[0]] is None
            else:
                w = [r ** i for i in range(len(seen))]
                want = sum(wi * x for wi, x in zip(w, reversed(seen))) / sum(w)
                assert _close(got[row[0]], want), (row, got[row[0]], want)
            if row[3] is not None:
                seen.append(row[3])


def test_trailing_days_load_lags_before_windowing(events):
    rows, df = events
    out = H.trailing_days_load(df, ["user"], _order(), "date", F.col("value"), "load", days=3)
    got = _collect(out, "load")
    for user, hist in _ordered(rows).items():
        lagged = [0.0] + [x[3] or 0.0 for x in hist[:-1]]
        for i, r in enumerate(hist):
            if user is None or r[2] is None:
                assert got[r[0]] is None
                continue
            want = sum(lagged[j] for j in range(i + 1)
                       if hist[j][2] is not None and 0 <= (r[2] - hist[j][2]).days <= 2)
            assert _close(got[r[0]], want), (r, got[r[0]], want)


def test_smoothed_rate_and_gap_days(events):
    rows, df = events
    out = H.smoothed_rate(df, ["user"], _order(), H.day_block(F.col("date")), F.col("value") > 0, "rate")
    out = H.gap_days(out, ["user"], _order(), H.day_block(F.col("date")), F.col("date"), "gap")
    got_r, got_g = _collect(out, "rate"), _collect(out, "gap")
    for user, hist in _ordered(rows).items():
        wins = 0
        for i, r in enumerate(hist):
            if user is None:
                assert got_r[r[0]] is None
            else:
                assert _close(got_r[r[0]], (wins + 2.5) / (i + 5))
                prev = hist[i - 1][2] if i else None
                gap = 5 if prev is None or r[2] is None else (r[2] - prev).days - 1
                assert got_g[r[0]] == min(max(gap, 0), 15)
            wins += 1 if (r[3] or 0) > 0 else 0


def test_a_busy_day_is_split_with_equal_results(spark):
    """One user with most rows on one day: even blocks spread them over tasks and change no value."""
    rnd = random.Random(3)
    rows = [(i, "a", dt.date(2024, 3, 5), float(rnd.randint(-3, 20)) if i % 7 else None) for i in range(600)]
    rows += [(600 + i, rnd.choice(["a", "b", None]), rnd.choice([None, dt.date(2024, 3, 4), dt.date(2024, 3, 6)]), 2.0)
             for i in range(90)]
    df = spark.createDataFrame(rows, SCHEMA)
    cut = H.with_range_block(df, ["user"], _order(), "block", blocks=8)
    busy = cut.where((F.col("user") == "a") & (F.col("date") == "2024-03-05")).groupBy("block").count().collect()
    assert len(busy) >= 5 and max(r["count"] for r in busy) < 250

    figures = {
        "m": lambda d, b: H.prior_means(d, ["user"], _order(), b, {"m": F.col("value")}),
        "e": lambda d, b: H.prior_ewma(d, ["user"], _order(), b, F.col("value"), "e"),
        "gap": lambda d, b: H.gap_days(d, ["user"], _order(), b, F.col("date"), "gap"),
    }
    for name, figure in figures.items():
        want, got = _collect(figure(df, H.day_block(F.col("date"))), name), _collect(figure(cut, F.col("block")), name)
        assert want.keys() == got.keys() and all(_close(got[k], want[k]) for k in want), name
    load = lambda d, **kw: _collect(H.trailing_days_load(d, ["user"], _order(), "date", F.col("value"), "load", **kw), "load")
    want, got = load(df), load(cut, block=F.col("block"))
    assert want.keys() == got.keys() and all(_close(got[k], want[k]) for k in want)


def test_a_season_of_daily_rows_has_few_blocks(spark):
    days = spark.range(180).select(F.date_add(F.lit("2025-04-01").cast("date"), F.col("id").cast("int")).alias("date"))
    assert days.select(H.day_block(F.col("date"))).distinct().count() <= 4
