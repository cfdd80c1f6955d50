"""Features of games still to be played, against the ordinary feature jobs with that game really in the tables."""

import pytest
from pyspark.sql import functions as F

from dugout.operators import history as H
from dugout.plans.datasets import FeatureSet


@pytest.fixture(scope="module")
def fs(spark, small_dir):
    return FeatureSet(spark, small_dir)


def by_game(df):
    return {r.game_id: r.asDict() for r in df.collect()}


def same(a, b):
    return a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], abs=1e-9) if isinstance(a[k], float) and b[k] is not None else a[k] == b[k] for k in a)


def minus(a, b):
    return None if a is None or b is None else float(a - b)


def test_trial_rows_see_history_but_not_each_other(spark):
    history = spark.createDataFrame([("a", d, float(d)) for d in (1, 2, 4, 6)], "k string, d int, x double")
    trials = spark.createDataFrame([("a", 0), ("a", 3), ("a", 3), ("a", 5), ("a", 9), ("b", 1)], "k string, d int")
    rows = H.with_trials(history, trials)
    order, block = [F.col("d")], H.number_block(F.col("d"), 2)
    rows = H.prior_totals(rows, ["k"], order, block, {"n": F.lit(1), "total": F.col("x")})
    rows = H.trailing(rows, ["k"], "n", {"last2": (2, F.sum("x"))}, chunk_rows=2)
    rows = H.previous_values(rows, ["k"], order, block, {"before": F.col("x")})
    found = {(r.k, r.d, r.is_trial): (r.n, r.total, r.last2, r.before) for r in rows.collect()}
    assert rows.count() == 10 and found == {
        ("a", 0, True): (0, 0, None, None), ("a", 1, False): (0, 0, None, None), ("a", 2, False): (1, 1, 1, 1), ("a", 3, True): (2, 3, 3, 2),
        ("a", 4, False): (2, 3, 3, 2), ("a", 5, True): (3, 7, 6, 4), ("a", 6, False): (3, 7, 6, 4), ("a", 9, True): (4, 13, 10, 6), ("b", 1, True): (0, 0, None, None)}
