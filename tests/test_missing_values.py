"""Medians, null profiles and the phase 2 columns against values worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dugout.operators.impute import exact_medians, fill_with_approx_median, fill_with_mean, fill_with_median
from dugout.operators.quality import most_missing
from dugout.plans import datasets

COLUMNS = "id int, odd double, even double, none double, whole int"
ROWS = [(1, 5.0, 1.0, None, 7), (2, 1.0, 2.0, None, 7), (3, None, 10.0, None, None), (4, 3.0, 4.0, None, 1), (5, None, None, None, 2)]


def test_medians_of_odd_even_and_empty_columns(spark):
    df = spark.createDataFrame(ROWS, COLUMNS)
    medians = exact_medians(df, ["odd", "even", "none", "whole"]).first()
    assert tuple(medians) == (3.0, 3.0, None, 4.5)
    filled = {r["id"]: r for r in fill_with_median(df, ["odd", "even", "none"]).collect()}
    assert (filled[3]["odd"], filled[5]["odd"], filled[5]["even"], filled[5]["none"]) == (3.0, 3.0, 3.0, None)
    assert filled[1]["odd"] == 5.0 and filled[3]["whole"] is None


def test_median_where_one_value_dominates(spark):
    df = spark.range(1001).select(F.when(F.col("id") < 700, 2.5).otherwise(F.col("id").cast("double")).alias("v"))
    assert exact_medians(df, ["v"]).first()[0] == 2.5


def test_approximate_median_and_mean(spark):
    df = spark.createDataFrame(ROWS, COLUMNS)
    approx = {r["id"]: r for r in fill_with_approx_median(df, ["odd", "even"]).collect()}
    assert approx[3]["odd"] == 3.0 and approx[5]["even"] in (2.0, 4.0)
    mean = {r["id"]: r for r in fill_with_mean(df, ["odd", "even"]).collect()}
    assert mean[3]["odd"] == 3.0 and mean[5]["even"] == 4.25


def test_columns_with_most_nulls(spark):
    df = spark.createDataFrame([*ROWS, (6, float("nan"), 0.0, None, 0)], COLUMNS)
    assert [tuple(r) for r in most_missing(df, 4).orderBy("rank").collect()] == [
        (1, "none", 6), (2, "odd", 3), (3, "even", 1), (4, "whole", 1)]


def test_phase2_values(spark):
    """One game with figures for both sides, one without any."""
    day = dt.date(2024, 5, 1)
    games = spark.createDataFrame([("g1", day, 2024, "A", "B", 1.0), ("g2", day, 2024, "C", "D", 0.0)],
                                  "game_id string, date date, year int, home_team string, away_team string, target_home_win double")
    phase1 = games.withColumns({c: F.when(F.col("game_id") == "g1", 0.5) for c in datasets.PHASE1_COLUMNS if c not in games.columns})

    def side_table(columns):
        """Home has 3, 4, ... in the columns in turn, away has 1."""
        names = [c for c, _ in columns]
        rows = [("g1", "A", *(3.0 + i for i in range(len(names)))), ("g1", "B", *(1.0 for _ in names))]
        return spark.createDataFrame(rows, ["game_id", "team_code", *names])

    context = spark.createDataFrame([("g1", 0.25, -0.5)], ["game_id", "vs_team_winrate_diff", "park_winrate_diff"])
    form = spark.createDataFrame([("g1", 0.1, None)], "game_id string, recent10_winrate_diff double, recent_trend_diff double")
    out = datasets.build_phase2(phase1, side_table(datasets.LINEUP_SIDE), side_table(datasets.BATTERY_SIDE),
                                side_table(datasets.ORDER_FIT_SIDE), side_table(datasets.POSITION_FIT_SIDE), context, form)
    full, empty = (r.asDict() for r in out.orderBy("game_id").collect())
    want = {"home_lineup_ops": 3.0, "away_lineup_ops": 1.0, "lineup_ops_diff": 2.0, "lineup_isop_diff": 3.0,
            "battery_games_diff": 2.0, "home_battery_era": 4.0, "battery_synergy_diff": 4.0, "order_fit_isop_diff": 3.0,
            "pos_fit_ops_diff": 2.0, "vs_team_winrate_diff": 0.25, "park_winrate_diff": -0.5, "recent10_winrate_diff": 0.1,
            "recent_trend_diff": 0.0, "sp_weighted_fip_diff": 0.5, "year": 2024, "target_home_win": 1.0}
    assert {c: full[c] for c in want} == want and "battery_era_diff" not in full
    assert all(v == 0 for c, v in empty.items() if c not in ("game_id", "date", "year", "home_team", "away_team"))
