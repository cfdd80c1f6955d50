"""Column conforming and batch unions."""

from __future__ import annotations

import pytest

from dugout.operators.conform import STADIUM_ALIASES, conform_columns, first_present, union_batches
from dugout.operators.matchup import to_team_rows


def test_conform_renames_keeps_present_and_suffixed(spark):
    df = spark.createDataFrame([(1, 2, 3.0, 4.0)], "s_no long, extra long, a_diff double, b_diff double")
    out = conform_columns(df, {"s_no": "game_id", "absent": "x"}, keep=["game_id", "missing"], suffixes=["_diff"])
    assert out.columns == ["game_id", "a_diff", "b_diff"]


def test_first_present_and_error(spark):
    df = spark.createDataFrame([(1, "P1")], "game_id long, stadium string")
    assert first_present(df, STADIUM_ALIASES) == "stadium"
    with pytest.raises(ValueError):
        first_present(df.drop("stadium"), STADIUM_ALIASES)


def test_team_rows_take_any_park_alias(spark):
    games = spark.createDataFrame([("g1", None, "1", "2", "P9", 3, 3)],
                                  "game_id string, date date, home_team string, away_team string, s_code string, "
                                  "home_score int, away_score int")
    rows = to_team_rows(games).collect()
    assert {r.stadium_code for r in rows} == {"P9"}
    assert [r.win for r in rows] == [0, 0]  # a draw is a win for neither side


def test_union_batches_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id long, name string")
    b = spark.createDataFrame([(2, 0.5)], "id long, score double")
    rows = sorted(union_batches([a, b]).collect(), key=lambda r: r.id)
    assert [(r.id, r.name, r.score) for r in rows] == [(1, "x", None), (2, None, 0.5)]
