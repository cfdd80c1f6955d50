"""Properties of the result features: no leakage from a game's own or later results."""

from __future__ import annotations

from pyspark.sql import functions as F

from dugout.plans.base import build_game_index
from dugout.plans.results import build_context_features, build_recent_form_features
from dugout.sources.tables import read_raw


def _rows(df, cols):
    return {r.game_id: tuple(r[c] for c in cols) for r in df.collect()}


def test_changing_a_result_leaves_earlier_features(spark, small_dir):
    games = build_game_index(read_raw(spark, small_dir, "game_schedule")).where(F.col("date").isNotNull()).cache()
    ordered = games.orderBy("date", "game_id").select("game_id", "date").collect()
    pivot = ordered[len(ordered) // 2]
    # Swap the middle game's score so its result changes.
    changed = games.withColumns({
        "home_score": F.when(F.col("game_id") == pivot.game_id, F.col("away_score") + 1).otherwise(F.col("home_score")),
        "away_score": F.when(F.col("game_id") == pivot.game_id, F.col("home_score")).otherwise(F.col("away_score")),
    })
    upto = {r.game_id for r in ordered if (r.date, r.game_id) <= (pivot.date, pivot.game_id)}
    for build, cols in ((build_recent_form_features, ["recent10_winrate_diff", "recent_trend_diff"]),
                        (build_context_features, ["vs_team_winrate_diff", "park_winrate_diff"])):
        before, after = _rows(build(games), cols), _rows(build(changed), cols)
        assert {g: before[g] for g in upto} == {g: after[g] for g in upto}
        later = [g for g in before if g not in upto]
        assert any(before[g] != after[g] for g in later)
