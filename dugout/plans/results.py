"""Features from game results alone: the team-game long form, recent form and context.

* ``team_game_results``: each finished game as two team rows (the shared input).
* ``recent_form_features``: each side's win rate over its previous ten games and an
  exponentially weighted win trend (span 10), 0.5 before a team's first game.
* ``context_features``: each side's smoothed past win rate against this opponent and in this
  park, pulled toward one half with a weight of five games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators import history as H
from dugout.operators.matchup import pair_sides, to_team_rows
from dugout.plans.base import GAME_INDEX_SQL, game_index

RECENT_GAMES = 10
TREND_SPAN = 10.0
SMOOTHING_GAMES = 5.0
NEUTRAL_RATE = 0.5

TEAM_GAME_COLUMNS = ["game_id", "date", "team_code", "opp_team", "stadium_code", "is_home", "runs_for",
                     "runs_against", "win"]


def build_team_game_results(games: DataFrame) -> DataFrame:
    """Two rows per game: team, opponent, park, home flag, runs and win flag."""
    return to_team_rows(games).select(*TEAM_GAME_COLUMNS)


def team_game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of finished games, one row per game and team."""
    return build_team_game_results(game_index(spark, data_dir))


def _team_order() -> list:
    return [F.col("date").asc_nulls_last(), F.col("game_id").asc_nulls_last()]


def build_recent_form_features(games: DataFrame) -> DataFrame:
    """Per game: each side's last-ten win rate and weighted trend, with home-minus-away differences."""
    rows = to_team_rows(games, keep=("game_id", "date", "home_team", "away_team"))
    order, block = _team_order(), H.day_block(F.col("date"))
    rows = H.with_position(rows, ["team_code"], order, block, "_pos")
    rows = H.trailing(rows, ["team_code"], "_pos", {"recent10_winrate": (RECENT_GAMES, F.avg("win"))})
    rows = H.prior_ewma(rows, ["team_code"], order, block, F.col("win"), "recent_trend_ewm", span=TREND_SPAN)
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.lit(NEUTRAL_RATE))
                             for c in ("recent10_winrate", "recent_trend_ewm")})
    paired = pair_sides(rows, ["game_id", "date", "home_team", "away_team"], ["recent10_winrate", "recent_trend_ewm"])
    paired = paired.withColumnRenamed("recent_trend_ewm_diff", "recent_trend_diff")
    return paired.select("game_id", "date", "home_team", "away_team",
                         "home_recent10_winrate", "away_recent10_winrate", "recent10_winrate_diff",
                         "home_recent_trend_ewm", "away_recent_trend_ewm", "recent_trend_diff")


def recent_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game, last-ten win rates and weighted trends of both sides."""
    return build_recent_form_features(game_index(spark, data_dir))


def build_context_features(games: DataFrame) -> DataFrame:
    """Per game: smoothed head-to-head and park win rates of both sides, with differences.

    A team's record against this opponent and in this park counts every earlier game of all
    seasons; a side with a missing team, opponent or park gets the neutral 0.5.
    """
    rows = to_team_rows(games, keep=("game_id", "date", "home_team", "away_team", *H.trial_columns(games)))
    order, block = _team_order(), H.day_block(F.col("date"))
    rows = H.smoothed_rate(rows, ["team_code", "opp_team"], order, block, F.col("win"), "vs_team_winrate",
                           prior_weight=SMOOTHING_GAMES, prior_rate=NEUTRAL_RATE)
    rows = H.smoothed_rate(rows, ["stadium_code", "team_code"], order, block, F.col("win"), "park_winrate",
                           prior_weight=SMOOTHING_GAMES, prior_rate=NEUTRAL_RATE)
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.lit(NEUTRAL_RATE)) for c in ("vs_team_winrate", "park_winrate")})
    paired = pair_sides(rows, ["game_id", "home_team", "away_team"], ["vs_team_winrate", "park_winrate"])
    return paired.select("game_id", "home_team", "away_team", "home_vs_team_winrate", "away_vs_team_winrate",
                         "vs_team_winrate_diff", "home_park_winrate", "away_park_winrate", "park_winrate_diff")


def context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game, smoothed head-to-head and park win rates of both sides."""
    return build_context_features(game_index(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect). The games relation must have game_id, date, home_team,
# away_team, Stadium_code, home_score and away_score.

def team_rows_sql(games_sql: str) -> str:
    return f"""
SELECT game_id, date, home_team AS team_code, away_team AS opp_team, Stadium_code AS stadium_code, true AS is_home,
       home_score AS runs_for, away_score AS runs_against,
       CASE WHEN home_score > away_score THEN 1 ELSE 0 END AS win, home_team, away_team FROM ({games_sql}) g
UNION ALL
SELECT game_id, date, away_team, home_team, Stadium_code, false, away_score, home_score,
       CASE WHEN away_score > home_score THEN 1 ELSE 0 END, home_team, away_team FROM ({games_sql}) g
"""


def recent_form_sql(games_sql: str) -> str:
    return f"""
WITH t AS ({team_rows_sql(games_sql)}), w AS (
  SELECT *, row_number() OVER tw - 1 AS pos, avg(win) OVER r10 AS r10 FROM t
  WINDOW tw AS (PARTITION BY team_code ORDER BY date NULLS LAST, game_id),
         r10 AS (PARTITION BY team_code ORDER BY date NULLS LAST, game_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
), e AS (
  SELECT a.game_id, a.team_code, a.is_home,
         sum(b.win * pow(9.0 / 11.0, a.pos - 1 - b.pos)) / sum(pow(9.0 / 11.0, a.pos - 1 - b.pos)) AS ewm
  FROM w a JOIN w b ON a.team_code = b.team_code AND b.pos < a.pos
  GROUP BY 1, 2, 3
), s AS (
  SELECT w.game_id, w.date, w.home_team, w.away_team, w.is_home,
         CASE WHEN w.team_code IS NULL THEN 0.5 ELSE coalesce(w.r10, 0.5) END AS r10,
         CASE WHEN w.team_code IS NULL THEN 0.5 ELSE coalesce(e.ewm, 0.5) END AS ewm
  FROM w LEFT JOIN e ON w.game_id = e.game_id AND w.team_code IS NOT DISTINCT FROM e.team_code AND w.is_home = e.is_home
)
SELECT game_id, date, home_team, away_team,
       max(CASE WHEN is_home THEN r10 END) AS home_recent10_winrate,
       max(CASE WHEN NOT is_home THEN r10 END) AS away_recent10_winrate,
       max(CASE WHEN is_home THEN r10 END) - max(CASE WHEN NOT is_home THEN r10 END) AS recent10_winrate_diff,
       max(CASE WHEN is_home THEN ewm END) AS home_recent_trend_ewm,
       max(CASE WHEN NOT is_home THEN ewm END) AS away_recent_trend_ewm,
       max(CASE WHEN is_home THEN ewm END) - max(CASE WHEN NOT is_home THEN ewm END) AS recent_trend_diff
FROM s GROUP BY game_id, date, home_team, away_team
"""


def context_sql(games_sql: str) -> str:
    return f"""
WITH t AS ({team_rows_sql(games_sql)}), w AS (
  SELECT *,
    CASE WHEN team_code IS NULL OR opp_team IS NULL THEN 0.5 ELSE
      (coalesce(sum(win) OVER vw, 0) + 2.5) / (count(*) OVER vw + 5.0) END AS vs_r,
    CASE WHEN team_code IS NULL OR stadium_code IS NULL THEN 0.5 ELSE
      (coalesce(sum(win) OVER pw, 0) + 2.5) / (count(*) OVER pw + 5.0) END AS park_r
  FROM t
  WINDOW vw AS (PARTITION BY team_code, opp_team ORDER BY date NULLS LAST, game_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         pw AS (PARTITION BY stadium_code, team_code ORDER BY date NULLS LAST, game_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT game_id, home_team, away_team,
       max(CASE WHEN is_home THEN vs_r END) AS home_vs_team_winrate,
       max(CASE WHEN NOT is_home THEN vs_r END) AS away_vs_team_winrate,
       max(CASE WHEN is_home THEN vs_r END) - max(CASE WHEN NOT is_home THEN vs_r END) AS vs_team_winrate_diff,
       max(CASE WHEN is_home THEN park_r END) AS home_park_winrate,
       max(CASE WHEN NOT is_home THEN park_r END) AS away_park_winrate,
       max(CASE WHEN is_home THEN park_r END) - max(CASE WHEN NOT is_home THEN park_r END) AS park_winrate_diff
FROM w GROUP BY game_id, home_team, away_team
"""


TEAM_GAME_RESULTS_SQL = f"""
SELECT game_id, date, team_code, opp_team, stadium_code, is_home, runs_for, runs_against, win
FROM ({team_rows_sql(GAME_INDEX_SQL)}) t
"""
RECENT_FORM_FEATURES_SQL = recent_form_sql(GAME_INDEX_SQL)
CONTEXT_FEATURES_SQL = context_sql(GAME_INDEX_SQL)
