"""Pre-game features known before lineups are published: starter, bullpen and team batting.

Each feature is computed from the entity's earlier games only (``dugout.operators.history``)
and, while the current sample is small, blended with last season's prior
(``dugout.plans.priors``). Histories never window over a whole entity, so one club or pitcher
holding a large share of the rows does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.dates import log_date, season_of_game_id
from dugout.functions.rates import batting_rates, pitching_rates
from dugout.functions.shrinkage import blend_with_prior
from dugout.operators import history as H
from dugout.operators.impute import fill_with_mean
from dugout.plans.base import BATTER_GAME_LOGS_SQL, ROLE_SPLIT_SQL, batter_game_logs, bullpen_logs, starter_logs
from dugout.plans.priors import (BATTING_SEASON_PRIOR_SQL, BATTING_SUMS, BULLPEN_SEASON_PRIOR_SQL,
                                 PITCHER_SEASON_PRIOR_SQL, PITCHING_SUMS, batting_rates_sql,
                                 build_batting_season_prior, build_bullpen_season_prior,
                                 build_pitcher_season_prior, pitching_rates_sql, summed)

# Sample sizes at which the current figure fully replaces last season's.
STARTER_FULL_INNINGS = 50
BULLPEN_FULL_GAMES = 15
BATTING_FULL_GAMES = 20
BULLPEN_RECENT_GAMES = 7
BATTING_RECENT_GAMES = 10
BULLPEN_LOAD_DAYS = 3


def dated_logs(logs: DataFrame) -> DataFrame:
    """Season from the game id; the 'MM-dd' log date made a real date of that season."""
    with_year = logs.withColumn("year", season_of_game_id(F.col("game_id")))
    return with_year.withColumn("game_date", log_date(F.col("year"), F.col("game_date")))


def by_date(date_col: str = "game_date") -> list:
    return [F.col(date_col).asc_nulls_last(), F.col("game_id").asc_nulls_last()]


# ---------------------------------------------------------------------------------------------
# Starting pitchers

STARTER_FEATURE_COLUMNS = ["game_id", "player_id", "team_code", "game_date", "sp_weighted_fip", "sp_weighted_era",
                           "sp_weighted_whip", "sp_weighted_kbb", "sp_rest_days", "cur_ip_real_sum"]


def build_starter_features(starters: DataFrame, prior: DataFrame) -> DataFrame:
    """Per start: season-to-date rates before the start, blended with last season, and rest days."""
    rows = dated_logs(starters)
    order, block = by_date(), H.day_block(F.col("game_date"))
    rows = H.prior_totals(rows, ["player_id", "year"], order, block,
                          {f"cur_{c}": F.col(c) for c in PITCHING_SUMS})
    cur_ip = F.col("cur_outs") / F.lit(3.0)
    cur = pitching_rates(cur_ip, F.col("cur_ER"), F.col("cur_H"), F.col("cur_BB"), F.col("cur_HR"), F.col("cur_SO"))
    rows = rows.withColumns({"cur_ip_real_sum": cur_ip, **{f"cur_{m}": cur[m] for m in ("fip", "era", "whip", "kbb")}})
    rows = rows.join(prior, on=["player_id", "year"], how="left")
    rows = rows.withColumns({
        f"sp_weighted_{m}": blend_with_prior(F.col(f"cur_{m}"), F.col(f"prev_{m}"), F.col("cur_ip_real_sum"),
                                             STARTER_FULL_INNINGS)
        for m in ("fip", "era", "whip", "kbb")})
    rows = H.gap_days(rows, ["player_id"], order, block, F.col("game_date"), "sp_rest_days")
    return rows.select(*STARTER_FEATURE_COLUMNS)


def starter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start, the starter's blended season-to-date rates and rest days."""
    starters = starter_logs(spark, data_dir)
    return build_starter_features(starters, build_pitcher_season_prior(starters))


# ---------------------------------------------------------------------------------------------
# Bullpen

BULLPEN_DAILY_KEYS = ["game_id", "team_code", "vs_team", "game_date", "year"]
BULLPEN_METRICS = ["era", "whip", "hr9", "kbb", "ops"]


def build_bullpen_daily_totals(bullpen: DataFrame) -> DataFrame:
    """Per game and team: relievers' combined line and that game's bullpen rates."""
    rows = bullpen.withColumn("year", season_of_game_id(F.col("game_id")))
    totals = summed(rows, BULLPEN_DAILY_KEYS, [*PITCHING_SUMS, "NP"])
    ip = F.col("outs") / F.lit(3.0)
    r = pitching_rates(ip, F.col("ER"), F.col("H"), F.col("BB"), F.col("HR"), F.col("SO"))
    return totals.select(*BULLPEN_DAILY_KEYS, "outs", "NP", *[r[m].alias(f"daily_{m}") for m in BULLPEN_METRICS])


def bullpen_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relievers' combined pitching line per game and team."""
    return build_bullpen_daily_totals(bullpen_logs(spark, data_dir))


BULLPEN_FEATURE_COLUMNS = ["game_id", "team_code", "vs_team", "game_date",
                           *[f"bullpen_{m}_weighted" for m in BULLPEN_METRICS], "bullpen_np_3d"]


def build_weighted_bullpen(daily: DataFrame, prior: DataFrame) -> DataFrame:
    """Per team-game with relievers: recent bullpen rates blended with last season, and recent load.

    Recent rates are the mean of the previous seven games' rates (across seasons); the season
    sample size is the number of earlier games in the season; the load sums the relievers'
    pitches of the previous game carried over the last three days.
    """
    rows = daily.withColumn("game_date", log_date(F.col("year"), F.col("game_date")))
    order, block = by_date(), H.day_block(F.col("game_date"))
    rows = H.with_position(rows, ["team_code"], order, block, "_pos")
    rows = H.trailing(rows, ["team_code"], "_pos", {
        f"recent_{m}": (BULLPEN_RECENT_GAMES, F.avg(f"daily_{m}")) for m in BULLPEN_METRICS})
    rows = H.with_position(rows, ["team_code", "year"], order, block, "_season_games")
    rows = H.trailing_days_load(rows, ["team_code"], order, "game_date", F.col("NP"), "bullpen_np_3d",
                                days=BULLPEN_LOAD_DAYS, position="_pos")
    rows = rows.withColumn("bullpen_np_3d", F.coalesce(F.col("bullpen_np_3d"), F.lit(0.0)))
    rows = rows.join(prior, on=["team_code", "year"], how="left")
    rows = rows.withColumns({
        f"bullpen_{m}_weighted": blend_with_prior(F.col(f"recent_{m}"), F.col(f"prev_bullpen_{m}"),
                                                  F.col("_season_games"), BULLPEN_FULL_GAMES)
        for m in BULLPEN_METRICS})
    return rows.select(*BULLPEN_FEATURE_COLUMNS)


def build_bullpen_features(daily: DataFrame, prior: DataFrame) -> DataFrame:
    """:func:`build_weighted_bullpen`, with rates still missing set to the column's mean over the whole table."""
    return fill_with_mean(build_weighted_bullpen(daily, prior), [f"bullpen_{m}_weighted" for m in BULLPEN_METRICS])


def bullpen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-game, blended recent bullpen rates and relievers' recent pitch load."""
    bullpen = bullpen_logs(spark, data_dir)
    return build_bullpen_features(build_bullpen_daily_totals(bullpen), build_bullpen_season_prior(bullpen))


# ---------------------------------------------------------------------------------------------
# Team batting

BATTING_TOTAL_COLUMNS = ["game_id", "team_code", "year", "batters", *BATTING_SUMS]


def build_batting_game_totals(batters: DataFrame) -> DataFrame:
    """Per game and team: batting count totals of its logged batters (NULL counts as 0)."""
    rows = batters.where(F.col("team_code").isNotNull()).withColumn("year", season_of_game_id(F.col("game_id")))
    totals = rows.groupBy("game_id", "team_code").agg(
        F.first("year").alias("year"), F.count(F.lit(1)).alias("batters"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in BATTING_SUMS])
    return totals.select(*BATTING_TOTAL_COLUMNS)


def batting_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting count totals per game and team."""
    return build_batting_game_totals(batter_game_logs(spark, data_dir))


TEAM_BATTING_COLUMNS = ["game_id", "team_code", "year", "team_avg_weighted", "team_ops_weighted",
                        "team_isop_weighted", "team_bb_k_weighted"]


def build_team_batting_features(totals: DataFrame, prior: DataFrame) -> DataFrame:
    """Per team-game: batting rates over the previous ten games (by game id), blended with last season."""
    order = [F.col("game_id").asc_nulls_last()]
    block = H.text_block(F.col("game_id"), 6)  # year and month
    rows = H.with_position(totals, ["team_code"], order, block, "_pos")
    rows = H.trailing(rows, ["team_code"], "_pos", {
        f"r_{c}": (BATTING_RECENT_GAMES, F.sum(c)) for c in BATTING_SUMS})
    recent = batting_rates(*[F.col(f"r_{n}") for n in ("PA", "AB", "H", "H2", "H3", "HR", "BB", "SO", "HBP",
                                                          "SF", "R")])
    rows = rows.withColumns({f"recent_{m}": recent[m] for m in ("avg", "ops", "isop", "bb_k")})
    rows = H.with_position(rows, ["team_code", "year"], order, block, "_season_games")
    rows = rows.join(prior, on=["team_code", "year"], how="left")
    rows = rows.withColumns({
        f"team_{m}_weighted": F.coalesce(
            blend_with_prior(F.col(f"recent_{m}"), F.col(f"prev_team_{m}"), F.col("_season_games"),
                             BATTING_FULL_GAMES), F.lit(0.0))
        for m in ("avg", "ops", "isop", "bb_k")})
    return rows.select(*TEAM_BATTING_COLUMNS)


def team_batting_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-game, blended batting rates of the previous ten games."""
    batters = batter_game_logs(spark, data_dir)
    return build_team_batting_features(build_batting_game_totals(batters), build_batting_season_prior(batters))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

def blend_sql(cur: str, prev: str, n: str, threshold: float) -> str:
    a = f"least(({n}) / {float(threshold)}, 1.0)"
    return (f"CASE WHEN {prev} IS NULL THEN {cur} WHEN {cur} IS NULL THEN {prev} "
            f"ELSE {a} * ({cur}) + (1 - {a}) * ({prev}) END")


def _log_date_sql(year: str, md: str) -> str:
    return f"CAST(try_strptime(CAST({year} AS VARCHAR) || '-' || {md}, '%Y-%m-%d') AS DATE)"


_CUR = pitching_rates_sql("c_outs", "c_ER", "c_H", "c_BB", "c_HR", "c_SO")

STARTER_FEATURES_SQL = f"""
WITH s AS (
  SELECT *, CAST(substr(game_id, 1, 4) AS INTEGER) AS yr FROM ({ROLE_SPLIT_SQL}) r WHERE role_game = 'starter'
), d AS (
  SELECT * EXCLUDE (game_date), {_log_date_sql('yr', 'game_date')} AS game_date FROM s
), w AS (
  SELECT *, {", ".join(f"coalesce(sum({c}) OVER sw, 0) AS c_{c}" for c in PITCHING_SUMS)},
         lag(game_date) OVER pw AS prev_date
  FROM d
  WINDOW sw AS (PARTITION BY player_id, yr ORDER BY game_date NULLS LAST, game_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         pw AS (PARTITION BY player_id ORDER BY game_date NULLS LAST, game_id)
), r AS (
  SELECT w.*, c_outs / 3.0 AS cur_ip, {", ".join(f"{_CUR[m]} AS cur_{m}" for m in ("fip", "era", "whip", "kbb"))},
         p.prev_fip, p.prev_era, p.prev_whip, p.prev_kbb
  FROM w LEFT JOIN ({PITCHER_SEASON_PRIOR_SQL}) p ON w.player_id = p.player_id AND w.yr = p.year
)
SELECT game_id, player_id, team_code, game_date,
       {", ".join(blend_sql(f"cur_{m}", f"prev_{m}", "cur_ip", 50) + f" AS sp_weighted_{m}"
                  for m in ("fip", "era", "whip", "kbb"))},
       CAST(least(greatest(coalesce(date_diff('day', prev_date, game_date) - 1, 5), 0), 15) AS INTEGER)
         AS sp_rest_days,
       cur_ip AS cur_ip_real_sum
FROM r
"""

_DAILY = pitching_rates_sql("outs", "ER", "H", "BB", "HR", "SO")

BULLPEN_DAILY_TOTALS_SQL = f"""
SELECT game_id, team_code, vs_team, game_date, year, outs, NP,
       {", ".join(f"{_DAILY[m]} AS daily_{m}" for m in BULLPEN_METRICS)}
FROM (SELECT game_id, team_code, vs_team, game_date, CAST(substr(game_id, 1, 4) AS INTEGER) AS year,
             {", ".join(f"coalesce(sum({c}), 0) AS {c}" for c in [*PITCHING_SUMS, "NP"])}
      FROM ({ROLE_SPLIT_SQL}) r
      WHERE role_game = 'bullpen' AND game_id IS NOT NULL AND team_code IS NOT NULL AND vs_team IS NOT NULL
        AND game_date IS NOT NULL AND TRY_CAST(substr(game_id, 1, 4) AS INTEGER) IS NOT NULL
      GROUP BY 1, 2, 3, 4, 5) t
"""

BULLPEN_FEATURES_SQL = f"""
WITH d AS (
  SELECT * EXCLUDE (game_date), {_log_date_sql('year', 'game_date')} AS game_date FROM ({BULLPEN_DAILY_TOTALS_SQL}) t
), w AS (
  SELECT *, {", ".join(f"avg(daily_{m}) OVER r7 AS recent_{m}" for m in BULLPEN_METRICS)},
         row_number() OVER sy - 1 AS season_games,
         coalesce(lag(NP) OVER tw, 0) AS lagged,
         row_number() OVER tw AS pos
  FROM d
  WINDOW r7 AS (PARTITION BY team_code ORDER BY game_date NULLS LAST, game_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         sy AS (PARTITION BY team_code, year ORDER BY game_date NULLS LAST, game_id),
         tw AS (PARTITION BY team_code ORDER BY game_date NULLS LAST, game_id)
), loads AS (
  SELECT a.team_code, a.pos, coalesce(sum(b.lagged), 0)::DOUBLE AS np_3d
  FROM w a LEFT JOIN w b ON a.team_code = b.team_code AND b.pos <= a.pos
    AND b.game_date BETWEEN a.game_date - INTERVAL 2 DAY AND a.game_date
  GROUP BY 1, 2
), blended AS (
  SELECT w.game_id, w.team_code, w.vs_team, w.game_date,
         {", ".join(blend_sql(f"recent_{m}", f"prev_bullpen_{m}", "season_games", 15) + f" AS bullpen_{m}_weighted"
                    for m in BULLPEN_METRICS)},
         loads.np_3d AS bullpen_np_3d
  FROM w JOIN loads ON w.team_code = loads.team_code AND w.pos = loads.pos
  LEFT JOIN ({BULLPEN_SEASON_PRIOR_SQL}) p ON w.team_code = p.team_code AND w.year = p.year
)
SELECT game_id, team_code, vs_team, game_date,
       {", ".join(f"coalesce(bullpen_{m}_weighted, avg(bullpen_{m}_weighted) OVER ()) AS bullpen_{m}_weighted"
                  for m in BULLPEN_METRICS)},
       bullpen_np_3d
FROM blended
"""

BATTING_GAME_TOTALS_SQL = f"""
SELECT game_id, team_code, CAST(substr(min(game_id), 1, 4) AS INTEGER) AS year, count(*) AS batters,
       {", ".join(f"coalesce(sum({c}), 0) AS {c}" for c in BATTING_SUMS)}
FROM ({BATTER_GAME_LOGS_SQL}) b WHERE team_code IS NOT NULL GROUP BY game_id, team_code
"""

_RECENT = batting_rates_sql("r_")

TEAM_BATTING_FEATURES_SQL = f"""
WITH w AS (
  SELECT *, {", ".join(f"sum({c}) OVER r10 AS r_{c}" for c in BATTING_SUMS)},
         row_number() OVER sy - 1 AS season_games
  FROM ({BATTING_GAME_TOTALS_SQL}) t
  WINDOW r10 AS (PARTITION BY team_code ORDER BY game_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
         sy AS (PARTITION BY team_code, year ORDER BY game_id)
)
SELECT w.game_id, w.team_code, w.year,
       {", ".join("coalesce(" + blend_sql(_RECENT[m], f"prev_team_{m}", "season_games", 20) + f", 0.0) AS team_{m}_weighted"
                  for m in ("avg", "ops", "isop", "bb_k"))}
FROM w LEFT JOIN ({BATTING_SEASON_PRIOR_SQL}) p ON w.team_code = p.team_code AND w.year = p.year
"""
