"""How far team batting totals can be trusted.

* ``batting_known_at_deadline``: what had been fetched of a team's season when a prediction was due, against
  what the logs say today.
* ``team_batting_feed_check``: the logs' totals against those that the feed itself publishes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.operators import history as H
from dugout.plans.base import (BATTER_GAME_LOGS_SQL, GAME_INDEX_SQL, PREDICTION_SCHEDULE_SQL, batter_logs_from_latest, build_game_index,
                               build_prediction_schedule, last_by, latest_entries)
from dugout.plans.priors import BATTING_SUMS, batting_rate_columns, batting_rates_sql, summed, with_season
from dugout.sources.tables import read_raw

#: A game counts for all games of later dates. Their deadlines lie 30 minutes before the start, so at the earliest
#: this long after the beginning of the game's own date.
COUNTS_AFTER = "INTERVAL '23:30' HOUR TO MINUTE"


def entry_versions(entries: DataFrame) -> DataFrame:
    """Every fetched version of each player entry, with ``replaced_at``: when the next one was fetched."""
    keys = ["file_name", "game_key", "fetched_at"]
    versions = last_by(entries, keys, [], [c for c in entries.columns if c not in keys])
    return versions.withColumn("replaced_at", F.lead("fetched_at").over(Window.partitionBy("file_name", "game_key").orderBy("fetched_at")))


def batting_changes(entries: DataFrame, games: DataFrame) -> DataFrame:
    """A timeline of every team's season: at which moment batting counts join or leave its known and final totals.

    A version joins the known totals when it was fetched and its game lies on an earlier date, and leaves them
    when it was replaced. The latest version belongs to the final totals however late it was fetched.
    """
    versions = entry_versions(entries).where("battingOrder is not null and t_code is not null")
    rows = versions.withColumn("game_id", F.col("game_key")).join(games.select("game_id", "date").where("date is not null"), "game_id")
    counted = F.col("date").cast("timestamp_ntz") + F.expr(COUNTS_AFTER)
    after = lambda moment: F.greatest(F.col(moment) + F.expr("INTERVAL 1 MICROSECOND"), counted)
    change = lambda at, known, final: F.struct(at.alias("at"), F.lit(known).alias("known"), final.cast("int").alias("final"))
    changes = F.array(change(after("fetched_at"), 1, F.lit(0)),
                      change(F.when(F.col("replaced_at").isNotNull(), after("replaced_at")), -1, F.lit(0)),
                      change(F.when(F.col("replaced_at").isNull(), counted), 0, F.lit(1)))
    return (rows.select(F.col("t_code").cast("string").alias("team_code"), F.year("date").alias("season"), *BATTING_SUMS, F.inline(changes))
            .where("at is not null"))


def _ops(prefix: str) -> Column:
    return batting_rate_columns(prefix)["ops"]


def build_batting_known_at_deadline(schedule: DataFrame, games: DataFrame, entries: DataFrame) -> DataFrame:
    """Per scheduled game and side: logged batting entries and OPS of the season so far, known then and final now.

    The deadlines stand in the timeline as trial rows, and one running total over each team's season answers them
    all, so a team with many games costs no more per game than any other.
    """
    asked = schedule.select("game_id", F.year("date").alias("season"), "submission_deadline", F.col("submission_deadline").alias("at"),
                            F.explode(F.array("home_team", "away_team")).alias("team_code")).where("team_code is not null")
    rows = H.with_trials(batting_changes(entries, games), asked)
    measures = {f"{side}_{c}": (F.col(c) if c in BATTING_SUMS else F.lit(1)).cast("long") * F.col(side)
                for side in ("known", "final") for c in ["entries", *BATTING_SUMS]}
    rows = H.prior_totals(rows, ["team_code", "season"], [F.col("at"), F.col(H.TRIAL)], H.day_block(F.col("at")), measures)
    ops = {f"ops_{side}": _ops(f"{side}_") for side in ("known", "final")}
    return rows.where(H.TRIAL).withColumns(ops).select(
        "game_id", "team_code", "submission_deadline", F.col("known_entries").alias("entries_known"), F.col("final_entries").alias("entries_final"),
        "ops_known", "ops_final", (F.col("ops_known") - F.col("ops_final")).alias("ops_gap"))


def batting_known_at_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each team's season batting had been fetched when a game's prediction was due."""
    games = build_game_index(read_raw(spark, data_dir, "game_schedule"))
    return build_batting_known_at_deadline(build_prediction_schedule(games), games, read_raw(spark, data_dir, "player_day_entries"))


# ---------------------------------------------------------------------------------------------
# The feed's own totals

CHECKED = ["PA", "H", "HR", "RBI"]
FEED_DAYS = 30


def build_team_batting_feed_check(feed: DataFrame, batters: DataFrame, games: DataFrame) -> DataFrame:
    """The feed's team totals beside the logs' own, for whole seasons and for the 30 days before a fetch.

    Every feed row stays, and so does every team's season that the feed lacks. The logs are added up per day
    first, and a 30-day window takes its days by an equi-join.
    """
    period = F.when(F.col("source_file").endswith("_full.json"), "full").when(F.col("source_file").endswith("_d30.json"), "d30")
    day = F.col("fetched_at").cast("date")
    rows = feed.select(F.col("t_code").cast("string").alias("team_code"), F.col("year").alias("season"), period.alias("period"),
                       F.when(period == "d30", day).alias("until"), *[F.col(c).alias(f"feed_{c.lower()}") for c in [*CHECKED, "OPS"]], F.lit(True).alias("fed"))
    rows = rows.where("team_code is not null and season is not null and period is not null")
    sums = [*BATTING_SUMS, "RBI"]
    named = [*[F.col(c).alias(f"log_{c.lower()}") for c in CHECKED], batting_rate_columns()["ops"].alias("log_ops"), F.lit(True).alias("logged")]

    seasons = summed(with_season(batters), ["team_code", "year"], sums).select("team_code", F.col("year").alias("season"), *named)
    full = rows.where("period = 'full'").join(seasons, ["team_code", "season"], "full").withColumn("period", F.lit("full"))

    days = summed(batters.join(games.select("game_id", "date"), "game_id"), ["team_code", "date"], sums)
    windows = rows.where("period = 'd30'").select("team_code", "until").distinct()
    window_days = windows.select("*", F.explode(F.sequence(F.date_sub("until", FEED_DAYS), F.date_sub("until", 1))).alias("date"))
    recent = summed(window_days.join(days, ["team_code", "date"]), ["team_code", "until"], sums).select("team_code", "until", *named)
    recent = rows.where("period = 'd30'").join(recent, ["team_code", "until"], "left")

    both = full.unionByName(recent.select(*full.columns))
    status = F.when(F.col("fed") & F.col("logged"), "both").when(F.col("fed"), "feed_only").otherwise("log_only")
    pairs = [F.col(f"{side}_{c.lower()}") for c in CHECKED[1:] for side in ("feed", "log")]
    return both.select("team_code", "season", "period", status.alias("status"), "feed_pa", "log_pa", (F.col("feed_pa") - F.col("log_pa")).alias("pa_gap"),
                       *pairs, "feed_ops", "log_ops", (F.col("feed_ops") - F.col("log_ops")).alias("ops_gap"))


def team_batting_feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team batting totals of the logs against those that the feed publishes."""
    batters = batter_logs_from_latest(latest_entries(read_raw(spark, data_dir, "player_day_entries")))
    return build_team_batting_feed_check(read_raw(spark, data_dir, "team_batting_payloads"), batters,
                                         build_game_index(read_raw(spark, data_dir, "game_schedule")))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

def _known_sql(side: str, logs: str) -> str:
    sums = ", ".join(f"sum({c}) AS {c}" for c in BATTING_SUMS)
    return f"""
  SELECT game_id, team_code, entries AS entries_{side}, {batting_rates_sql()["ops"]} AS ops_{side} FROM (
    SELECT a.game_id, a.team_code, count(l.log_game) AS entries, {sums}
    FROM asked a LEFT JOIN ({logs}) l ON l.log_team = a.team_code AND l.log_date < a.date AND year(l.log_date) = year(a.date)
      AND (l.deadline IS NULL OR l.deadline = a.submission_deadline)
    GROUP BY 1, 2)"""


_DATED_SQL = "SELECT e.game_key AS log_game, CAST(e.t_code AS VARCHAR) AS log_team, g.date AS log_date, {deadline} AS deadline, " + ", ".join(
    f"coalesce(e.{c}, 0) AS {c}" for c in BATTING_SUMS)

BATTING_KNOWN_AT_DEADLINE_SQL = f"""
WITH games AS ({GAME_INDEX_SQL}), schedule AS ({PREDICTION_SCHEDULE_SQL}), asked AS (
  SELECT DISTINCT game_id, date, submission_deadline, unnest([home_team, away_team]) AS team_code FROM schedule
), due AS (SELECT DISTINCT submission_deadline AS deadline FROM schedule), then_known AS (
  SELECT *, row_number() OVER (PARTITION BY deadline, file_name, game_key ORDER BY fetched_at DESC) AS newest
  FROM player_day_entries JOIN due ON fetched_at < deadline
), now_known AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, game_key ORDER BY fetched_at DESC) AS newest FROM player_day_entries
), known AS ({_known_sql("known", _DATED_SQL.format(deadline="e.deadline") + " FROM then_known e JOIN games g ON g.game_id = e.game_key WHERE e.newest = 1 AND e.battingOrder IS NOT NULL")}
), final AS ({_known_sql("final", _DATED_SQL.format(deadline="NULL") + " FROM now_known e JOIN games g ON g.game_id = e.game_key WHERE e.newest = 1 AND e.battingOrder IS NOT NULL")}
)
SELECT game_id, team_code, submission_deadline, entries_known, entries_final, ops_known, ops_final, ops_known - ops_final AS ops_gap
FROM asked JOIN known USING (game_id, team_code) JOIN final USING (game_id, team_code) WHERE team_code IS NOT NULL
"""

_TOTALS_SQL = ", ".join(f"coalesce(sum({c}), 0) AS {c}" for c in [*BATTING_SUMS, "RBI"])

TEAM_BATTING_FEED_CHECK_SQL = f"""
WITH logs AS ({BATTER_GAME_LOGS_SQL}), feed AS (
  SELECT row_number() OVER () AS feed_row, CAST(t_code AS VARCHAR) AS team_code, year AS season, CAST(fetched_at AS DATE) AS day,
         CASE WHEN source_file LIKE '%\\_full.json' ESCAPE '\\' THEN 'full' WHEN source_file LIKE '%\\_d30.json' ESCAPE '\\' THEN 'd30' END AS period,
         PA AS feed_pa, H AS feed_h, HR AS feed_hr, RBI AS feed_rbi, OPS AS feed_ops
  FROM team_batting_payloads WHERE t_code IS NOT NULL AND year IS NOT NULL
), season_logs AS (
  SELECT team_code, CAST(substr(game_id, 1, 4) AS INTEGER) AS season, {_TOTALS_SQL} FROM logs WHERE team_code IS NOT NULL GROUP BY 1, 2
), recent_logs AS (
  SELECT feed_row, {_TOTALS_SQL} FROM feed f JOIN logs l ON l.team_code = f.team_code JOIN ({GAME_INDEX_SQL}) g ON g.game_id = l.game_id
  WHERE f.period = 'd30' AND g.date BETWEEN f.day - 30 AND f.day - 1 GROUP BY 1
), paired AS (
  SELECT coalesce(f.team_code, s.team_code) AS team_code, coalesce(f.season, s.season) AS season, 'full' AS period, feed_row, s.team_code IS NOT NULL AS logged,
         feed_pa, feed_h, feed_hr, feed_rbi, feed_ops, s.* EXCLUDE (team_code, season)
  FROM (SELECT * FROM feed WHERE period = 'full') f FULL JOIN season_logs s ON s.team_code = f.team_code AND s.season = f.season
  UNION ALL
  SELECT f.team_code, f.season, 'd30', f.feed_row, r.feed_row IS NOT NULL, feed_pa, feed_h, feed_hr, feed_rbi, feed_ops, r.* EXCLUDE (feed_row)
  FROM feed f LEFT JOIN recent_logs r USING (feed_row) WHERE f.period = 'd30'
)
SELECT team_code, season, period, CASE WHEN feed_row IS NULL THEN 'log_only' WHEN logged THEN 'both' ELSE 'feed_only' END AS status,
       feed_pa, PA AS log_pa, feed_pa - PA AS pa_gap, feed_h, H AS log_h, feed_hr, HR AS log_hr, feed_rbi, RBI AS log_rbi,
       feed_ops, {batting_rates_sql()["ops"]} AS log_ops, feed_ops - ({batting_rates_sql()["ops"]}) AS ops_gap
FROM paired
"""
