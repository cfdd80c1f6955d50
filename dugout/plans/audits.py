"""Feed audits and sketch-based summaries.

* ``schedule_copy_audit``: games published more than once, and how their copies differ.
* ``approx_distinct_players``: distinct players per season and team from a HyperLogLog++
  sketch, with small groups counted exactly.
* ``approx_bullpen_load_quantiles``: median and 90th percentile of relievers' pitches per game,
  from a quantile sketch per team.
* ``approx_top_pitchers_by_outs``: the pitchers with the most outs (partial sums per pitcher,
  then a distributed top-k).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.plans.base import (PITCHER_GAME_LOGS_SQL, ROLE_SPLIT_SQL, latest_entries, pitcher_logs_from_latest,
                               player_id_of_file, role_split)
from dugout.sources.tables import read_raw

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Groups whose sketch estimate is at or below this are recounted exactly.
EXACT_DISTINCT_UP_TO = 1000
QUANTILE_ACCURACY = 10_000
TOP_PITCHERS = 20


def build_schedule_copy_audit(schedule: DataFrame) -> DataFrame:
    """Per game id with two or more records: copies, files, score variants, first copy unscored, repeats."""
    recs = schedule.where(F.col("s_no").isNotNull())
    first = F.min(F.struct("source_file", "list_key", "elem_pos",
                           (F.col("homeScore").isNull() | F.col("awayScore").isNull()).alias("unscored")))
    audit = recs.groupBy("s_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct(F.struct("homeScore", "awayScore")).alias("score_variants"),
        first.alias("_first"),
        F.count_distinct(F.struct(*schedule.columns)).alias("_distinct_rows"))
    return audit.where(F.col("copies") >= 2).select(
        F.col("s_no").cast("string").alias("game_id"), "copies", "files", "score_variants",
        F.col("_first.unscored").alias("first_unscored"),
        (F.col("copies") - F.col("_distinct_rows")).alias("exact_repeats"))


def schedule_copy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games published more than once and how their copies differ."""
    return build_schedule_copy_audit(read_raw(spark, data_dir, "game_schedule"))


def build_approx_distinct_players(entries: DataFrame) -> DataFrame:
    """Distinct players per (season, team): sketch estimate, exact for small groups."""
    rows = entries.select(F.substring("game_key", 1, 4).alias("season"),
                          F.col("t_code").cast("string").alias("team_code"),
                          player_id_of_file("file_name").alias("player"))
    keys = ["season", "team_code"]
    est = rows.groupBy(*keys).agg(F.approx_count_distinct("player", DISTINCT_RSD).alias("est"))
    small = est.where(F.col("est") <= EXACT_DISTINCT_UP_TO).select(*keys)
    exact = rows.alias("r").join(small.alias("s"), [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys],
                                 "left_semi")
    exact = exact.groupBy(*keys).agg(F.count_distinct("player").alias("exact"))
    out = est.alias("e").join(exact.alias("x"), [F.col(f"e.{k}").eqNullSafe(F.col(f"x.{k}")) for k in keys], "left")
    return out.select(*[F.col(f"e.{k}").alias(k) for k in keys],
                      F.coalesce(F.col("x.exact"), F.col("e.est")).cast("long").alias("players"))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct players who logged a game, per season and team."""
    return build_approx_distinct_players(read_raw(spark, data_dir, "player_day_entries"))


def build_bullpen_load_quantiles(roles: DataFrame) -> DataFrame:
    """Per team: games with relievers, and sketch p50 / p90 of relievers' pitches per game."""
    loads = roles.where(F.col("role_game") == "bullpen").groupBy("game_id", "team_code") \
        .agg(F.coalesce(F.sum("NP"), F.lit(0)).alias("load"))
    q = F.percentile_approx("load", [0.5, 0.9], QUANTILE_ACCURACY)
    return loads.groupBy("team_code").agg(F.count(F.lit(1)).alias("games"), q.alias("_q")) \
        .select("team_code", "games", F.col("_q")[0].cast("double").alias("p50"),
                F.col("_q")[1].cast("double").alias("p90"))


def approx_bullpen_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, approximate median and 90th percentile of relievers' pitches per game."""
    return build_bullpen_load_quantiles(role_split(spark, data_dir))


def build_top_pitchers_by_outs(pitchers: DataFrame, k: int = TOP_PITCHERS) -> DataFrame:
    """The ``k`` pitchers with the most outs: per-pitcher sums, then a distributed top-k."""
    totals = pitchers.groupBy("player_id").agg(F.sum("outs").cast("long").alias("outs"))
    return totals.orderBy(F.col("outs").desc(), F.col("player_id")).limit(k)


def approx_top_pitchers_by_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty pitchers with the most outs over all seasons."""
    pitchers = pitcher_logs_from_latest(latest_entries(read_raw(spark, data_dir, "player_day_entries")))
    return build_top_pitchers_by_outs(pitchers)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

SCHEDULE_COPY_AUDIT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY s_no ORDER BY source_file, list_key, elem_pos) AS rn
  FROM game_schedule WHERE s_no IS NOT NULL
), d AS (
  SELECT s_no, count(*) AS n_distinct FROM (SELECT DISTINCT * EXCLUDE (rn) FROM r) GROUP BY s_no
)
SELECT CAST(r.s_no AS VARCHAR) AS game_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT (coalesce(CAST(homeScore AS VARCHAR), '<null>') || ':' || coalesce(CAST(awayScore AS VARCHAR), '<null>')))
         AS score_variants,
       bool_or(rn = 1 AND (homeScore IS NULL OR awayScore IS NULL)) AS first_unscored,
       count(*) - max(d.n_distinct) AS exact_repeats
FROM r JOIN d ON r.s_no = d.s_no
GROUP BY r.s_no HAVING count(*) >= 2
"""

APPROX_BULLPEN_LOAD_GAMES_SQL = f"""
SELECT team_code, count(*) AS games FROM (
  SELECT game_id, team_code FROM ({ROLE_SPLIT_SQL}) r WHERE role_game = 'bullpen' GROUP BY 1, 2) GROUP BY 1
"""

TOP_PITCHER_TOTALS_SQL = f"""
SELECT player_id, sum(outs) AS outs FROM ({PITCHER_GAME_LOGS_SQL}) p GROUP BY player_id
"""
