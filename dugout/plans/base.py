"""Base tables: raw feed records become typed, deduplicated tables.

* ``game_index``: finished regular-season games, one row per game, with the home-win label.
* ``prediction_schedule``: start time and submission deadlines of each indexed game.
* ``lineups_flat``: one typed row per listed player of a lineup.
* ``player_roster``: one row per player, from the first roster snapshot entry.
* ``batter_game_logs`` / ``pitcher_game_logs``: typed game lines from the latest fetch of each
  per-player entry; both come from one deduplicated scan of the player files.
* ``pitcher_role_split``: each pitching line labelled starter or bullpen by the game's lineup.

Deduplication keeps "the first record" or "the latest fetch" with a grouped ``min``/``max`` over
a struct whose leading fields are the ordering. That is a plain aggregation: Spark combines
partial results before the shuffle and never gathers a whole key's rows into a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions.dates import date_from_parts, minutes_before, start_timestamp
from dugout.functions.innings import innings_to_outs, outs_to_innings
from dugout.functions.lineup_codes import bat_side, batting_order_number
from dugout.schemas import BATTING_COUNTS, BATTING_RATES, PITCHING_COUNTS
from dugout.sources.tables import read_raw, written_once

REGULAR_SEASON = 10100


def first_by(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the row that comes first by ``order`` (a partial-aggregated ``min``)."""
    packed = F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                            *[F.col(c).alias(c) for c in payload])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload])


def last_by(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the row that comes last by ``order`` (a partial-aggregated ``max``).

    Rows tying on ``order`` are told apart by the payload, so the choice is deterministic.
    """
    packed = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                            *[F.col(c).alias(c) for c in payload])).alias("_last")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in payload])


# ---------------------------------------------------------------------------------------------
# Games

GAME_INDEX_COLUMNS = ["game_id", "date", "season", "status", "game_time", "Stadium_code", "home_team",
                      "away_team", "home_sp_id", "away_sp_id", "home_score", "away_score", "temperature",
                      "humidity", "leagueType", "target_home_win", "is_draw"]


def first_game_records(schedule: DataFrame, league_type: int | None = REGULAR_SEASON) -> DataFrame:
    """Per game id, the first schedule record by file, list and position (scored or not)."""
    recs = schedule.where(F.col("s_no").isNotNull())
    if league_type is not None:
        recs = recs.where(F.col("leagueType") == league_type)
    recs = recs.withColumn("game_id", F.col("s_no").cast("string"))
    payload = [c for c in schedule.columns if c not in ("source_file", "list_key", "elem_pos")]
    return first_by(recs, ["game_id"], ["source_file", "list_key", "elem_pos"], payload)


def label_outcomes(df: DataFrame, home: str = "home_score", away: str = "away_score") -> DataFrame:
    """target_home_win 1 / 0 / 0.5 for a home win / loss / draw, and is_draw."""
    h, a = F.col(home), F.col(away)
    return df.withColumns({
        "target_home_win": F.when(h > a, F.lit(1.0)).when(h < a, F.lit(0.0)).when(h == a, F.lit(0.5)),
        "is_draw": F.when(h == a, F.lit(1)).when(h.isNotNull() & a.isNotNull(), F.lit(0)),
    })


def build_game_index(schedule: DataFrame) -> DataFrame:
    """Finished regular-season games: the first record of each game id, kept only if scored.

    A game whose first published copy has no score yields no row, even when a later copy has
    one: the first copy is authoritative.
    """
    return index_from_first_records(first_game_records(schedule))


def index_from_first_records(first: DataFrame) -> DataFrame:
    """Game index rows from the first schedule record of each game (unscored ones dropped)."""
    games = first.where(F.col("homeScore").isNotNull() & F.col("awayScore").isNotNull())
    games = games.select(
        "game_id",
        date_from_parts(F.col("year"), F.col("month"), F.col("day")).alias("date"),
        F.col("state").alias("status"),
        F.col("hm").alias("game_time"),
        F.col("s_code").alias("Stadium_code"),
        F.col("homeTeam").alias("home_team"),
        F.col("awayTeam").alias("away_team"),
        F.col("homeSP").alias("home_sp_id"),
        F.col("awaySP").alias("away_sp_id"),
        F.col("homeScore").alias("home_score"),
        F.col("awayScore").alias("away_score"),
        F.col("temperature").try_cast("double").alias("temperature"),
        F.col("humidity").try_cast("double").alias("humidity"),
        "leagueType",
    ).withColumn("season", F.year("date"))
    return label_outcomes(games).select(*GAME_INDEX_COLUMNS)


def game_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean finished regular-season games, one row per game."""
    return build_game_index(read_raw(spark, data_dir, "game_schedule"))


def build_season_report(games: DataFrame) -> DataFrame:
    """Games and draw rate per season (a null season collects games with an invalid date)."""
    return games.groupBy("season").agg(F.count(F.lit(1)).alias("games"),
                                       F.avg("is_draw").cast("double").alias("draw_rate"))


def season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games and draw rate per season of the game index."""
    return build_season_report(game_index(spark, data_dir))


PREDICTION_SCHEDULE_COLUMNS = ["game_id", "date", "home_team", "away_team", "game_datetime", "phase1_time",
                               "lineup_poll_start", "submission_deadline", "official_deadline"]


def with_deadlines(games: DataFrame) -> DataFrame:
    """Start timestamp and the deadlines derived from it: midnight, -90, -30 and -15 minutes."""
    ts = F.col("game_datetime")
    return games.withColumn("game_datetime", start_timestamp(F.col("date"), F.col("game_time"))).withColumns({
        "phase1_time": F.col("date").cast("timestamp_ntz"),
        "lineup_poll_start": minutes_before(ts, 90),
        "submission_deadline": minutes_before(ts, 30),
        "official_deadline": minutes_before(ts, 15),
    })


def build_prediction_schedule(games: DataFrame) -> DataFrame:
    """Indexed games with a parsable start time, with their deadlines."""
    timed = with_deadlines(games)
    return timed.where(F.col("game_datetime").isNotNull()).select(*PREDICTION_SCHEDULE_COLUMNS)


def unparsable_start_count(games: DataFrame) -> DataFrame:
    """One row: how many indexed games have no parsable start time (dropped from the schedule)."""
    return with_deadlines(games).agg(F.count_if(F.col("game_datetime").isNull()).alias("dropped_games"))


def prediction_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start timestamp and deadlines per indexed game; games without a start time dropped."""
    return build_prediction_schedule(game_index(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Lineups and roster

LINEUPS_FLAT_COLUMNS = ["game_id", "file_game_id", "team_code", "player_id", "player_name", "position",
                        "batting_order", "batting_order_num", "starting", "lineup_state", "bat_side",
                        "is_starting"]


def build_lineups_flat(entries: DataFrame, bat_side_codes: dict[str, str] | None = None) -> DataFrame:
    """One typed row per lineup entry; the record's ids fall back to the file stem and JSON key."""
    return entries.select(
        F.coalesce(F.col("s_no").cast("string"), F.col("file_game_id")).alias("game_id"),
        "file_game_id",
        F.coalesce(F.col("t_code").cast("string"), F.col("team_key")).alias("team_code"),
        F.col("p_no").cast("string").alias("player_id"),
        F.col("p_name").alias("player_name"),
        "position",
        F.col("battingOrder").alias("batting_order"),
        batting_order_number(F.col("battingOrder")).alias("batting_order_num"),
        "starting",
        F.col("lineupState").alias("lineup_state"),
        bat_side(F.col("p_bat"), bat_side_codes).alias("bat_side"),
        F.coalesce(F.col("starting") == F.lit("Y"), F.lit(False)).alias("is_starting"),
    )


def lineups_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat, typed lineup rows."""
    return build_lineups_flat(read_raw(spark, data_dir, "lineup_entries"))


def build_player_roster(snapshots: DataFrame) -> DataFrame:
    """One row per player: the entry of the earliest snapshot file (then entry key)."""
    recs = snapshots.where(F.col("p_no").isNotNull()).withColumn("player_id", F.col("p_no").cast("string"))
    first = first_by(recs, ["player_id"], ["file_stem", "entry_key"], ["name", "t_code", "pj_date"])
    return first.select("player_id", F.col("name").alias("player_name"),
                        F.col("t_code").cast("string").alias("team_code"), "pj_date")


def player_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player from the roster snapshots."""
    return build_player_roster(read_raw(spark, data_dir, "roster_snapshots"))


# ---------------------------------------------------------------------------------------------
# Player game logs

def player_id_of_file(file_name) -> F.Column:
    """Player id: the per-player file name up to the first underscore."""
    return F.substring_index(F.col(file_name) if isinstance(file_name, str) else file_name, "_", 1)


def newest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The whole row per key that comes last by ``order``.

    A ranking, unlike a ``max`` over whole rows, shuffles only the columns that are used later. The rows are dealt out by
    key first. Otherwise Spark ranks, and so sorts, each task's whole input once before the shuffle.
    """
    last_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    ranked = rows.repartition(*keys).withColumn("_rank", F.row_number().over(last_first))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def latest_entries(entries: DataFrame) -> DataFrame:
    """One row per (file_name, game_key): the latest fetch. Rows of one fetch are copies, and one of them stays."""
    return newest(entries, ["file_name", "game_key"], ["fetched_at"]).withColumn("player_id", player_id_of_file("file_name"))


BATTER_LOG_COLUMNS = ["game_id", "player_id", "team_code", *BATTING_COUNTS, *BATTING_RATES]
PITCHER_LOG_COLUMNS = ["game_id", "player_id", "team_code", "vs_team", "game_date", *PITCHING_COUNTS,
                       "IP", "outs", "IP_real", "ERA", "WHIP", "OPS"]


def batter_logs_from_latest(latest: DataFrame) -> DataFrame:
    """Batting lines: latest entries that carry a batting order."""
    rows = latest.where(F.col("battingOrder").isNotNull())
    return rows.select(F.col("game_key").alias("game_id"), "player_id",
                       F.col("t_code").cast("string").alias("team_code"), *BATTING_COUNTS, *BATTING_RATES)


def pitcher_logs_from_latest(latest: DataFrame) -> DataFrame:
    """Pitching lines: latest entries with IP, ERA or WHIP; innings as outs and real innings."""
    rows = latest.where(F.col("IP").isNotNull() | F.col("ERA").isNotNull() | F.col("WHIP").isNotNull())
    outs = innings_to_outs(F.col("IP"))
    return rows.select(
        F.col("game_key").alias("game_id"), "player_id",
        F.col("t_code").cast("string").alias("team_code"),
        F.col("vs_tCode").cast("string").alias("vs_team"),
        F.col("gameDate").alias("game_date"),
        *PITCHING_COUNTS, "IP",
        outs.alias("outs"), outs_to_innings(outs).alias("IP_real"),
        "ERA", "WHIP", "OPS",
    )


def batter_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed batting line per player and game."""
    return batter_logs_from_latest(latest_entries(read_raw(spark, data_dir, "player_day_entries")))


def pitcher_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pitching line per player and game."""
    return pitcher_logs_from_latest(latest_entries(read_raw(spark, data_dir, "player_day_entries")))


def starting_pitchers(lineups: DataFrame) -> DataFrame:
    """Distinct (game, team, player) of lineup rows that start at position 1."""
    return (lineups.where(F.col("is_starting") & (F.col("position") == 1))
            .select("game_id", "team_code", "player_id").distinct())


def label_pitcher_roles(pitchers: DataFrame, lineups: DataFrame) -> DataFrame:
    """Mark each pitching line starter (its game's lineup starts it) or bullpen (everyone else).

    The lineup decides, not the logged games-started count; a game without a lineup is all bullpen.
    """
    starters = starting_pitchers(lineups).withColumn("_is_sp", F.lit(1))
    joined = pitchers.join(starters, on=["game_id", "player_id", "team_code"], how="left")
    flag = F.coalesce(F.col("_is_sp"), F.lit(0))
    return joined.withColumns({
        "is_starter_actual": flag,
        "role_game": F.when(flag == 1, F.lit("starter")).otherwise(F.lit("bullpen")),
    }).select(*pitchers.columns, "is_starter_actual", "role_game")


def role_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pitching lines with their role label."""
    return label_pitcher_roles(pitcher_game_logs(spark, data_dir), lineups_flat(spark, data_dir))


def pitcher_role_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitching lines labelled starter or bullpen, with their keys and outs."""
    return role_split(spark, data_dir).select("game_id", "player_id", "team_code", "vs_team", "game_date",
                                              "outs", "is_starter_actual", "role_game")


def starter_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starters' lines, written once: histories read them several times."""
    return written_once(role_split(spark, data_dir).where(F.col("role_game") == "starter"), "starter-logs")


def bullpen_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relievers' lines, written once: histories and priors read them several times."""
    return written_once(role_split(spark, data_dir).where(F.col("role_game") == "bullpen"), "bullpen-logs")


def build_role_counts(roles: DataFrame) -> DataFrame:
    return roles.groupBy("role_game").agg(F.count(F.lit(1)).alias("rows"))


def role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pitching lines per role."""
    return build_role_counts(role_split(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the raw tables as views) that states each result directly;
# the tests compare the Spark jobs with it.

GAME_INDEX_SQL = """
WITH firsts AS (
  SELECT *, row_number() OVER (PARTITION BY s_no ORDER BY source_file, list_key, elem_pos) AS rn
  FROM game_schedule WHERE leagueType = 10100 AND s_no IS NOT NULL
), dated AS (
  SELECT *, CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) AS game_date
  FROM firsts WHERE rn = 1 AND homeScore IS NOT NULL AND awayScore IS NOT NULL
)
SELECT CAST(s_no AS VARCHAR) AS game_id, game_date AS date, CAST(year(game_date) AS INTEGER) AS season,
       state AS status, hm AS game_time, s_code AS Stadium_code, homeTeam AS home_team,
       awayTeam AS away_team, homeSP AS home_sp_id, awaySP AS away_sp_id, homeScore AS home_score,
       awayScore AS away_score, TRY_CAST(temperature AS DOUBLE) AS temperature,
       TRY_CAST(humidity AS DOUBLE) AS humidity, leagueType,
       CASE WHEN homeScore > awayScore THEN 1.0::DOUBLE WHEN homeScore < awayScore THEN 0.0::DOUBLE
            ELSE 0.5::DOUBLE END AS target_home_win,
       CASE WHEN homeScore = awayScore THEN 1 ELSE 0 END AS is_draw
FROM dated
"""

SEASON_REPORT_SQL = f"""
SELECT season, count(*) AS games, avg(is_draw)::DOUBLE AS draw_rate
FROM ({GAME_INDEX_SQL}) g GROUP BY season
"""

PREDICTION_SCHEDULE_SQL = f"""
WITH g AS (
  SELECT *, try_strptime(CAST(date AS VARCHAR) || ' ' || game_time, '%Y-%m-%d %H:%M') AS ts
  FROM ({GAME_INDEX_SQL}) gi
)
SELECT game_id, date, home_team, away_team, ts AS game_datetime, CAST(date AS TIMESTAMP) AS phase1_time,
       ts - INTERVAL 90 MINUTE AS lineup_poll_start, ts - INTERVAL 30 MINUTE AS submission_deadline,
       ts - INTERVAL 15 MINUTE AS official_deadline
FROM g WHERE ts IS NOT NULL
"""

LINEUPS_FLAT_SQL = """
SELECT coalesce(CAST(s_no AS VARCHAR), file_game_id) AS game_id, file_game_id,
       coalesce(CAST(t_code AS VARCHAR), team_key) AS team_code, CAST(p_no AS VARCHAR) AS player_id,
       p_name AS player_name, position, battingOrder AS batting_order,
       CASE WHEN battingOrder IN ('1','2','3','4','5','6','7','8','9') THEN CAST(battingOrder AS INTEGER) END
         AS batting_order_num,
       starting, lineupState AS lineup_state,
       CASE CAST(p_bat AS VARCHAR) WHEN '좌' THEN 'L' WHEN 'L' THEN 'L' WHEN '우' THEN 'R' WHEN 'R' THEN 'R'
         WHEN '양' THEN 'S' WHEN 'S' THEN 'S' END AS bat_side,
       coalesce(starting = 'Y', false) AS is_starting
FROM lineup_entries
"""

PLAYER_ROSTER_SQL = """
SELECT CAST(p_no AS VARCHAR) AS player_id, name AS player_name, CAST(t_code AS VARCHAR) AS team_code, pj_date
FROM (SELECT *, row_number() OVER (PARTITION BY p_no ORDER BY file_stem, entry_key) AS rn
      FROM roster_snapshots WHERE p_no IS NOT NULL) WHERE rn = 1
"""

LATEST_ENTRIES_SQL = """
SELECT * EXCLUDE (rn), split_part(file_name, '_', 1) AS player_id FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, game_key ORDER BY fetched_at DESC) AS rn
  FROM player_day_entries) WHERE rn = 1
"""

BATTER_GAME_LOGS_SQL = f"""
SELECT game_key AS game_id, player_id, CAST(t_code AS VARCHAR) AS team_code, PA, AB, H, HR, RBI, BB, SO, R,
       H2, H3, HBP, SB, CS, SF, AVG, OBP, SLG, OPS
FROM ({LATEST_ENTRIES_SQL}) e WHERE battingOrder IS NOT NULL
"""

PITCHER_GAME_LOGS_SQL = f"""
SELECT game_key AS game_id, player_id, CAST(t_code AS VARCHAR) AS team_code, CAST(vs_tCode AS VARCHAR) AS vs_team,
       gameDate AS game_date, G, GS, R, ER, TBF, H, HR, BB, SO, NP, IP,
       coalesce(CAST(3 * floor(IP) + round((IP - floor(IP)) * 10) AS INTEGER), 0) AS outs,
       coalesce(CAST(3 * floor(IP) + round((IP - floor(IP)) * 10) AS INTEGER), 0) / 3.0 AS IP_real,
       ERA, WHIP, OPS
FROM ({LATEST_ENTRIES_SQL}) e WHERE IP IS NOT NULL OR ERA IS NOT NULL OR WHIP IS NOT NULL
"""

ROLE_SPLIT_SQL = f"""
WITH sp AS (
  SELECT DISTINCT game_id, team_code, player_id FROM ({LINEUPS_FLAT_SQL}) l WHERE is_starting AND position = 1
)
SELECT p.*, CASE WHEN sp.player_id IS NOT NULL THEN 1 ELSE 0 END AS is_starter_actual,
       CASE WHEN sp.player_id IS NOT NULL THEN 'starter' ELSE 'bullpen' END AS role_game
FROM ({PITCHER_GAME_LOGS_SQL}) p LEFT JOIN sp
  ON p.game_id = sp.game_id AND p.player_id = sp.player_id AND p.team_code = sp.team_code
"""

PITCHER_ROLE_SPLIT_SQL = f"""
SELECT game_id, player_id, team_code, vs_team, game_date, outs, is_starter_actual, role_game
FROM ({ROLE_SPLIT_SQL}) r
"""

ROLE_COUNTS_SQL = f"SELECT role_game, count(*) AS rows FROM ({ROLE_SPLIT_SQL}) r GROUP BY role_game"
