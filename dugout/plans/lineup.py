"""Features known once lineups are published, built on one shared batter history.

* ``batter_prior_baseline``: per batter and game, career figures from earlier games only
  (games, plate appearances, mean OPS and ISO, and those means shrunk toward the league).
* ``lineup_features``: starting batters' shrunk OPS and ISO weighted by batting order, summed.
* ``order_fit_features`` / ``position_fit_features``: how much better starters have hit in their
  current batting-order role or fielding position than overall, averaged per team.
* ``battery_features``: the starting pitcher and catcher pair's earlier games together and their
  shrunk ERA and WHIP against the pitcher's own baseline.
* ``lineup_log_reconciliation``: starters without a game log (they fall back to defaults).

Every history is prior-only and split into day blocks (``dugout.operators.history``), so a
player or pair with a very long record is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.lineup_codes import order_role, order_weight
from dugout.functions.shrinkage import fit_score, shrink_to_baseline, shrink_to_mean
from dugout.operators import history as H
from dugout.plans.base import (BATTER_GAME_LOGS_SQL, GAME_INDEX_SQL, LINEUPS_FLAT_SQL, ROLE_SPLIT_SQL,
                               batter_game_logs, build_game_index, build_lineups_flat, latest_entries,
                               label_pitcher_roles, lineups_flat, pitcher_logs_from_latest, player_id_of_file)
from dugout.plans.pregame import STARTER_FEATURES_SQL, build_starter_features
from dugout.plans.priors import build_pitcher_season_prior
from dugout.sources.tables import read_raw, written_once

# League means the career figures are shrunk toward, and the weight (plate appearances) of that prior.
LEAGUE_OPS = 0.740
LEAGUE_ISO = 0.140
LEAGUE_PRIOR_PA = 50
# Values of a starter without a logged game (a debut or a missing log line).
DEFAULT_OPS = 0.700
DEFAULT_ISO = 0.120
# A batter's overall figures need this many earlier games.
MIN_OVERALL_GAMES = 5
# Role fit: sample needed before any credit, and sample at full credit (plate appearances).
ORDER_FIT_MIN_PA, ORDER_FIT_FULL_PA = 15, 50
# Position fit: the same in games.
POSITION_FIT_MIN_GAMES, POSITION_FIT_FULL_GAMES = 8, 20
# Battery: weight (games) of the pitcher's baseline, and games that make a pair reliable.
BATTERY_PRIOR_GAMES = 3
BATTERY_RELIABLE_GAMES = 5


def _by_date() -> list:
    return [F.col("date").asc_nulls_last(), F.col("game_id").asc_nulls_last()]


def build_batter_history(batters: DataFrame, games: DataFrame) -> DataFrame:
    """Per batting line: the batter's career figures before that game, plus the game's own line.

    Columns added: date, prior_games, prior_pa, prior_ops_mean / prior_iso_mean (with the number
    of earlier non-null values in ``*_n``), shrunk_ops, shrunk_iso and the line's own iso.
    ``prior_pa`` is the running plate-appearance total through the previous game, and 0 when that
    game's plate appearances are missing.
    """
    rows = batters.join(games.select("game_id", "date"), on="game_id", how="left")
    rows = rows.withColumn("iso", F.col("SLG") - F.col("AVG"))
    order, block = _by_date(), H.day_block(F.col("date"))
    rows = H.prior_totals(rows, ["player_id"], order, block, {
        "prior_games": F.lit(1), "_pa_sum": F.col("PA"),
        "_ops_s": F.col("OPS"), "prior_ops_n": F.when(F.col("OPS").isNotNull(), F.lit(1)).otherwise(F.lit(0)),
        "_iso_s": F.col("iso"), "prior_iso_n": F.when(F.col("iso").isNotNull(), F.lit(1)).otherwise(F.lit(0)),
    })
    rows = H.trailing(rows, ["player_id"], "prior_games", {"_prev_pa_known": (1, F.count("PA"))})
    pa = F.when(F.col("_prev_pa_known") == 1, F.col("_pa_sum")).otherwise(F.lit(0))
    rows = rows.withColumns({
        "prior_games": F.col("prior_games").cast("int"),
        "prior_pa": F.when(F.col("player_id").isNotNull(), pa).cast("long"),
        "prior_ops_mean": F.when(F.col("prior_ops_n") > 0, F.col("_ops_s") / F.col("prior_ops_n")),
        "prior_iso_mean": F.when(F.col("prior_iso_n") > 0, F.col("_iso_s") / F.col("prior_iso_n")),
    })
    rows = rows.withColumns({
        "shrunk_ops": shrink_to_mean(F.col("prior_ops_mean"), F.col("prior_pa"), LEAGUE_OPS, LEAGUE_PRIOR_PA),
        "shrunk_iso": shrink_to_mean(F.col("prior_iso_mean"), F.col("prior_pa"), LEAGUE_ISO, LEAGUE_PRIOR_PA),
    })
    return rows.drop("_pa_sum", "_ops_s", "_iso_s", "_prev_pa_known")


BASELINE_COLUMNS = ["game_id", "player_id", "date", "prior_games", "prior_pa", "prior_ops_mean", "prior_iso_mean",
                    "shrunk_ops", "shrunk_iso"]


# What a batter's history takes from a batting line.
HISTORY_INPUTS = ["game_id", "player_id", "PA", "OPS", "SLG", "AVG"]


def _batter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    games = build_game_index(read_raw(spark, data_dir, "game_schedule"))
    return build_batter_history(written_once(batter_game_logs(spark, data_dir).select(*HISTORY_INPUTS), "batter-logs"), games)


def batter_prior_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batter and game, career figures from earlier games only."""
    return _batter_history(spark, data_dir).select(*BASELINE_COLUMNS)


# ---------------------------------------------------------------------------------------------

def build_lineup_features(lineups: DataFrame, history: DataFrame) -> DataFrame:
    """Per game and team: sum over starting batters of shrunk OPS / ISO times batting-order weight."""
    return lineup_strength(starter_lines(lineups, history))


def lineup_strength(lines: DataFrame) -> DataFrame:
    """:func:`build_lineup_features` from :func:`starter_lines`."""
    rows = lines.where(~F.col("batting_order").eqNullSafe("P"))
    w = order_weight(F.col("batting_order_num"))
    return rows.groupBy("game_id", "team_code").agg(
        F.sum(F.coalesce(F.col("shrunk_ops"), F.lit(DEFAULT_OPS)) * w).alias("lineup_weighted_ops"),
        F.sum(F.coalesce(F.col("shrunk_iso"), F.lit(DEFAULT_ISO)) * w).alias("lineup_weighted_isop"))


def lineup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game and team, batting-order-weighted shrunk OPS and ISO of the starters."""
    return build_lineup_features(lineups_flat(spark, data_dir), _batter_history(spark, data_dir))


def starter_lines(lineups: DataFrame, history: DataFrame) -> DataFrame:
    """Starting lineup rows with their game's batting line, date and career figures, the shared input of lineup and fit features."""
    starters = lineups.where(F.col("is_starting")).select(
        "game_id", "team_code", "player_id", "position", "batting_order", "batting_order_num", *H.trial_columns(lineups))
    overall = {
        "overall_ops": F.when(F.col("prior_ops_n") >= MIN_OVERALL_GAMES, F.col("prior_ops_mean")),
        "overall_iso": F.when(F.col("prior_iso_n") >= MIN_OVERALL_GAMES, F.col("prior_iso_mean")),
    }
    hist = history.select("game_id", "player_id", "date", "PA", "OPS", "iso", "shrunk_ops", "shrunk_iso", *[v.alias(k) for k, v in overall.items()])
    return starters.join(hist, on=["game_id", "player_id"], how="left")


def _team_fit(rows: DataFrame, names: tuple[str, str]) -> DataFrame:
    return rows.groupBy("game_id", "team_code").agg(F.avg("fit_ops").alias(names[0]), F.avg("fit_iso").alias(names[1]))


def build_order_fit_features(lineups: DataFrame, history: DataFrame) -> DataFrame:
    """Per game and team: mean over starters of (role split - overall) scaled by the role sample."""
    return order_fit(starter_lines(lineups, history))


def order_fit(lines: DataFrame) -> DataFrame:
    """:func:`build_order_fit_features` from :func:`starter_lines`."""
    rows = lines.withColumn("role", order_role(F.col("batting_order_num")))
    rows = rows.where(F.col("role") != "Other")
    keys, order, block = ["player_id", "role"], _by_date(), H.day_block(F.col("date"))
    rows = H.prior_means(rows, keys, order, block, {"split_ops": F.col("OPS"), "split_iso": F.col("iso")},
                         totals={"_n_pa": F.col("PA")})
    rows = rows.withColumns({
        "fit_ops": fit_score(F.col("split_ops"), F.col("overall_ops"), F.col("_n_pa"), ORDER_FIT_MIN_PA, ORDER_FIT_FULL_PA),
        "fit_iso": fit_score(F.col("split_iso"), F.col("overall_iso"), F.col("_n_pa"), ORDER_FIT_MIN_PA, ORDER_FIT_FULL_PA),
    })
    return _team_fit(rows, ("team_order_fit_ops_score", "team_order_fit_isop_score"))


def _starter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_once(starter_lines(lineups_flat(spark, data_dir), _batter_history(spark, data_dir)), "starter-lines")


def order_fit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game and team, batting-order role fit of the starters."""
    return order_fit(_starter_lines(spark, data_dir))


def build_position_fit_features(lineups: DataFrame, history: DataFrame) -> DataFrame:
    """Per game and team: mean over non-pitcher starters of (position split - overall) scaled by games."""
    return position_fit(starter_lines(lineups, history))


def position_fit(lines: DataFrame) -> DataFrame:
    """:func:`build_position_fit_features` from :func:`starter_lines`."""
    rows = lines.where(~F.col("position").eqNullSafe(1))
    keys, order, block = ["player_id", "position"], _by_date(), H.day_block(F.col("date"))
    rows = H.prior_means(rows, keys, order, block, {"split_ops": F.col("OPS"), "split_iso": F.col("iso")},
                         totals={"_n_games": F.lit(1)})
    n = F.col("_n_games")
    rows = rows.withColumns({
        "fit_ops": fit_score(F.col("split_ops"), F.col("overall_ops"), n, POSITION_FIT_MIN_GAMES, POSITION_FIT_FULL_GAMES),
        "fit_iso": fit_score(F.col("split_iso"), F.col("overall_iso"), n, POSITION_FIT_MIN_GAMES, POSITION_FIT_FULL_GAMES),
    })
    return _team_fit(rows, ("team_position_fit_ops_score", "team_position_fit_isop_score"))


def position_fit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game and team, fielding-position fit of the starters."""
    return position_fit(_starter_lines(spark, data_dir))


# ---------------------------------------------------------------------------------------------

BATTERY_COLUMNS = ["game_id", "team_code", "sp_id", "catcher_id", "battery_games_together", "battery_avg_era",
                   "battery_avg_whip", "battery_synergy_era", "is_battery_reliable"]


def build_battery_features(lineups: DataFrame, starters: DataFrame, starter_feats: DataFrame,
                           games: DataFrame) -> DataFrame:
    """Per game and team: the starting battery's history together, shrunk to the pitcher's baseline."""
    starting = lineups.where(F.col("is_starting"))
    sp = starting.where(F.col("position") == 1).select("game_id", "team_code", F.col("player_id").alias("sp_id"), *H.trial_columns(lineups))
    catchers = starting.where(F.col("position") == 2).select("game_id", "team_code",
                                                             F.col("player_id").alias("catcher_id"))
    pairs = sp.join(catchers, on=["game_id", "team_code"], how="inner")
    pairs = pairs.join(games.select("game_id", "date"), on="game_id", how="left")
    raw = starters.select("game_id", F.col("player_id").alias("sp_id"), F.col("ERA").alias("raw_era"),
                          F.col("WHIP").alias("raw_whip"))
    base = starter_feats.select("game_id", F.col("player_id").alias("sp_id"),
                                F.col("sp_weighted_era").alias("base_era"), F.col("sp_weighted_whip").alias("base_whip"))
    rows = pairs.join(raw, on=["game_id", "sp_id"], how="left").join(base, on=["game_id", "sp_id"], how="left")
    keys, order, block = ["sp_id", "catcher_id"], _by_date(), H.day_block(F.col("date"))
    rows = H.prior_means(rows, keys, order, block, {"avg_era": F.col("raw_era"), "avg_whip": F.col("raw_whip")},
                         totals={"_n": F.lit(1)})
    n = F.col("_n")
    rows = rows.withColumns({
        "battery_games_together": n.cast("int"),
        "battery_avg_era": shrink_to_baseline(F.col("avg_era"), F.col("base_era"), n, BATTERY_PRIOR_GAMES),
        "battery_avg_whip": shrink_to_baseline(F.col("avg_whip"), F.col("base_whip"), n, BATTERY_PRIOR_GAMES),
        "is_battery_reliable": F.when(n >= BATTERY_RELIABLE_GAMES, F.lit(1)).otherwise(F.lit(0)),
    })
    rows = rows.withColumn("battery_synergy_era", F.col("battery_avg_era") - F.col("base_era"))
    return rows.select(*BATTERY_COLUMNS)


def battery_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Lineups, starter logs, starter features and game index, from one parse of the raw tables."""
    lineups = build_lineups_flat(read_raw(spark, data_dir, "lineup_entries"))
    pitchers = pitcher_logs_from_latest(latest_entries(read_raw(spark, data_dir, "player_day_entries")))
    starters = written_once(label_pitcher_roles(pitchers, lineups).where(F.col("role_game") == "starter"), "starter-logs")
    feats = build_starter_features(starters, build_pitcher_season_prior(starters))
    games = build_game_index(read_raw(spark, data_dir, "game_schedule"))
    return lineups, starters, feats, games


def battery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game and team, the starting battery's shrunk history together."""
    return build_battery_features(*battery_inputs(spark, data_dir))


# ---------------------------------------------------------------------------------------------

def build_lineup_log_reconciliation(lineups: DataFrame, entries: DataFrame) -> DataFrame:
    """Per game and team with starters: distinct starters, and how many of them have no log entry."""
    logged = entries.select(F.col("game_key").alias("game_id"), player_id_of_file("file_name").alias("player_id")) \
        .where(F.col("game_id").isNotNull() & F.col("player_id").isNotNull()) \
        .groupBy("game_id", "player_id").agg(F.lit(1).alias("_logged"))
    starters = lineups.where(F.col("is_starting")).select("game_id", "team_code", "player_id")
    rows = starters.join(logged, on=["game_id", "player_id"], how="left")
    return rows.groupBy("game_id", "team_code").agg(
        F.count_distinct("player_id").alias("starters"),
        F.count_distinct(F.when(F.col("_logged").isNull(), F.col("player_id"))).alias("unlogged"))


def lineup_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game and team, starters in the lineup without a game log entry."""
    return build_lineup_log_reconciliation(lineups_flat(spark, data_dir),
                                           read_raw(spark, data_dir, "player_day_entries"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

BATTER_HISTORY_SQL = f"""
WITH b AS (
  SELECT l.*, g.date, l.SLG - l.AVG AS iso
  FROM ({BATTER_GAME_LOGS_SQL}) l LEFT JOIN (SELECT game_id, date FROM ({GAME_INDEX_SQL}) gi) g ON l.game_id = g.game_id
), w AS (
  SELECT *, CAST(row_number() OVER pw - 1 AS INTEGER) AS prior_games, coalesce(sum(PA) OVER pe, 0) AS pa_sum,
         lag(PA) OVER pw AS prev_pa, avg(OPS) OVER pe AS prior_ops_mean, count(OPS) OVER pe AS prior_ops_n,
         avg(iso) OVER pe AS prior_iso_mean, count(iso) OVER pe AS prior_iso_n
  FROM b
  WINDOW pw AS (PARTITION BY player_id ORDER BY date NULLS LAST, game_id),
         pe AS (PARTITION BY player_id ORDER BY date NULLS LAST, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), p AS (
  SELECT *, CAST(CASE WHEN prev_pa IS NULL THEN 0 ELSE pa_sum END AS BIGINT) AS prior_pa FROM w
)
SELECT *, (prior_ops_mean * prior_pa + {LEAGUE_OPS} * {LEAGUE_PRIOR_PA}) / (prior_pa + {LEAGUE_PRIOR_PA}.0) AS shrunk_ops,
       (prior_iso_mean * prior_pa + {LEAGUE_ISO} * {LEAGUE_PRIOR_PA}) / (prior_pa + {LEAGUE_PRIOR_PA}.0) AS shrunk_iso
FROM p
"""

BATTER_PRIOR_BASELINE_SQL = f"SELECT {', '.join(BASELINE_COLUMNS)} FROM ({BATTER_HISTORY_SQL}) h"

_WEIGHT_SQL = ("CASE batting_order_num WHEN 1 THEN 1.10 WHEN 2 THEN 1.12 WHEN 3 THEN 1.15 WHEN 4 THEN 1.10 "
               "WHEN 5 THEN 1.05 WHEN 6 THEN 1.00 WHEN 7 THEN 0.95 WHEN 8 THEN 0.90 WHEN 9 THEN 0.85 ELSE 1.0 END::DOUBLE")

LINEUP_FEATURES_SQL = f"""
SELECT l.game_id, l.team_code,
       sum(coalesce(h.shrunk_ops, {DEFAULT_OPS}) * {_WEIGHT_SQL}) AS lineup_weighted_ops,
       sum(coalesce(h.shrunk_iso, {DEFAULT_ISO}) * {_WEIGHT_SQL}) AS lineup_weighted_isop
FROM ({LINEUPS_FLAT_SQL}) l LEFT JOIN ({BATTER_HISTORY_SQL}) h ON l.game_id = h.game_id AND l.player_id = h.player_id
WHERE l.is_starting AND l.batting_order IS DISTINCT FROM 'P'
GROUP BY 1, 2
"""

_STARTERS_WITH_LOGS_SQL = f"""
SELECT l.game_id, l.team_code, l.player_id, l.position, l.batting_order_num, h.date, h.PA, h.OPS, h.iso,
       CASE WHEN h.prior_ops_n >= {MIN_OVERALL_GAMES} THEN h.prior_ops_mean END AS overall_ops,
       CASE WHEN h.prior_iso_n >= {MIN_OVERALL_GAMES} THEN h.prior_iso_mean END AS overall_iso
FROM ({LINEUPS_FLAT_SQL}) l LEFT JOIN ({BATTER_HISTORY_SQL}) h ON l.game_id = h.game_id AND l.player_id = h.player_id
WHERE l.is_starting
"""


def _fit_sql(split: str, overall: str, n: str, key_null: str, min_n: int, full_n: int) -> str:
    return (f"CASE WHEN {key_null} OR {n} IS NULL OR {n} < {min_n} OR {split} IS NULL OR {overall} IS NULL THEN 0.0 "
            f"ELSE ({split} - {overall}) * least({n} / {float(full_n)}, 1.0) END")


ORDER_FIT_FEATURES_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN batting_order_num <= 2 THEN 'TableSetter' WHEN batting_order_num <= 5 THEN 'Cleanup'
                 ELSE 'Lower' END AS role
  FROM ({_STARTERS_WITH_LOGS_SQL}) s WHERE batting_order_num BETWEEN 1 AND 9
), w AS (
  SELECT *, coalesce(sum(PA) OVER pe, 0) AS n, avg(OPS) OVER pe AS split_ops, avg(iso) OVER pe AS split_iso
  FROM r WINDOW pe AS (PARTITION BY player_id, role ORDER BY date NULLS LAST, game_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT game_id, team_code,
       avg({_fit_sql('split_ops', 'overall_ops', 'n', 'player_id IS NULL', ORDER_FIT_MIN_PA, ORDER_FIT_FULL_PA)})
         AS team_order_fit_ops_score,
       avg({_fit_sql('split_iso', 'overall_iso', 'n', 'player_id IS NULL', ORDER_FIT_MIN_PA, ORDER_FIT_FULL_PA)})
         AS team_order_fit_isop_score
FROM w GROUP BY 1, 2
"""

POSITION_FIT_FEATURES_SQL = f"""
WITH w AS (
  SELECT *, count(*) OVER pe AS n, avg(OPS) OVER pe AS split_ops, avg(iso) OVER pe AS split_iso
  FROM ({_STARTERS_WITH_LOGS_SQL}) s WHERE position IS DISTINCT FROM 1
  WINDOW pe AS (PARTITION BY player_id, position ORDER BY date NULLS LAST, game_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT game_id, team_code,
       avg({_fit_sql('split_ops', 'overall_ops', 'n', '(player_id IS NULL OR position IS NULL)',
                     POSITION_FIT_MIN_GAMES, POSITION_FIT_FULL_GAMES)}) AS team_position_fit_ops_score,
       avg({_fit_sql('split_iso', 'overall_iso', 'n', '(player_id IS NULL OR position IS NULL)',
                     POSITION_FIT_MIN_GAMES, POSITION_FIT_FULL_GAMES)}) AS team_position_fit_isop_score
FROM w GROUP BY 1, 2
"""


def _shrink_sql(avg: str, base: str) -> str:
    return (f"CASE WHEN {base} IS NULL THEN NULL WHEN n = 0 OR {avg} IS NULL THEN {base} "
            f"ELSE ({avg} * n + {base} * {BATTERY_PRIOR_GAMES}) / (n + {BATTERY_PRIOR_GAMES}.0) END")


BATTERY_FEATURES_SQL = f"""
WITH l AS ({LINEUPS_FLAT_SQL}),
p AS (
  SELECT a.game_id, a.team_code, a.player_id AS sp_id, b.player_id AS catcher_id
  FROM l a JOIN l b ON a.game_id = b.game_id AND a.team_code = b.team_code
  WHERE a.is_starting AND a.position = 1 AND b.is_starting AND b.position = 2
), j AS (
  SELECT p.*, g.date, st.ERA AS raw_era, st.WHIP AS raw_whip, sf.sp_weighted_era AS base_era,
         sf.sp_weighted_whip AS base_whip
  FROM p LEFT JOIN (SELECT game_id, date FROM ({GAME_INDEX_SQL}) gi) g ON p.game_id = g.game_id
  LEFT JOIN (SELECT game_id, player_id, ERA, WHIP FROM ({ROLE_SPLIT_SQL}) r WHERE role_game = 'starter') st
    ON p.game_id = st.game_id AND p.sp_id = st.player_id
  LEFT JOIN ({STARTER_FEATURES_SQL}) sf ON p.game_id = sf.game_id AND p.sp_id = sf.player_id
), w AS (
  SELECT *,
    CASE WHEN sp_id IS NULL OR catcher_id IS NULL THEN NULL ELSE count(*) OVER pe END AS n,
    CASE WHEN sp_id IS NULL OR catcher_id IS NULL THEN NULL ELSE avg(raw_era) OVER pe END AS avg_era,
    CASE WHEN sp_id IS NULL OR catcher_id IS NULL THEN NULL ELSE avg(raw_whip) OVER pe END AS avg_whip
  FROM j WINDOW pe AS (PARTITION BY sp_id, catcher_id ORDER BY date NULLS LAST, game_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), s AS (
  SELECT *, {_shrink_sql('avg_era', 'base_era')} AS battery_avg_era, {_shrink_sql('avg_whip', 'base_whip')} AS battery_avg_whip
  FROM w
)
SELECT game_id, team_code, sp_id, catcher_id, CAST(n AS INTEGER) AS battery_games_together, battery_avg_era,
       battery_avg_whip, battery_avg_era - base_era AS battery_synergy_era,
       CASE WHEN n >= {BATTERY_RELIABLE_GAMES} THEN 1 ELSE 0 END AS is_battery_reliable
FROM s
"""

LINEUP_LOG_RECONCILIATION_SQL = f"""
WITH logged AS (
  SELECT DISTINCT game_key AS game_id, split_part(file_name, '_', 1) AS player_id FROM player_day_entries
)
SELECT l.game_id, l.team_code, count(DISTINCT l.player_id) AS starters,
       count(DISTINCT CASE WHEN lg.player_id IS NULL THEN l.player_id END) AS unlogged
FROM ({LINEUPS_FLAT_SQL}) l LEFT JOIN logged lg ON l.game_id = lg.game_id AND l.player_id = lg.player_id
WHERE l.is_starting GROUP BY 1, 2
"""
