"""Season priors: one season's rates, keyed to the following season.

Each prior is a grouped sum (Spark aggregates partially before the shuffle, so a club or pitcher
with many games costs no more than any other) followed by rate arithmetic. The output ``year``
is the season plus one, so a left join on (entity, year) attaches last season's figures and a
skipped season attaches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.dates import season_of_game_id
from dugout.functions.rates import batting_rates, pitching_rates
from dugout.plans.base import (BATTER_GAME_LOGS_SQL, ROLE_SPLIT_SQL, batter_game_logs, bullpen_logs,
                               starter_logs)

PITCHING_SUMS = ["outs", "H", "BB", "HR", "SO", "ER"]
BATTING_SUMS = ["PA", "AB", "H", "H2", "H3", "HR", "BB", "SO", "HBP", "SF", "R"]


def summed(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Grouped sums with NULL counted as 0 (an all-NULL group sums to 0); NULL keys dropped."""
    rows = df
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols])


def pitching_rate_columns(totals: DataFrame) -> dict[str, F.Column]:
    ip = F.col("outs") / F.lit(3.0)
    return pitching_rates(ip, F.col("ER"), F.col("H"), F.col("BB"), F.col("HR"), F.col("SO"))


def batting_rate_columns(prefix: str = "") -> dict[str, F.Column]:
    """Batting rates of summed counts, whose column names may have a prefix."""
    c = lambda name: F.col(prefix + name)
    return batting_rates(c("PA"), c("AB"), c("H"), c("H2"), c("H3"), c("HR"), c("BB"), c("SO"), c("HBP"),
                         c("SF"), c("R"))


def with_season(df: DataFrame) -> DataFrame:
    return df.withColumn("year", season_of_game_id(F.col("game_id")))


def build_pitcher_season_prior(starters: DataFrame) -> DataFrame:
    """Per starting pitcher and season: FIP, ERA, WHIP, K/BB and innings, keyed to the next season."""
    totals = summed(with_season(starters), ["player_id", "year"], PITCHING_SUMS)
    r = pitching_rate_columns(totals)
    return totals.select(
        "player_id", (F.col("year") + 1).alias("year"),
        r["fip"].alias("prev_fip"), r["era"].alias("prev_era"), r["whip"].alias("prev_whip"),
        r["kbb"].alias("prev_kbb"), (F.col("outs") / F.lit(3.0)).alias("prev_ip_total"))


def build_bullpen_season_prior(bullpen: DataFrame) -> DataFrame:
    """Per team and season: relief ERA, WHIP, HR/9, K/BB and pressure index, keyed to the next season."""
    totals = summed(with_season(bullpen), ["team_code", "year"], PITCHING_SUMS)
    r = pitching_rate_columns(totals)
    return totals.select(
        "team_code", (F.col("year") + 1).alias("year"),
        *[r[m].alias(f"prev_bullpen_{m}") for m in ("era", "whip", "hr9", "kbb", "ops")])


def build_batting_season_prior(batters: DataFrame) -> DataFrame:
    """Per team and season: AVG, OPS, ISO, BB/K and run rate, keyed to the next season."""
    totals = summed(with_season(batters), ["team_code", "year"], BATTING_SUMS)
    r = batting_rate_columns()
    return totals.select(
        "team_code", (F.col("year") + 1).alias("year"),
        *[r[m].alias(f"prev_team_{m}") for m in ("avg", "ops", "isop", "bb_k", "run_rate")])


def pitcher_season_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting pitchers' season rates as next season's prior."""
    return build_pitcher_season_prior(starter_logs(spark, data_dir))


def bullpen_season_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams' relief rates as next season's prior."""
    return build_bullpen_season_prior(bullpen_logs(spark, data_dir))


def batting_season_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams' batting rates as next season's prior."""
    return build_batting_season_prior(batter_game_logs(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.


def pitching_rates_sql(outs: str, er: str, h: str, bb: str, hr: str, so: str) -> dict[str, str]:
    ip = f"nullif({outs} / 3.0, 0)"
    return {
        "era": f"9.0 * {er} / {ip}",
        "whip": f"({h} + {bb}) / {ip}",
        "kbb": f"{so} / nullif({bb}, 0)::DOUBLE",
        "hr9": f"9.0 * {hr} / {ip}",
        "fip": f"(13 * {hr} + 3 * {bb} - 2 * {so}) / {ip} + 3.1",
        "ops": f"100.0 * ({h} + {bb} + {hr}) / {ip}",
    }


def batting_rates_sql(p: str = "") -> dict[str, str]:
    c = {n: f"{p}{n}" for n in BATTING_SUMS}
    avg = f"{c['H']} / nullif({c['AB']}, 0)::DOUBLE"
    obp = f"({c['H']} + {c['BB']} + {c['HBP']}) / nullif({c['AB']} + {c['BB']} + {c['HBP']} + {c['SF']}, 0)::DOUBLE"
    slg = f"({c['H']} + {c['H2']} + 2 * {c['H3']} + 3 * {c['HR']}) / nullif({c['AB']}, 0)::DOUBLE"
    return {"avg": avg, "ops": f"({obp}) + ({slg})", "isop": f"({slg}) - ({avg})",
            "bb_k": f"{c['BB']} / nullif({c['SO']}, 0)::DOUBLE", "run_rate": f"{c['R']} / nullif({c['PA']}, 0)::DOUBLE"}


def _sums_sql(cols: list[str]) -> str:
    return ", ".join(f"coalesce(sum({c}), 0) AS {c}" for c in cols)


_P = pitching_rates_sql("outs", "ER", "H", "BB", "HR", "SO")

PITCHER_SEASON_PRIOR_SQL = f"""
SELECT player_id, year + 1 AS year, {_P['fip']} AS prev_fip, {_P['era']} AS prev_era, {_P['whip']} AS prev_whip,
       {_P['kbb']} AS prev_kbb, outs / 3.0 AS prev_ip_total
FROM (SELECT player_id, CAST(substr(game_id, 1, 4) AS INTEGER) AS year, {_sums_sql(PITCHING_SUMS)}
      FROM ({ROLE_SPLIT_SQL}) r WHERE role_game = 'starter' AND player_id IS NOT NULL
        AND TRY_CAST(substr(game_id, 1, 4) AS INTEGER) IS NOT NULL
      GROUP BY 1, 2) t
"""

BULLPEN_SEASON_PRIOR_SQL = f"""
SELECT team_code, year + 1 AS year, {_P['era']} AS prev_bullpen_era, {_P['whip']} AS prev_bullpen_whip,
       {_P['hr9']} AS prev_bullpen_hr9, {_P['kbb']} AS prev_bullpen_kbb, {_P['ops']} AS prev_bullpen_ops
FROM (SELECT team_code, CAST(substr(game_id, 1, 4) AS INTEGER) AS year, {_sums_sql(PITCHING_SUMS)}
      FROM ({ROLE_SPLIT_SQL}) r WHERE role_game = 'bullpen' AND team_code IS NOT NULL
        AND TRY_CAST(substr(game_id, 1, 4) AS INTEGER) IS NOT NULL
      GROUP BY 1, 2) t
"""

_B = batting_rates_sql()

BATTING_SEASON_PRIOR_SQL = f"""
SELECT team_code, year + 1 AS year, {_B['avg']} AS prev_team_avg, {_B['ops']} AS prev_team_ops,
       {_B['isop']} AS prev_team_isop, {_B['bb_k']} AS prev_team_bb_k, {_B['run_rate']} AS prev_team_run_rate
FROM (SELECT team_code, CAST(substr(game_id, 1, 4) AS INTEGER) AS year, {_sums_sql(BATTING_SUMS)}
      FROM ({BATTER_GAME_LOGS_SQL}) b WHERE team_code IS NOT NULL
        AND TRY_CAST(substr(game_id, 1, 4) AS INTEGER) IS NOT NULL
      GROUP BY 1, 2) t
"""
