"""Recent-form inputs of a game, home minus away: its starters' last starts, its batters' discipline at
the plate, and its teams' runs batted in. All count earlier games only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions.innings import outs_to_innings
from dugout.operators import history as H
from dugout.plans.base import batter_game_logs, game_index, lineups_flat, starter_logs
from dugout.plans.datasets import attach_sides
from dugout.plans.pregame import by_date, dated_logs
from dugout.sources.tables import written_once

RECENT_STARTS = 3
RBI_DAYS = 30
FIP_CONSTANT = 3.1


def with_differences(games: DataFrame, sides: DataFrame, values: Sequence[str]) -> DataFrame:
    """Per game the values of both sides and home minus away; ``sides`` has game_id, team_code and the values."""
    rows = attach_sides(games.select("game_id", "date", "home_team", "away_team"), [(sides, [(v, v) for v in values])])
    columns = [c for v in values for c in (F.col(f"home_{v}"), F.col(f"away_{v}"), (F.col(f"home_{v}") - F.col(f"away_{v}")).alias(f"{v}_diff"))]
    return rows.select("game_id", "date", "home_team", "away_team", *columns)


def build_starter_recent_form(starters: DataFrame) -> DataFrame:
    """Per start, innings per start and FIP over the pitcher's previous three starts."""
    rows = dated_logs(starters)
    rows = H.with_position(rows, ["player_id"], by_date(), H.day_block(F.col("game_date")), "_pos")
    sums = {f"_{c}": (RECENT_STARTS, F.sum(F.coalesce(c, F.lit(0)))) for c in ("outs", "HR", "BB", "SO")}
    rows = H.trailing(rows, ["player_id"], "_pos", {**sums, "_starts": (RECENT_STARTS, F.count(F.lit(1)))})
    innings = outs_to_innings(F.col("_outs"))
    fip = F.try_divide(13 * F.col("_HR") + 3 * F.col("_BB") - 2 * F.col("_SO"), innings) + FIP_CONSTANT
    return rows.select("game_id", "team_code", F.try_divide(innings, F.col("_starts")).alias("recent3_ip_per_start"),
                       F.when(F.col("_starts") > 0, fip).alias("recent3_fip"))


def starter_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game, both starters' innings per start and FIP over their previous three starts."""
    return with_differences(game_index(spark, data_dir), build_starter_recent_form(starter_logs(spark, data_dir)),
                            ["recent3_ip_per_start", "recent3_fip"])


def build_plate_discipline(games: DataFrame, lineups: DataFrame, batters: DataFrame) -> DataFrame:
    """Per game and team, walks and strikeouts per plate appearance in all earlier games of its starting batters.

    A starter's row comes before the logs of the same game, so a running total ends with the game before.
    """
    counts, dates = ["PA", "BB", "SO"], games.select("game_id", "date")
    starters = lineups.where(F.col("is_starting") & ~F.col("batting_order").eqNullSafe("P"))
    starters = starters.select("game_id", "team_code", "player_id").distinct().join(dates, "game_id")
    logs = batters.select("game_id", "player_id", *counts).join(dates, "game_id")
    rows = starters.withColumn("starts", F.lit(True)).unionByName(logs.withColumn("starts", F.lit(False)), allowMissingColumns=True)
    order = [F.col("date").asc_nulls_last(), F.col("game_id"), F.col("starts").desc()]
    rows = H.prior_totals(rows, ["player_id"], order, H.day_block(F.col("date")), {f"prior_{c}": F.col(c) for c in counts})
    sides = rows.where("starts").groupBy("game_id", "team_code").agg(*[F.sum(f"prior_{c}").alias(c) for c in counts])
    return sides.select("game_id", "team_code", F.try_divide("BB", "PA").alias("bb_rate"), F.try_divide("SO", "PA").alias("k_rate"))


def batter_plate_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game, both sides' walk and strikeout rates before the game."""
    games = game_index(spark, data_dir)
    logs = written_once(batter_game_logs(spark, data_dir).select("game_id", "player_id", "PA", "BB", "SO"), "batter-logs")
    sides = build_plate_discipline(games, lineups_flat(spark, data_dir), logs)
    return with_differences(games, sides, ["bb_rate", "k_rate"])


def build_recent_rbi(games: DataFrame, batters: DataFrame) -> DataFrame:
    """Per game and team, runs batted in over the 30 days before the game's date.

    Logs are summed per team and day first, so a team's window is as long as its calendar.
    """
    sides = games.where("date is not null").select("game_id", "date", F.explode(F.array("home_team", "away_team")).alias("team_code"))
    sides = sides.where("team_code is not null").distinct()
    logs = batters.select("game_id", "team_code", "RBI").join(games.select("game_id", "date"), "game_id").where("date is not null")
    days = (logs.select("team_code", "date", F.coalesce("RBI", F.lit(0)).alias("RBI"))
            .unionByName(sides.select("team_code", "date", F.lit(0).alias("RBI")))
            .groupBy("team_code", F.unix_date("date").alias("day")).agg(F.sum("RBI").alias("RBI")))
    before = Window.partitionBy("team_code").orderBy("day").rangeBetween(-RBI_DAYS, -1)
    days = days.withColumn("recent30_rbi", F.coalesce(F.sum("RBI").over(before), F.lit(0)))
    return (sides.withColumn("day", F.unix_date("date")).join(days, ["team_code", "day"])
            .select("game_id", "team_code", "recent30_rbi"))


def team_recent_rbi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game, both teams' runs batted in over the previous 30 days."""
    games = game_index(spark, data_dir)
    return with_differences(games, build_recent_rbi(games, batter_game_logs(spark, data_dir)), ["recent30_rbi"])
