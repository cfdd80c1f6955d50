"""Home-versus-away pairing.

A game row becomes two team rows (the long form) so that team histories can be computed with
one set of windows; per-team values are then paired back into one row per game with
``home_`` / ``away_`` prefixes and home-minus-away differences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.operators.conform import STADIUM_ALIASES, first_present


def to_team_rows(games: DataFrame, keep: Sequence[str] = ("game_id", "date")) -> DataFrame:
    """One row per game and side: team, opponent, park, runs for and against, home flag.

    The park is the first column present among :data:`~dugout.operators.conform.STADIUM_ALIASES`.
    A single scan with ``inline`` of a two-element array; ``win`` is 1 only when the team
    scored more (a draw is 0 for both sides).
    """
    sides = F.array(
        F.struct(F.col("home_team").alias("team_code"), F.col("away_team").alias("opp_team"),
                 F.lit(True).alias("is_home"), F.col("home_score").alias("runs_for"),
                 F.col("away_score").alias("runs_against")),
        F.struct(F.col("away_team").alias("team_code"), F.col("home_team").alias("opp_team"),
                 F.lit(False).alias("is_home"), F.col("away_score").alias("runs_for"),
                 F.col("home_score").alias("runs_against")),
    )
    park = first_present(games, STADIUM_ALIASES, "park column")
    rows = games.select(*keep, F.col(park).alias("stadium_code"), F.inline(sides))
    return rows.withColumn("win", F.when(F.col("runs_for") > F.col("runs_against"), F.lit(1)).otherwise(F.lit(0)))


def pair_sides(team_rows: DataFrame, game_keys: Sequence[str], values: Sequence[str],
               diffs: Sequence[str] | None = None, side_flag: str = "is_home") -> DataFrame:
    """Pivot two team rows per game back to one row: ``home_<v>``, ``away_<v>`` and ``<v>_diff``.

    One aggregation by the game keys (a single shuffle); ``diffs`` names the values that get a
    home-minus-away difference (all of them by default), NULL when either side is NULL.
    """
    home, away = F.col(side_flag), ~F.col(side_flag)
    aggs = []
    for v in values:
        aggs.append(F.max(F.when(home, F.col(v))).alias(f"home_{v}"))
        aggs.append(F.max(F.when(away, F.col(v))).alias(f"away_{v}"))
    paired = team_rows.groupBy(*game_keys).agg(*aggs)
    return paired.withColumns({f"{v}_diff": F.col(f"home_{v}") - F.col(f"away_{v}")
                               for v in (values if diffs is None else diffs)})


def join_side(games: DataFrame, features: DataFrame, side: str, team_col: str, cols: Sequence[str],
              game_key: str = "game_id", feature_team: str = "team_code") -> DataFrame:
    """Left join a (game, team) feature table to one side of each game, prefixing its columns."""
    picked = features.select(F.col(game_key).alias("_j_game"), F.col(feature_team).alias("_j_team"),
                             *[F.col(c).alias(f"{side}_{c}") for c in cols])
    cond = (F.col(game_key) == F.col("_j_game")) & (F.col(team_col) == F.col("_j_team"))
    return games.join(picked, cond, "left").drop("_j_game", "_j_team")


def home_minus_away(df: DataFrame, cols: Sequence[str], suffix: str = "_diff") -> DataFrame:
    """``<c>_diff`` = home_<c> - away_<c>; NULL if either is NULL."""
    return df.withColumns({f"{c}{suffix}": F.col(f"home_{c}").cast("double") - F.col(f"away_{c}").cast("double")
                           for c in cols})
