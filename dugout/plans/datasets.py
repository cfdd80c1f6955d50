"""Datasets for the model: phase 1, phase 2, the time split, folds and the feature matrix.

:class:`FeatureSet` builds every base table and feature table once per data folder and shares
them between the datasets. Each table is written to Parquet in a work folder under the shared
checkpoint folder and read back, which cuts the lineage at table boundaries (the prior-only
history operators read their input twice, so unbroken chains of them would grow the query plan
quickly) and lets later steps, including model training, start from written tables.

Per-team features are attached to games through the long form (two rows per game): every
feature table joins on the same (game, team) key, so the growing table is shuffled once, and
the home and away halves are then joined back by game.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cached_property
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.operators.impute import fill_with_approx_median, fill_with_median
from dugout.operators.matchup import home_minus_away
from dugout.operators.quality import most_missing
from dugout.operators.splits import time_split, walk_forward_folds
from dugout.plans import base, lineup, pregame, priors, results
from dugout.plans.base import GAME_INDEX_SQL
from dugout.plans.lineup import (BATTERY_FEATURES_SQL, LINEUP_FEATURES_SQL, ORDER_FIT_FEATURES_SQL,
                                 POSITION_FIT_FEATURES_SQL)
from dugout.plans.pregame import BULLPEN_FEATURES_SQL, STARTER_FEATURES_SQL, TEAM_BATTING_FEATURES_SQL
from dugout.plans.results import TEAM_GAME_RESULTS_SQL
from dugout.session import run_parallel, work_path
from dugout.sources.tables import read_raw, read_table, write_if_changed, write_ordered, write_table

STARTER_DIFFS = ["sp_weighted_fip", "sp_weighted_era", "sp_weighted_whip", "sp_weighted_kbb", "sp_rest_days",
                 "cur_ip_real_sum"]
BULLPEN_DIFFS = ["bullpen_era_weighted", "bullpen_whip_weighted", "bullpen_hr9_weighted", "bullpen_kbb_weighted",
                 "bullpen_ops_weighted", "bullpen_np_3d"]
BATTING_DIFFS = ["team_avg_weighted", "team_ops_weighted", "team_isop_weighted", "team_bb_k_weighted"]
PHASE1_KEYS = ["game_id", "date", "year", "home_team", "away_team", "target_home_win"]
PHASE1_COLUMNS = [*PHASE1_KEYS, *[f"{c}_diff" for c in STARTER_DIFFS + BULLPEN_DIFFS + BATTING_DIFFS]]

# Per-side phase 2 values: (source column, name in the dataset).
LINEUP_SIDE = [("lineup_weighted_ops", "lineup_ops"), ("lineup_weighted_isop", "lineup_isop")]
BATTERY_SIDE = [("battery_games_together", "battery_games"), ("battery_avg_era", "battery_era"),
                ("battery_synergy_era", "battery_synergy")]
ORDER_FIT_SIDE = [("team_order_fit_ops_score", "order_fit_ops"), ("team_order_fit_isop_score", "order_fit_isop")]
POSITION_FIT_SIDE = [("team_position_fit_ops_score", "pos_fit_ops"), ("team_position_fit_isop_score", "pos_fit_isop")]
PHASE2_SIDE_VALUES = [name for _, name in LINEUP_SIDE + BATTERY_SIDE + ORDER_FIT_SIDE + POSITION_FIT_SIDE]
PHASE2_SIDE_DIFFS = [v for v in PHASE2_SIDE_VALUES if v != "battery_era"]
PHASE2_GAME_DIFFS = ["vs_team_winrate_diff", "park_winrate_diff", "recent10_winrate_diff", "recent_trend_diff"]


def attach_sides(games: DataFrame, tables: Sequence[tuple[DataFrame, Sequence[tuple[str, str]]]]) -> DataFrame:
    """Attach (game, team) feature tables to both sides of each game as ``home_*`` / ``away_*``.

    ``tables`` pairs a feature table keyed by (game_id, team_code) with (column, new name) pairs.
    A side with several rows in a table yields one row per combination; a side without any
    gets NULLs. Rows of ``games`` that repeat a game each get those combinations once.
    """
    sides = F.array(F.struct(F.col("home_team").alias("team_code"), F.lit(True).alias("is_home")),
                    F.struct(F.col("away_team").alias("team_code"), F.lit(False).alias("is_home")))
    long = games.select("game_id", "home_team", "away_team").distinct().select("game_id", F.inline(sides))
    names: list[str] = []
    for table, cols in tables:
        picked = table.select("game_id", "team_code", *[F.col(src).alias(dst) for src, dst in cols])
        long = long.join(picked, on=["game_id", "team_code"], how="left")
        names += [dst for _, dst in cols]
    home = long.where(F.col("is_home")).select("game_id", *[F.col(n).alias(f"home_{n}") for n in names])
    away = long.where(~F.col("is_home")).select("game_id", *[F.col(n).alias(f"away_{n}") for n in names])
    return games.join(home, on="game_id", how="left").join(away, on="game_id", how="left")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


class built_once(cached_property):
    """A cached property that is worked out once, also when several threads ask for it at the same time."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with instance.locks.setdefault(self.attrname, RLock()):
            return super().__get__(instance, owner)


class FeatureSet:
    """Every table of the pipeline for one data folder, each built once and shared.

    With a ``work_dir`` (by default a fresh folder under the session's shared checkpoint
    folder), each base table, feature table and dataset is written there as Parquet when first
    needed and read back. That cuts the lineage at table boundaries: query plans stay small, a
    lost executor recomputes only from the last written table, and the written tables are the
    hand-off between the feature jobs and model training. ``work_dir=False`` keeps everything lazy.
    Tables that don't need each other are written side by side, since none keeps a cluster busy all the time.

    In a folder named by the caller, tables of an earlier run stay as they are while the files that they
    were made from are unchanged. A table that is written again has new files, so those built on it follow.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | bool | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.locks: dict[str, RLock] = {}
        if work_dir is None:
            work_dir = work_path(spark, f"dugout-{uuid.uuid4().hex}")
            self._write = write_table
        else:
            self._write = write_if_changed
        self.work_dir = work_dir or None

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        if not self.work_dir:
            return df
        path = f"{self.work_dir}/{name}"
        self._write(df, path)
        return read_table(self.spark, path)

    def together(self, *names: str) -> list[DataFrame]:
        """The named tables, built side by side."""
        return run_parallel([lambda name=name: getattr(self, name) for name in names])

    # Base tables ---------------------------------------------------------------------------
    @built_once
    def games(self) -> DataFrame:
        return self._keep("game_index", base.build_game_index(self.raw("game_schedule")))

    @built_once
    def lineups(self) -> DataFrame:
        return self._keep("lineups_flat", base.build_lineups_flat(self.raw("lineup_entries")))

    @built_once
    def roster(self) -> DataFrame:
        return self._keep("all_players", base.build_player_roster(self.raw("roster_snapshots")))

    @built_once
    def latest(self) -> DataFrame:
        return self._keep("player_entries", base.latest_entries(self.raw("player_day_entries")))

    @built_once
    def batters(self) -> DataFrame:
        return base.batter_logs_from_latest(self.latest)

    @built_once
    def pitchers(self) -> DataFrame:
        return base.pitcher_logs_from_latest(self.latest)

    @built_once
    def roles(self) -> DataFrame:
        return self._keep("pitcher_roles", base.label_pitcher_roles(self.pitchers, self.lineups))

    @built_once
    def starters(self) -> DataFrame:
        return self.roles.where(F.col("role_game") == "starter")

    @built_once
    def bullpen(self) -> DataFrame:
        return self.roles.where(F.col("role_game") == "bullpen")

    # Features ------------------------------------------------------------------------------
    @built_once
    def starter_features(self) -> DataFrame:
        return self._keep("starter_features", pregame.build_starter_features(
            self.starters, priors.build_pitcher_season_prior(self.starters)))

    @built_once
    def bullpen_features(self) -> DataFrame:
        return self._keep("bullpen_features", pregame.build_bullpen_features(
            pregame.build_bullpen_daily_totals(self.bullpen), priors.build_bullpen_season_prior(self.bullpen)))

    @built_once
    def team_batting_features(self) -> DataFrame:
        return self._keep("team_batting_features", pregame.build_team_batting_features(
            pregame.build_batting_game_totals(self.batters), priors.build_batting_season_prior(self.batters)))

    @built_once
    def recent_form(self) -> DataFrame:
        return self._keep("recent_form_features", results.build_recent_form_features(self.games))

    @built_once
    def context(self) -> DataFrame:
        return self._keep("context_features", results.build_context_features(self.games))

    @built_once
    def batter_history(self) -> DataFrame:
        return self._keep("batter_history", lineup.build_batter_history(self.batters.select(*lineup.HISTORY_INPUTS), self.games))

    @built_once
    def starter_lines(self) -> DataFrame:
        return self._keep("starter_lines", lineup.starter_lines(self.lineups, self.batter_history))

    @built_once
    def lineup_features(self) -> DataFrame:
        return self._keep("lineup_features", lineup.lineup_strength(self.starter_lines))

    @built_once
    def order_fit(self) -> DataFrame:
        return self._keep("order_fit_features", lineup.order_fit(self.starter_lines))

    @built_once
    def position_fit(self) -> DataFrame:
        return self._keep("position_fit_features", lineup.position_fit(self.starter_lines))

    @built_once
    def battery(self) -> DataFrame:
        return self._keep("battery_features", lineup.build_battery_features(
            self.lineups, self.starters, self.starter_features, self.games))

    # Datasets ------------------------------------------------------------------------------
    @built_once
    def phase1(self) -> DataFrame:
        return self._keep("phase1", build_phase1(*self.together(
            "games", "starter_features", "bullpen_features", "team_batting_features")))

    @built_once
    def phase2(self) -> DataFrame:
        return self._keep("phase2", build_phase2(*self.together(
            "phase1", "lineup_features", "battery", "order_fit", "position_fit", "context", "recent_form")))

    @built_once
    def split(self) -> DataFrame:
        return self._keep("train_test", build_train_test(self.phase2))


def build_phase1(games: DataFrame, starter_feats: DataFrame, bullpen_feats: DataFrame,
                 batting_feats: DataFrame) -> DataFrame:
    """One row per game (per combination of a side's starter rows) with pre-lineup differences."""
    rows = games.withColumn("year", F.col("season"))
    rows = rows.select("game_id", "date", "year", "home_team", "away_team", "target_home_win")
    wide = attach_sides(rows, [
        (starter_feats, [(c, c) for c in STARTER_DIFFS]),
        (bullpen_feats, [(c, c) for c in BULLPEN_DIFFS]),
        (batting_feats, [(c, c) for c in BATTING_DIFFS]),
    ])
    wide = home_minus_away(wide, STARTER_DIFFS + BULLPEN_DIFFS + BATTING_DIFFS)
    return wide.select(*PHASE1_COLUMNS)


def build_phase2(phase1: DataFrame, lineup_feats: DataFrame, battery: DataFrame, order_fit: DataFrame,
                 position_fit: DataFrame, context: DataFrame, recent_form: DataFrame) -> DataFrame:
    """Phase 1 rows widened with lineup, battery, fit, context and form features; nulls become 0."""
    wide = attach_sides(phase1, [(lineup_feats, LINEUP_SIDE), (battery, BATTERY_SIDE), (order_fit, ORDER_FIT_SIDE),
                               (position_fit, POSITION_FIT_SIDE)])
    wide = home_minus_away(wide, PHASE2_SIDE_DIFFS)
    per_game = context.select("game_id", "vs_team_winrate_diff", "park_winrate_diff") \
        .join(recent_form.select("game_id", "recent10_winrate_diff", "recent_trend_diff"), "game_id", "full")
    wide = wide.join(per_game, on="game_id", how="left")
    cols = [*PHASE1_COLUMNS, *[f"{s}_{v}" for v in PHASE2_SIDE_VALUES for s in ("home", "away")],
            *[f"{v}_diff" for v in PHASE2_SIDE_DIFFS], *PHASE2_GAME_DIFFS]
    wide = wide.select(*cols)
    return wide.withColumns({c: F.coalesce(F.col(c), F.lit(0)) if c == "year"
                             else F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                             for c in numeric_columns(wide)})


def build_train_test(phase2: DataFrame, ratio: float = 0.8) -> DataFrame:
    """Rows with a date, numeric NULLs filled by the column median, labelled 'train' / 'test' by date."""
    dated = phase2.where(F.col("date").isNotNull())
    filled = fill_with_median(dated, numeric_columns(dated, exclude=("target_home_win",)))
    return time_split(filled, "date", ratio)


def phase1_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game, label and home-minus-away pre-lineup feature differences."""
    return FeatureSet(spark, data_dir).phase1


def phase2_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase 1 widened with lineup-time features, nulls as zero."""
    return FeatureSet(spark, data_dir).phase2


def write_train_test(split: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the train and test rows as two tables in (date, game_id) order; return them read back.

    A range-partitioned sort orders each table, so no single task sorts all rows.
    """
    spark = split.sparkSession
    tables = []
    for side in ("train", "test"):
        path = f"{out_dir}/{side}"
        write_if_changed(split.where(F.col("split") == side), path,
                         lambda rows, to: write_ordered(rows, to, [F.col("date"), F.col("game_id")]))
        tables.append(read_table(spark, path))
    return tables[0], tables[1]


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase 2 rows labelled train (earlier 80 percent) or test, never dividing a date.

    The two sides are written as separate date-ordered tables; the result is both of them.
    """
    fs = FeatureSet(spark, data_dir)
    out_dir = fs.work_dir or work_path(spark, f"dugout-split-{uuid.uuid4().hex}")
    train, test = write_train_test(fs.split, out_dir)
    split = train.unionByName(test)
    return split.select("game_id", "date", "target_home_win", "split",
                        *[c for c in split.columns if c not in ("game_id", "date", "target_home_win", "split")])


def missing_value_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty phase 1 columns with the most nulls."""
    return most_missing(FeatureSet(spark, data_dir).phase1, 20)


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase 1 differences with nulls replaced by an approximate column median."""
    phase1 = FeatureSet(spark, data_dir).phase1.where(F.col("date").isNotNull())
    diffs = [c for c in phase1.columns if c.endswith("_diff")]
    filled = fill_with_approx_median(phase1, diffs, accuracy=10_000)
    return filled.select("game_id", "sp_weighted_era_diff", "bullpen_np_3d_diff", "team_ops_weighted_diff")


def build_walk_forward_folds(split: DataFrame, k: int = 5, min_ratio: float = 0.5) -> DataFrame:
    train = split.where(F.col("split") == "train")
    return walk_forward_folds(train, "date", "game_id", k, min_ratio)


def walk_forward_folds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold memberships of the training rows: earlier rows train, the next block validates."""
    folds = build_walk_forward_folds(FeatureSet(spark, data_dir).split)
    return folds.select(F.col("fold").cast("int"), "game_id", "position", "role")


def build_team_game_feature_table(fs: FeatureSet) -> DataFrame:
    fs.together("starter_features", "bullpen_features", "team_batting_features", "lineup_features", "order_fit", "position_fit", "battery")
    long = results.build_team_game_results(fs.games).select("game_id", "team_code")
    tables = [
        (fs.starter_features, ["sp_weighted_era", "sp_rest_days"]),
        (fs.bullpen_features, ["bullpen_era_weighted", "bullpen_np_3d"]),
        (fs.team_batting_features, ["team_ops_weighted"]),
        (fs.lineup_features, ["lineup_weighted_ops"]),
        (fs.order_fit, ["team_order_fit_ops_score"]),
        (fs.position_fit, ["team_position_fit_ops_score"]),
        (fs.battery, ["battery_synergy_era"]),
    ]
    for table, cols in tables:
        long = long.join(table.select("game_id", "team_code", *cols), on=["game_id", "team_code"], how="left")
    return long


def team_game_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per game and team with all per-team features."""
    return build_team_game_feature_table(FeatureSet(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

def _side_diffs_sql(alias_home: str, alias_away: str, cols: Sequence[str]) -> str:
    return ", ".join(f"CAST({alias_home}.{c} AS DOUBLE) - CAST({alias_away}.{c} AS DOUBLE) AS {c}_diff" for c in cols)


PHASE1_DATASET_SQL = f"""
WITH g AS ({GAME_INDEX_SQL}), s AS ({STARTER_FEATURES_SQL}), b AS ({BULLPEN_FEATURES_SQL}),
     t AS ({TEAM_BATTING_FEATURES_SQL})
SELECT g.game_id, g.date, g.season AS year, g.home_team, g.away_team, g.target_home_win,
       {_side_diffs_sql("hs", "aws", STARTER_DIFFS)}, {_side_diffs_sql("hb", "ab", BULLPEN_DIFFS)},
       {_side_diffs_sql("hbt", "abt", BATTING_DIFFS)}
FROM g
LEFT JOIN s hs ON hs.game_id = g.game_id AND hs.team_code = g.home_team
LEFT JOIN s aws ON aws.game_id = g.game_id AND aws.team_code = g.away_team
LEFT JOIN b hb ON hb.game_id = g.game_id AND hb.team_code = g.home_team
LEFT JOIN b ab ON ab.game_id = g.game_id AND ab.team_code = g.away_team
LEFT JOIN t hbt ON hbt.game_id = g.game_id AND hbt.team_code = g.home_team
LEFT JOIN t abt ON abt.game_id = g.game_id AND abt.team_code = g.away_team
"""

TEAM_GAME_FEATURE_TABLE_SQL = f"""
SELECT r.game_id, r.team_code, s.sp_weighted_era, s.sp_rest_days, b.bullpen_era_weighted, b.bullpen_np_3d,
       t.team_ops_weighted, l.lineup_weighted_ops, o.team_order_fit_ops_score, p.team_position_fit_ops_score,
       y.battery_synergy_era
FROM ({TEAM_GAME_RESULTS_SQL}) r
LEFT JOIN ({STARTER_FEATURES_SQL}) s ON s.game_id = r.game_id AND s.team_code = r.team_code
LEFT JOIN ({BULLPEN_FEATURES_SQL}) b ON b.game_id = r.game_id AND b.team_code = r.team_code
LEFT JOIN ({TEAM_BATTING_FEATURES_SQL}) t ON t.game_id = r.game_id AND t.team_code = r.team_code
LEFT JOIN ({LINEUP_FEATURES_SQL}) l ON l.game_id = r.game_id AND l.team_code = r.team_code
LEFT JOIN ({ORDER_FIT_FEATURES_SQL}) o ON o.game_id = r.game_id AND o.team_code = r.team_code
LEFT JOIN ({POSITION_FIT_FEATURES_SQL}) p ON p.game_id = r.game_id AND p.team_code = r.team_code
LEFT JOIN ({BATTERY_FEATURES_SQL}) y ON y.game_id = r.game_id AND y.team_code = r.team_code
"""
