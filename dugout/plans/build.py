"""One run that rebuilds every base table, feature table, dataset and split from the raw tables.

Tables are written as Parquet under ``out_dir`` (each overwritten as a whole); later tables are
computed from the written earlier ones, so no query plan spans the whole pipeline. Run again with the
same ``out_dir``, only tables whose input files have changed since are written, and those that depend
on them; so a failed run goes on where it stopped. The train and test tables are written in date order. The returned summary
lists every written table with its row count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.quality import most_missing
from dugout.plans import base
from dugout.plans.datasets import FeatureSet, build_team_game_feature_table, write_train_test
from dugout.session import work_path

# Table name -> FeatureSet attribute, in build order.
PIPELINE_TABLES = [
    ("game_index", "games"), ("lineups_flat", "lineups"), ("all_players", "roster"),
    ("player_entries", "latest"), ("pitcher_roles", "roles"),
    ("starter_features", "starter_features"), ("bullpen_features", "bullpen_features"),
    ("team_batting_features", "team_batting_features"), ("recent_form_features", "recent_form"),
    ("context_features", "context"), ("batter_history", "batter_history"), ("lineup_features", "lineup_features"),
    ("order_fit_features", "order_fit"), ("position_fit_features", "position_fit"),
    ("battery_features", "battery"), ("phase1", "phase1"), ("phase2", "phase2"), ("train_test", "split"),
]


def build_all(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every table of the pipeline under ``out_dir``; return (table, rows) for each."""
    fs = FeatureSet(spark, data_dir, work_dir=out_dir)
    written: list[tuple[str, DataFrame]] = []
    for name, attr in PIPELINE_TABLES:
        written.append((name, getattr(fs, attr)))
    extras = {
        "prediction_schedule": base.build_prediction_schedule(fs.games),
        "season_report": base.build_season_report(fs.games),
        "role_counts": base.build_role_counts(fs.roles),
        "phase1_missing_top20": most_missing(fs.phase1, 20),
        "team_game_features": build_team_game_feature_table(fs),
    }
    for name, df in extras.items():
        written.append((name, fs._keep(name, df)))
    train, test = write_train_test(fs.split, out_dir)
    written += [("train", train), ("test", test)]
    summary = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
               for name, df in written]
    out = summary[0]
    for part in summary[1:]:
        out = out.unionByName(part)
    return out


def build_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every table from the raw tables into a fresh folder under the checkpoint folder."""
    return build_all(spark, data_dir, work_path(spark, f"dugout-build-{uuid.uuid4().hex}"))
