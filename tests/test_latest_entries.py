"""The latest fetch of player entries moves only the columns that a job uses."""

import re

import pytest

from dugout.plans import base, ingest
from dugout.schemas import RAW_SCHEMAS


def test_unused_columns_are_not_shuffled(spark, tmp_path):
    entry = {"file_name": "7_2025", "game_key": "20250401", "battingOrder": "1", "OPS": 0.7}
    spark.createDataFrame([tuple(entry.get(c) for c in RAW_SCHEMAS["player_day_entries"].names)], RAW_SCHEMAS["player_day_entries"]).write.parquet(f"{tmp_path}/entries")
    logs = base.batter_logs_from_latest(base.latest_entries(spark.read.parquet(f"{tmp_path}/entries"))).select("game_id", "player_id", "OPS")
    assert [tuple(r) for r in logs.collect()] == [("20250401", "7", 0.7)]
    plan = logs._jdf.queryExecution().optimizedPlan().toString()
    read = re.findall(r"Project \[([^\]]*)\]", plan)[-1]
    assert "OPS" in read and "WHIP" not in read and "SLG" not in read


@pytest.mark.parametrize("latest", [base.latest_entries, lambda rows: ingest.merge_latest(None, rows)])
def test_input_is_not_sorted_before_the_shuffle(spark, tmp_path, latest):
    entry = {"file_name": "7_2025", "game_key": "20250401", "OPS": 0.7}
    spark.createDataFrame([tuple(entry.get(c) for c in RAW_SCHEMAS["player_day_entries"].names)], RAW_SCHEMAS["player_day_entries"]).write.parquet(f"{tmp_path}/entries")
    plan = latest(spark.read.parquet(f"{tmp_path}/entries"))._jdf.queryExecution().executedPlan().toString()
    ranking, _, before = plan.partition("Exchange hashpartitioning")
    assert "Window" in ranking and before and "Sort" not in before and "WindowGroupLimit" not in before
