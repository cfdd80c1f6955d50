"""Repeated games, missing keys and late entries, with values worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from dugout.operators import history
from dugout.plans.datasets import attach_sides
from dugout.plans.ingest import apply_entry_batch, fetch_month_batches, player_log_table


def test_repeated_game_rows_are_not_multiplied(spark):
    games = spark.createDataFrame([("g1", "A", "B", 1), ("g1", "A", "B", 2)], "game_id string, home_team string, away_team string, starter int")
    ops = spark.createDataFrame([("g1", "A", 0.8), ("g1", "B", 0.7)], "game_id string, team_code string, ops double")
    rows = attach_sides(games, [(ops, [("ops", "ops")])]).orderBy("starter").collect()
    assert [(r["starter"], r["home_ops"], r["away_ops"]) for r in rows] == [(1, 0.8, 0.7), (2, 0.8, 0.7)]


def test_rows_without_a_key_have_no_history_and_spread_out(spark):
    rows = spark.createDataFrame([(i, None if i % 2 else "u", float(i)) for i in range(40)], "id int, user string, value double")
    placed = history.with_position(rows, ["user"], [F.col("id")], F.lit(0), "pos")
    found = history.trailing(placed, ["user"], "pos", {"before": (2, F.sum("value"))}).orderBy("id").collect()
    assert all(r["before"] is None for r in found if r["user"] is None)
    assert [r["before"] for r in found if r["user"] == "u"][:4] == [None, 0.0, 2.0, 6.0]
    assert rows.select(history._scattered(rows)).distinct().count() == 40


def test_late_entries_of_an_old_month_are_merged(spark, tmp_path):
    kinds = "file_name string, game_key string, fetched_at timestamp, H int"
    first = spark.sql("select '1_2024.json' file_name, 'g1' game_key, timestamp'2024-04-02 10:00:00' fetched_at, 1 H").to(
        spark.createDataFrame([], kinds).schema)
    late = first.withColumn("game_key", F.lit("g2"))
    table = player_log_table(spark, str(tmp_path / "table"))
    for i, rows in enumerate((first, first, first.unionByName(late))):
        for name, batch in fetch_month_batches(rows, str(tmp_path / f"staged{i}")):
            apply_entry_batch(table, name, batch)
    assert sorted(r["game_key"] for r in table.current().collect()) == ["g1", "g2"]
    assert len(table.applied()) == 2
