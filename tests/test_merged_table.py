"""The persistent latest-fetch table: any batching, order or repeat gives the same table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dugout.plans import ingest
from dugout.plans.ingest import apply_entry_batch, merge_latest, player_log_table
from dugout.sources.keyed_table import MergedTable

SCHEMA = "file_name string, game_key string, fetched_at timestamp, H int"


def _entries(spark):
    # Player log entries made up for the test.
    t = dt.datetime(2024, 5, 1)
    rows = [
        ("1_2024.json", "20240001", t, 1),
        ("1_2024.json", "20240001", t + dt.timedelta(days=3), 2),   # a later fetch corrects H
        ("1_2024.json", "20240001", t + dt.timedelta(days=3), 2),   # an exact repeat
        ("1_2024.json", "20240002", t, None),
        ("2_2024.json", "20240001", t + dt.timedelta(days=9), 0),
        ("2_2024.json", "20240001", t + dt.timedelta(days=1), 4),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.select("file_name", "game_key", "fetched_at", "H").collect())


def test_batches_in_any_order_and_repeated(spark):
    entries = _entries(spark)
    want = _rows(merge_latest(None, entries))
    batches = [("b0", entries.where(F.dayofmonth("fetched_at") == 1)),
               ("b1", entries.where(F.dayofmonth("fetched_at") == 2)),
               ("b2", entries.where(F.dayofmonth("fetched_at") == 4)),
               ("b3", entries.where(F.dayofmonth("fetched_at") == 10))]
    for order in ([0, 1, 2, 3], [3, 1, 0, 2, 3, 0]):
        table = player_log_table(spark, tempfile.mkdtemp(prefix="merged-"))
        table.compact_every = 2
        applied = [apply_entry_batch(table, *batches[i]) for i in order]
        assert sum(applied) == 4
        assert _rows(table.current()) == want
        assert table.applied() == {"b0", "b1", "b2", "b3"}


def test_unlogged_batch_is_redone(spark):
    entries = _entries(spark)
    root = tempfile.mkdtemp(prefix="merged-")
    # A stop after the batch rows were written but before the log row: the rerun writes it again.
    entries.write.parquet(f"{root}/batches/b0")
    table = MergedTable(spark, root, lambda rows: merge_latest(None, rows))
    assert table.current() is None
    assert table.apply("b0", entries)
    assert _rows(table.current()) == _rows(merge_latest(None, entries))


def test_a_named_table_is_continued(spark, small_dir, tmp_path):
    entries = pq.read_table(os.path.join(small_dir, "player_day_entries.parquet"))
    for name, rows in (("some", entries.slice(0, len(entries) // 2)), ("all", entries)):
        (tmp_path / name).mkdir()
        pq.write_table(rows, tmp_path / name / "player_day_entries.parquet")
    table_dir = str(tmp_path / "table")
    latest = lambda df: sorted(map(tuple, df.select("file_name", "game_key", "fetched_at").collect()), key=str)

    some = latest(ingest.player_log_upsert(spark, str(tmp_path / "some"), table_dir))
    applied = ingest.player_log_table(spark, table_dir).applied()
    assert latest(ingest.player_log_upsert(spark, str(tmp_path / "some"), table_dir)) == some
    assert ingest.player_log_table(spark, table_dir).applied() == applied
    both = latest(ingest.player_log_upsert(spark, str(tmp_path / "all"), table_dir))
    assert both == latest(ingest.player_log_upsert(spark, small_dir)) and len(both) > len(some)
