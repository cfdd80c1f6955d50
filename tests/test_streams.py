"""Streaming jobs over several micro-batches equal their batch results.

The schedule records are split into several files read one per micro-batch, newest publications
first, so a game's first copy often arrives after a later copy and must replace it.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from dugout.streaming import jobs as streams
from tests.oracle import assert_same_rows, duck_frame


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)


@pytest.fixture(scope="module")
def split_schedule(small_dir):
    table = pq.read_table(os.path.join(small_dir, "game_schedule.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-in-")
    os.mkdir(os.path.join(folder, "game_schedule.parquet"))
    files = sorted(set(table.column("source_file").to_pylist()), reverse=True)
    for i in range(4):
        part = table.filter(pc.is_in(table.column("source_file"), value_set=pa.array(files[i::4])))
        pq.write_table(part, os.path.join(folder, "game_schedule.parquet", f"part-{i}.parquet"))
    return folder


def test_schedule_index_over_batches(spark, small_dir, split_schedule):
    got = streams.schedule_stream_game_index(spark, split_schedule)
    assert_same_rows(got, duck_frame(small_dir, streams.SCHEDULE_STREAM_GAME_INDEX_SQL))


def test_team_form_over_batches(spark, small_dir, split_schedule):
    got = streams.live_team_form_stream(spark, split_schedule)
    assert_same_rows(got, duck_frame(small_dir, streams.LIVE_TEAM_FORM_STREAM_SQL))


def test_pending_files_over_batches(spark, small_dir):
    from dugout.plans.ingest import PENDING_EXTRACTS_SQL

    listing = pq.read_table(os.path.join(small_dir, "landed_files.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-in-")
    os.mkdir(os.path.join(folder, "landed_files.parquet"))
    step = max(1, -(-listing.num_rows // 4))
    for i in range(4):
        pq.write_table(listing.slice(i * step, step), os.path.join(folder, "landed_files.parquet", f"part-{i}.parquet"))
    for name in ("game_schedule", "roster_snapshots"):
        pq.write_table(pq.read_table(os.path.join(small_dir, f"{name}.parquet")),
                       os.path.join(folder, f"{name}.parquet"))
    got = streams.landed_file_stream_pending(spark, folder)
    assert_same_rows(got, duck_frame(small_dir, PENDING_EXTRACTS_SQL))


def test_team_form_after_a_stop_between_its_writes(spark, small_dir, split_schedule, tmp_path, monkeypatch):
    root, write = str(tmp_path), streams.KeyedTable.apply
    run = lambda: streams.run_available(streams.start_team_form(spark, split_schedule, root, f"{root}/checkpoint"))

    def stop(table, name, step):
        if table.version() == 2:
            raise RuntimeError("stopped")
        return write(table, name, step)

    monkeypatch.setattr(streams.KeyedTable, "apply", stop)
    with pytest.raises(Exception, match="STREAM_FAILED"):
        run()
    monkeypatch.setattr(streams.KeyedTable, "apply", write)
    run()
    form = streams.KeyedTable(spark, f"{root}/form", ["team_code"]).current().select(*streams.TEAM_FORM_COLUMNS)
    assert_same_rows(form, duck_frame(small_dir, streams.LIVE_TEAM_FORM_STREAM_SQL))
