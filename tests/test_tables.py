"""CSV tables at the edges: byte-order mark, bad values, optional absent tables."""

from __future__ import annotations

import os
import tempfile

from dugout.sources.tables import read_csv_table, write_csv_table


def test_csv_with_bom_and_bad_values(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "t.csv")
    # Made up for the test, with a deliberately bad number in the second row.
    with open(path, "w", encoding="utf-8-sig") as fh:
        fh.write("game_id,era\n20240001,3.5\n20240002,abc\n20240003,\n")
    rows = read_csv_table(spark, path, "game_id string, era double").orderBy("game_id").collect()
    assert [(r.game_id, r.era) for r in rows] == [("20240001", 3.5), ("20240002", None), ("20240003", None)]


def test_optional_absent_table_is_none(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="csv-"), "absent.csv")
    assert read_csv_table(spark, missing, "a string", optional=True) is None


def test_round_trip(spark):
    df = spark.createDataFrame([("1", 0.25), ("2", None)], "game_id string, win_prob double")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv_table(df, path)
    back = read_csv_table(spark, path, "game_id string, win_prob double").orderBy("game_id").collect()
    assert [(r.game_id, r.win_prob) for r in back] == [("1", 0.25), ("2", None)]
