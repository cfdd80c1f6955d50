"""Team batting checks on a few invented entries with hand-computed results."""

import datetime as dt

import pytest

from dugout.plans import batting_checks
from dugout.schemas import RAW_SCHEMAS

GAMES = [("20240001", dt.date(2024, 4, 1)), ("20240002", dt.date(2024, 4, 3)), ("20240003", dt.date(2024, 5, 20))]


def entry(player, game, fetched, team=7, order="1", **counts):
    row = dict.fromkeys(RAW_SCHEMAS["player_day_entries"].fieldNames())
    return tuple((row | {"file_name": f"{player}_2024.json", "game_key": game, "fetched_at": fetched, "t_code": team, "battingOrder": order, **counts}).values())


@pytest.fixture(scope="module")
def games(spark):
    return spark.createDataFrame(GAMES, "game_id string, date date")


def known(spark, games, entries):
    schedule = spark.createDataFrame([("20240002", dt.date(2024, 4, 3), "7", None, dt.datetime(2024, 4, 3, 18))],
                                     "game_id string, date date, home_team string, away_team string, submission_deadline timestamp_ntz")
    row, = batting_checks.build_batting_known_at_deadline(schedule, games, spark.createDataFrame(entries, RAW_SCHEMAS["player_day_entries"])).collect()
    return row.entries_known, row.entries_final, row.ops_known, row.ops_final, row.ops_gap


def test_only_what_was_fetched_before_the_deadline_is_known(spark, games):
    deadline = dt.datetime(2024, 4, 3, 18)
    early = [entry(1, "20240001", dt.datetime(2024, 4, 2), PA=4, AB=4, H=1), entry(2, "20240002", dt.datetime(2024, 4, 3, 17), PA=4, AB=4, H=4)]
    assert known(spark, games, early) == (1, 1, 0.5, 0.5, 0)
    late = [entry(1, "20240001", deadline, PA=4, AB=4, H=2), entry(3, "20240001", deadline, PA=4, AB=4, H=0)]
    assert known(spark, games, early + late) == (1, 2, 0.5, 0.5, 0)
    assert known(spark, games, late) == (0, 2, None, 0.5, None)
    dropped = entry(1, "20240001", deadline - dt.timedelta(microseconds=1), order=None)
    assert known(spark, games, [*early, dropped]) == (0, 0, None, None, None)


def test_feed_totals_meet_the_logs(spark, games):
    batters = batting_checks.batter_logs_from_latest(batting_checks.latest_entries(spark.createDataFrame(
        [entry(1, "20240001", dt.datetime(2024, 4, 2), PA=4, AB=4, H=1, RBI=2), entry(1, "20240003", dt.datetime(2024, 5, 21), PA=5, AB=5, H=5, RBI=1),
         entry(4, "20240003", dt.datetime(2024, 5, 21), team=8, PA=3, AB=3, H=0)], RAW_SCHEMAS["player_day_entries"])))
    def feed(file, team, pa):
        row = dict.fromkeys(RAW_SCHEMAS["team_batting_payloads"].fieldNames())
        return tuple((row | {"source_file": f"team_batting_2024_{file}.json", "fetched_at": dt.datetime(2024, 5, 1, 9), "t_code": team, "year": 2024, "PA": pa}).values())
    rows = spark.createDataFrame([feed("full", 7, 10), feed("full", 9, 1), feed("d30", 7, 4), feed("d30", 8, 2), feed("full", None, 99)], RAW_SCHEMAS["team_batting_payloads"])
    found = {(r.team_code, r.period): (r.status, r.feed_pa, r.log_pa, r.pa_gap, r.log_rbi) for r in batting_checks.build_team_batting_feed_check(rows, batters, games).collect()}
    assert found == {("7", "full"): ("both", 10, 9, 1, 3), ("9", "full"): ("feed_only", 1, None, None, None), ("8", "full"): ("log_only", None, 3, None, 0),
                     ("7", "d30"): ("both", 4, 4, 0, 2), ("8", "d30"): ("feed_only", 2, None, None, None)}
