"""Recent-form inputs and document ingestion with values worked out by hand; all rows are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from dugout.plans import ingest, recent_inputs
from dugout.sources import documents
from dugout.sources.tables import read_raw

GAMES = "game_id string, date date, home_team string, away_team string"


@pytest.fixture(scope="module")
def games(spark):
    days = {"2024a": (2024, 6, 1), "2024b": (2024, 6, 2), "2024c": (2024, 7, 1), "2024d": (2024, 7, 2), "2024e": (2024, 7, 2)}
    return spark.createDataFrame([(g, dt.date(*d), "A", "B") for g, d in days.items()], GAMES)


def test_starter_form_uses_the_three_starts_before(spark):
    starts = [("2024a", "04-01", 30, 9, 9, 9), ("2024b", "04-06", 15, 1, 2, 5), ("2024c", "04-11", 15, 1, 1, 5), ("2024d", "04-16", 15, 0, 2, 5),
              ("2024e", "04-21", 3, 7, 7, 0)]
    rows = spark.createDataFrame([("p", "A", *s) for s in starts], "player_id string, team_code string, game_id string, game_date string, outs int, HR int, BB int, SO int")
    form = {r["game_id"]: (r["recent3_ip_per_start"], r["recent3_fip"]) for r in recent_inputs.build_starter_recent_form(rows).collect()}
    assert form["2024a"] == (None, None)
    assert form["2024e"] == pytest.approx((5, (13 * 2 + 3 * 5 - 2 * 15) / 15 + 3.1))


def test_discipline_counts_earlier_games_of_the_starters(spark, games):
    lineups = spark.createDataFrame([("2024c", "A", "x", "1", True), ("2024c", "A", "y", None, True), ("2024c", "A", "z", "P", True), ("2024c", "A", "w", "2", False)],
                                    "game_id string, team_code string, player_id string, batting_order string, is_starting boolean")
    logs = [("2024a", "x", 100, 10, 20), ("2024b", "y", 300, 20, 60), ("2024c", "x", 4, 4, 0), ("2024d", "y", 9, 9, 0), ("unknown", "x", 50, 50, 0), ("2024a", "z", 7, 7, 7)]
    batters = spark.createDataFrame(logs, "game_id string, player_id string, PA int, BB int, SO int")
    row, = recent_inputs.build_plate_discipline(games, lineups, batters).collect()
    assert tuple(row) == ("2024c", "A", pytest.approx(0.075), pytest.approx(0.2))


def test_runs_batted_in_of_the_thirty_days_before(spark, games):
    logs = [("2024a", "A", 4), ("2024b", "A", 3), ("2024c", "A", 5), ("2024d", "A", 6), ("2024a", "B", None), ("2024a", None, 9)]
    sides = recent_inputs.build_recent_rbi(games, spark.createDataFrame(logs, "game_id string, team_code string, RBI int"))
    rows = {r["game_id"]: r["recent30_rbi_diff"] for r in recent_inputs.with_differences(games, sides, ["recent30_rbi"]).collect()}
    assert rows == {"2024a": 0, "2024b": 4, "2024c": 7, "2024d": 8, "2024e": 8}


def test_documents_become_typed_tables(spark, tmp_path):
    meta = {"result_cd": 100, "result_msg": "ok", "update_time": None}
    lineup = {"7": [{"p_no": "11", "position": 2, "battingOrder": "4", "starting": "Y", "p_name": "Kim "}], **meta}
    bodies = {
        "games/games_2026_04_01.json": json.dumps({**meta, "0401": [{"s_no": 20260001, "year": 2026, "month": 4, "day": "1", "leagueType": 10100}]}, indent=1),
        "lineups/20260001.json": json.dumps(lineup, indent=1),
        "lineups/20260002.json": json.dumps(lineup, indent=1)[:-30],
        "player_day/11_2026.json": json.dumps({"20260001": {"PA": "4", "H": 2, "IP": None}, **meta}),
        "roster/20260401_01.json": json.dumps({"k": {"p_no": 11, "pj_date": "2020-02-01"}, **meta}),
        "roster/20260402_01.json": None,
    }
    spark.createDataFrame(list(bodies.items()), "path string, body string").write.parquet(str(tmp_path / "raw_documents.parquet"))
    row, = documents.raw_document_ingest(spark, str(tmp_path)).collect()
    assert tuple(row) == ("20260001", "7", "11", "Kim ", 2, "4", "Y", dt.date(2026, 4, 1), 4, 2, None, None, None, None, "2020-02-01")
    out = str(tmp_path / "tables")
    documents.ingest_documents(spark, spark.read.parquet(str(tmp_path / "raw_documents.parquet")), out)
    assert {r["path"] for r in spark.read.parquet(f"{out}/broken_documents.parquet").collect()} == {"lineups/20260002.json", "roster/20260402_01.json"}
    game, = read_raw(spark, out, "game_schedule").collect()
    assert (game["s_no"], game["source_file"], game["list_key"], game["elem_pos"], game["day"]) == (20260001, "games_2026_04_01.json", "0401", 0, 1)


# Made-up documents: sound ones, ones with odd contents, and ones damaged on purpose.
SOUND = ['{"a": {}}', ' {"a": {"x": 1, "x": 2}}\n', '{"a": {"x": "{"}, "a": {"y": null}}']
EMPTY = ["{}", '{"result_cd": {"x": 1}}', '{"a": "{}"}', '{"a": [{"x": 1}]}', '{"a": null, "b": 5}', '{"a": "[{}]"}']
BROKEN = [None, "", "  ", "null", "[1]", '{"a": {}} x', '{"a": {}}{}', '{"a": {}},{}', '{"a": {}}] x', '{"a": {}}} x', "{'a': {}}", '{"a": NaN}', '{"a": 01}',
          '{"a": {},}', '{"a": "x\ty"}', '{"a": {}', '{a: {}}', '{"a": {}}\x0b']


def test_faults_of_documents(spark):
    bodies = [(f"player_day/{kind}{i}", body) for kind, found in (("sound", SOUND), ("empty", EMPTY), ("broken", BROKEN)) for i, body in enumerate(found)]
    bodies += [("games/sound", '{"a": [5, {"x": 1}]}'), ("games/empty", '{"a": {"x": 1}, "b": ["{}", []]}'), ("other/sound0", '{"a": [{}]}'), ("sound1", '{"a": {}}')]
    found = {r.path: r.fault for r in documents.document_faults(spark.createDataFrame(bodies, "path string, body string")).collect()}
    assert len(found) == len(bodies)
    for path, fault in found.items():
        assert path.split("/")[-1].startswith(fault or "sound"), (path, fault)


def test_a_cut_document_is_broken_wherever_it_is_cut(spark):
    body = json.dumps({"k": {"p_no": 1, "name": "x}"}, "m": [1, {"a": "]"}]}, indent=1)
    cuts = spark.createDataFrame([(f"roster/{i}", body[:i]) for i in range(len(body) + 1)], "path string, body string")
    assert [r.path for r in documents.document_faults(cuts).where("fault is null").collect()] == [f"roster/{len(body)}"]


def test_a_landing_folder_gives_the_same_tables(spark, tmp_path):
    files = {"games/games_2026_04_01.json": {"0401": [3, {"s_no": 1, "day": "1", "leagueType": 10100}, "{}", {"s_no": 2}]}, "lineups/1 +é.json": {"7": [{"p_no": 5}], "8": {"p_no": 6}},
             "player_day/11_2026.json": {"1": {"PA": 4}, "update_time": "2026-04-02 03:00:00"}, "player_day/12_2026.json": {"1": {"PA": 5}}, "roster/a.json": {"k": {"p_no": 11}, "l": [{"p_no": 1}]}}
    for name, body in files.items():
        (tmp_path / "landed" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landed" / name).write_text(json.dumps(body, indent=1))
    listing = {r.path: (r.folder, r.size_bytes) for r in documents.landed_files(spark, str(tmp_path / "landed")).collect()}
    assert listing == {name: (name.split("/")[0], len(json.dumps(body, indent=1))) for name, body in files.items()}
    out = str(tmp_path / "tables")
    documents.ingest_documents(spark, documents.landed_documents(spark, str(tmp_path / "landed")), out)
    assert [(r.s_no, r.elem_pos, r.day) for r in read_raw(spark, out, "game_schedule").orderBy("s_no").collect()] == [(1, 1, 1), (2, 3, None)]
    assert [(r.file_game_id, r.team_key, r.p_no) for r in read_raw(spark, out, "lineup_entries").collect()] == [("1 +é", "7", 5)]
    first, second = read_raw(spark, out, "player_day_entries").orderBy("file_name").collect()
    assert first.fetched_at == dt.datetime(2026, 4, 2, 3) and second.fetched_at is not None and second.PA == 5
    assert read_raw(spark, out, "roster_snapshots").first().p_no == 11 and spark.read.parquet(f"{out}/broken_documents.parquet").count() == 0
    pending = {r.path for r in ingest.pending_in_folder(spark, str(tmp_path / "landed")).where("kind != 'team_batting'").collect()}
    assert pending == {"lineups/1.json", *[f"player_day/11_{year}.json" for year in ingest.SEASONS]}
