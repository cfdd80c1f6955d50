"""Declared schemas of the raw feed tables.

The jobs never infer types: every raw table is read with the schema below, so a column that is
all null in one batch still has its type, and an integer column never turns into text.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


GAME_SCHEDULE = _struct(
    ("s_no", _L), ("source_file", _S), ("list_key", _S), ("elem_pos", _I), ("leagueType", _I),
    ("year", _I), ("month", _I), ("day", _I), ("hm", _S), ("state", _S), ("s_code", _S),
    ("homeTeam", _S), ("awayTeam", _S), ("homeSP", _L), ("awaySP", _L), ("homeSPName", _S),
    ("awaySPName", _S), ("homeScore", _I), ("awayScore", _I), ("weather", _S), ("temperature", _S),
    ("humidity", _S), ("windDirection", _S), ("windSpeed", _S), ("rainprobability", _S),
)

LINEUP_ENTRIES = _struct(
    ("file_game_id", _S), ("team_key", _S), ("s_no", _L), ("p_no", _L), ("t_code", _L),
    ("position", _I), ("p_bat", _I), ("p_throw", _I), ("starting", _S), ("lineupState", _S),
    ("battingOrder", _S), ("p_name", _S), ("p_backNumber", _S),
)

PLAYER_DAY_ENTRIES = _struct(
    ("file_name", _S), ("game_key", _S), ("fetched_at", _TS), ("battingOrder", _S), ("t_code", _L),
    ("vs_tCode", _L), ("gameDate", _S), ("G", _I), ("GS", _I), ("PA", _I), ("AB", _I), ("H", _I),
    ("H2", _I), ("H3", _I), ("HR", _I), ("RBI", _I), ("BB", _I), ("HBP", _I), ("SO", _I), ("SF", _I),
    ("SB", _I), ("CS", _I), ("R", _I), ("ER", _I), ("TBF", _I), ("NP", _I), ("IP", _D), ("AVG", _D),
    ("OBP", _D), ("SLG", _D), ("OPS", _D), ("ERA", _D), ("WHIP", _D),
)

ROSTER_SNAPSHOTS = _struct(
    ("file_stem", _S), ("entry_key", _S), ("p_no", _L), ("name", _S), ("t_code", _L), ("pj_date", _S),
)

LANDED_FILES = _struct(("path", _S), ("folder", _S), ("size_bytes", _L), ("modified_at", _TS))

TEAM_BATTING_PAYLOADS = _struct(
    ("source_file", _S), ("fetched_at", _TS), ("list_key", _S), ("elem_pos", _I), ("t_code", _L), ("year", _I),
    *[(c, _L) for c in ("G", "PA", "AB", "R", "H", "H2", "H3", "HR", "TB", "RBI", "SB", "CS", "BB", "HP", "SO", "SF")],
    *[(c, _D) for c in ("AVG", "OBP", "SLG", "OPS")],
)

EVENTS = _struct(
    ("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S), ("value", _D), ("props", _S),
)

ORDERS = _struct(
    ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
    ("o_orderdate", _TS), ("o_orderpriority", _S),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "game_schedule": GAME_SCHEDULE,
    "lineup_entries": LINEUP_ENTRIES,
    "player_day_entries": PLAYER_DAY_ENTRIES,
    "roster_snapshots": ROSTER_SNAPSHOTS,
    "landed_files": LANDED_FILES,
    "team_batting_payloads": TEAM_BATTING_PAYLOADS,
    "events": EVENTS,
    "orders": ORDERS,
}

# Batting and pitching count columns of a player game entry.
BATTING_COUNTS = ["PA", "AB", "H", "HR", "RBI", "BB", "SO", "R", "H2", "H3", "HBP", "SB", "CS", "SF"]
BATTING_RATES = ["AVG", "OBP", "SLG", "OPS"]
PITCHING_COUNTS = ["G", "GS", "R", "ER", "TBF", "H", "HR", "BB", "SO", "NP"]
