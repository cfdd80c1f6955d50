"""Sketch-based summaries against exact answers, within their stated error bounds."""

from __future__ import annotations

import pytest

from dugout.plans import audits
from dugout.plans.base import PITCHER_GAME_LOGS_SQL, ROLE_SPLIT_SQL
from tests.oracle import duck_frame


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_distinct_players(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = duck_frame(data_dir, """
        SELECT substr(game_key, 1, 4) AS season, CAST(t_code AS VARCHAR) AS team_code,
               count(DISTINCT split_part(file_name, '_', 1)) AS n
        FROM player_day_entries GROUP BY 1, 2""")
    want = {(r.season, r.team_code): int(r.n) for r in exact.itertuples()}
    got = {(r.season, r.team_code): r.players for r in audits.approx_distinct_players(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        assert got[key] == n if n <= 100 else abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_bullpen_load_quantiles(spark, request, which):
    data_dir = request.getfixturevalue(which)
    loads = duck_frame(data_dir, f"""
        SELECT team_code, coalesce(sum(NP), 0) AS load FROM ({ROLE_SPLIT_SQL}) r
        WHERE role_game = 'bullpen' GROUP BY game_id, team_code""")
    by_team = {}
    for r in loads.itertuples():
        by_team.setdefault(r.team_code, []).append(float(r.load))
    got = {r.team_code: r for r in audits.approx_bullpen_load_quantiles(spark, data_dir).collect()}
    assert set(got) == set(by_team)
    for team, values in by_team.items():
        values.sort()
        n = len(values)
        assert got[team].games == n
        for q, v in ((0.5, got[team].p50), (0.9, got[team].p90)):
            assert v in values
            ranks = [i for i, x in enumerate(values) if x == v]
            assert min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_top_pitchers_by_outs(spark, mid_dir):
    exact = duck_frame(mid_dir, f"SELECT player_id, sum(outs) AS outs FROM ({PITCHER_GAME_LOGS_SQL}) p GROUP BY 1")
    totals = {r.player_id: int(r.outs) for r in exact.itertuples() if r.outs == r.outs}
    n_total = sum(totals.values())
    got = {r.player_id: r.outs for r in audits.approx_top_pitchers_by_outs(spark, mid_dir).collect()}
    assert len(got) == min(20, len(totals))
    for player, outs in got.items():
        assert abs(outs - totals[player]) <= 0.001 * n_total
    twentieth = sorted(totals.values(), reverse=True)[19]
    for player, outs in totals.items():
        if outs > twentieth + 0.002 * n_total:
            assert player in got
