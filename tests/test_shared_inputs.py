"""Tables that a history reads several times are written once, so no reading does the work before them again."""

import time

import pytest

from dugout.plans import lineup, pregame, recent_inputs


@pytest.mark.parametrize("job, written", [
    (lineup.order_fit_features, "starter-lines"), (lineup.position_fit_features, "starter-lines"),
    (pregame.starter_features, "starter-logs"), (pregame.bullpen_features, "bullpen-logs"),
    (lineup.battery_features, "starter-logs"), (lineup.batter_prior_baseline, "batter-logs"),
    (recent_inputs.starter_recent_form, "starter-logs"), (recent_inputs.batter_plate_discipline, "batter-logs"),
])
def test_player_entries_are_read_once(spark, small_dir, job, written):
    files = job(spark, small_dir).inputFiles()
    assert any(written in f for f in files)
    assert not any("player_day_entries" in f for f in files)
