"""Time split, walk-forward folds and the two-stage model on small invented datasets."""

from __future__ import annotations

import datetime as dt
import math
import random
from dugout.operators.splits import time_split, walk_forward_folds


def _games(spark, n=240, seed=3, with_lineup=True):
    """Invented games: the label follows the first feature, so a model can learn it."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        date = dt.date(2024, 4, 1) + dt.timedelta(days=i // 3)
        x = rnd.gauss(0, 1)
        y = 1.0 if x + rnd.gauss(0, 0.5) > 0 else 0.0
        if i % 37 == 0:
            y = 0.5  # a draw
        row = {"game_id": f"g{i:04d}", "date": date, "target_home_win": y, "sp_weighted_era_diff": x,
               "park_winrate_diff": None if i % 11 == 0 else rnd.gauss(0, 1)}
        if with_lineup:
            row["lineup_ops_diff"] = rnd.gauss(0, 1)
        rows.append(row)
    return spark.createDataFrame(rows)


def test_time_split_never_divides_a_date(spark):
    split = time_split(_games(spark), "date", 0.8).toPandas()
    train, test = split[split.split == "train"], split[split.split == "test"]
    assert train.date.max() < test.date.min()
    ordered = sorted(split.date)
    assert test.date.min() == ordered[math.floor(0.8 * len(ordered))]


def test_walk_forward_fold_bounds(spark):
    games = _games(spark, n=103)
    folds = walk_forward_folds(games, "date", "game_id", 5, 0.5).toPandas()
    n, m = 103, 51
    b = max(1, (n - m) // 5)
    for i in range(5):
        f = folds[folds.fold == i]
        assert sorted(f[f.role == "train"].position) == list(range(m + i * b))
        assert sorted(f[f.role == "valid"].position) == list(range(m + i * b, min(m + (i + 1) * b, n)))
    order = sorted(zip(games.toPandas().date, games.toPandas().game_id))
    pos = dict(zip(folds.game_id, folds.position))
    assert [pos[g] for _, g in order if g in pos] == sorted(pos[g] for _, g in order if g in pos)


def test_global_position_splits_a_hot_date(spark):
    from dugout.operators.splits import with_global_position

    # Made-up rows: one date holds most of them, so it spans several range partitions.
    rows = [(f"g{i:05d}", dt.date(2024, 5, 1) if i % 10 else dt.date(2024, 4, 1 + i % 9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "game_id string, date date")
    got = with_global_position(df, "date", "game_id", partitions=6).select("game_id", "position").collect()
    want = {g: i for i, (g, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r.game_id: r.position for r in got} == want
