"""The written base tables hold what the jobs return, completely and in order."""

from __future__ import annotations

import os

import pytest

from dugout.plans import base, ingest


def test_innings_between_thirds_fail(spark):
    columns = {name: None for name in ingest.COUNT_COLUMNS}
    innings = [5.0, 5.1, 5.2, 5.3, 5.14, None]
    rows = spark.createDataFrame([(i, ip) for i, ip in enumerate(innings)], "id int, IP double").selectExpr(
        "*", "null battingOrder", *(f"cast(null as int) {c}" for c in columns))
    assert {r["id"] for r in ingest.quarantine(rows).collect()} == {3, 4}
