"""The prior-only history operators applied to a generic event log (user, timestamp, value).

The same operators that build per-team and per-player pre-game features work for any entity
stream; these jobs run them over an ``events`` table with the user as the entity. Within a user,
rows are ordered by timestamp (nulls last), then event id, then value (nulls first).

One user may have a large share of all events, even on a single day. So the events are first cut into
even blocks along each user's history, and no task holds more than one block of a user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators import history as H
from dugout.operators.splits import time_split
from dugout.sources.tables import read_raw

# Column with the block of each event.
BLOCK = "_block"


def event_order() -> list[F.Column]:
    """Within a user: timestamp (nulls last), event id, value (nulls first)."""
    return [F.col("ts").asc_nulls_last(), F.col("event_id").asc_nulls_last(), F.col("value").asc_nulls_first()]


def id_order() -> list[F.Column]:
    """Within a user: event id, timestamp (nulls last), value (nulls first)."""
    return [F.col("event_id").asc_nulls_last(), F.col("ts").asc_nulls_last(), F.col("value").asc_nulls_first()]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "events")


def build_events_prior_ewma(events: DataFrame, span: float = 10.0) -> DataFrame:
    """Per user, exponentially weighted mean of earlier non-null values (newest weighted most)."""
    rows = H.with_range_block(events, ["user_id"], event_order(), BLOCK)
    out = H.prior_ewma(rows, ["user_id"], event_order(), F.col(BLOCK), F.col("value"), "ewma", span=span)
    return out.select("event_id", "user_id", "ts", "value", "ewma")


def events_prior_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_events_prior_ewma(_events(spark, data_dir))


def build_events_trailing_days_load(events: DataFrame, days: int = 3) -> DataFrame:
    """Per user, previous-row values summed over rows of the last ``days`` days up to this row."""
    rows = H.with_range_block(events.withColumn("_d", F.to_date("ts")), ["user_id"], event_order(), BLOCK)
    out = H.trailing_days_load(rows, ["user_id"], event_order(), "_d", F.col("value"), "load", days=days, block=F.col(BLOCK))
    return out.select("event_id", "user_id", "ts", "value", "load")


def events_trailing_days_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_events_trailing_days_load(_events(spark, data_dir))


def build_events_smoothed_rate(events: DataFrame) -> DataFrame:
    """Per user and event type, smoothed share of earlier events with a positive value."""
    rows = H.with_range_block(events, ["user_id", "event_type"], event_order(), BLOCK)
    out = H.smoothed_rate(rows, ["user_id", "event_type"], event_order(), F.col(BLOCK),
                          F.when(F.col("value") > 0, F.lit(1)).otherwise(F.lit(0)), "rate")
    return out.select("event_id", "user_id", "event_type", "ts", "rate")


def events_smoothed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_events_smoothed_rate(_events(spark, data_dir))


def build_events_prior_mean(events: DataFrame, min_obs: int = 5) -> DataFrame:
    """Per user, mean of earlier non-null values once at least ``min_obs`` exist; earlier row count."""
    rows = H.with_range_block(events, ["user_id"], event_order(), BLOCK)
    rows = H.prior_means(rows, ["user_id"], event_order(), F.col(BLOCK), {"prior_mean": F.col("value")},
                         min_obs=min_obs, totals={"prior_count": F.lit(1)})
    return rows.select("event_id", "user_id", "ts", F.col("prior_count").cast("int"), "prior_mean")


def events_prior_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_events_prior_mean(_events(spark, data_dir))


def build_events_trailing_sum(events: DataFrame, rows_back: int = 10) -> DataFrame:
    """Per user in id order, sum of non-null values of the previous ``rows_back`` rows."""
    rows = H.with_range_block(events, ["user_id"], id_order(), BLOCK)
    rows = H.with_position(rows, ["user_id"], id_order(), F.col(BLOCK), "_pos")
    rows = H.trailing(rows, ["user_id"], "_pos", {"trailing10": (rows_back, F.sum("value"))})
    return rows.select("event_id", "user_id", "value", "trailing10")


def events_trailing_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_events_trailing_sum(_events(spark, data_dir))


def build_events_gap_days(events: DataFrame) -> DataFrame:
    """Per user, days of rest since the previous event (default 5, clipped to 0..15)."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    rows = H.with_range_block(rows, ["user_id"], event_order(), BLOCK)
    out = H.gap_days(rows, ["user_id"], event_order(), F.col(BLOCK), F.col("ts"), "gap")
    return out.select("event_id", "user_id", "ts", "gap")


def events_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_events_gap_days(_events(spark, data_dir))


def build_events_time_split(events: DataFrame, ratio: float = 0.8) -> DataFrame:
    """Events labelled train / test at the date of the 80th percentile row; no date divided."""
    rows = events.where(F.col("ts").isNotNull()).withColumn("_d", F.to_date("ts"))
    return time_split(rows, "_d", ratio).select("event_id", "ts", "split")


def events_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_events_time_split(_events(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

_W = "PARTITION BY user_id ORDER BY ts NULLS LAST, event_id, value NULLS FIRST"

EVENTS_PRIOR_EWMA_SQL = f"""
WITH r AS (SELECT *, row_number() OVER ({_W}) AS rn FROM events WHERE user_id IS NOT NULL),
nn AS (SELECT user_id, rn, value, row_number() OVER (PARTITION BY user_id ORDER BY rn) AS k FROM r WHERE value IS NOT NULL),
q AS (SELECT r.event_id, r.user_id, r.rn, (SELECT count(*) FROM nn WHERE nn.user_id = r.user_id AND nn.rn < r.rn) AS cnt FROM r),
e AS (
  SELECT q.event_id, q.user_id, q.rn,
         sum(nn.value * pow(9.0 / 11.0, q.cnt - nn.k)) / sum(pow(9.0 / 11.0, q.cnt - nn.k)) AS ewma
  FROM q JOIN nn ON nn.user_id = q.user_id AND nn.rn < q.rn GROUP BY 1, 2, 3
)
SELECT ev.event_id, ev.user_id, ev.ts, ev.value, e.ewma
FROM (SELECT *, row_number() OVER ({_W}) AS rn FROM events) ev
LEFT JOIN e ON ev.user_id = e.user_id AND ev.rn = e.rn
"""

EVENTS_TRAILING_DAYS_LOAD_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER ({_W}) AS rn, coalesce(lag(value) OVER ({_W}), 0) AS lagged, CAST(ts AS DATE) AS d
  FROM events WHERE user_id IS NOT NULL
), l AS (
  SELECT a.event_id, a.rn, a.user_id,
         CASE WHEN a.d IS NULL THEN NULL ELSE coalesce(sum(b.lagged), 0) END AS load
  FROM r a LEFT JOIN r b ON a.user_id = b.user_id AND b.rn <= a.rn AND b.d > a.d - INTERVAL 3 DAY AND b.d <= a.d
  GROUP BY 1, 2, 3, a.d
)
SELECT ev.event_id, ev.user_id, ev.ts, ev.value, l.load
FROM (SELECT *, row_number() OVER ({_W}) AS rn FROM events) ev
LEFT JOIN l ON ev.user_id = l.user_id AND ev.rn = l.rn
"""

EVENTS_SMOOTHED_RATE_SQL = """
SELECT event_id, user_id, event_type, ts,
  CASE WHEN user_id IS NULL OR event_type IS NULL THEN NULL ELSE
    (coalesce(sum(CASE WHEN value > 0 THEN 1 ELSE 0 END) OVER w, 0) + 2.5) / (count(*) OVER w + 5.0) END AS rate
FROM events
WINDOW w AS (PARTITION BY user_id, event_type ORDER BY ts NULLS LAST, event_id, value NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

EVENTS_PRIOR_MEAN_SQL = f"""
SELECT event_id, user_id, ts,
  CASE WHEN user_id IS NULL THEN NULL ELSE CAST(count(*) OVER w AS INTEGER) END AS prior_count,
  CASE WHEN user_id IS NULL OR count(value) OVER w < 5 THEN NULL ELSE avg(value) OVER w END AS prior_mean
FROM events
WINDOW w AS ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

EVENTS_TRAILING_SUM_SQL = """
SELECT event_id, user_id, value,
  CASE WHEN user_id IS NULL THEN NULL ELSE sum(value) OVER w END AS trailing10
FROM events
WINDOW w AS (PARTITION BY user_id ORDER BY event_id, ts NULLS LAST, value NULLS FIRST
             ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
"""

EVENTS_GAP_DAYS_SQL = f"""
SELECT event_id, user_id, ts,
  CAST(least(greatest(coalesce(date_diff('day', CAST(lag(ts) OVER ({_W}) AS DATE), CAST(ts AS DATE)) - 1, 5), 0), 15)
       AS INTEGER) AS gap
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
"""

EVENTS_TIME_SPLIT_SQL = """
WITH r AS (SELECT event_id, ts, CAST(ts AS DATE) AS d FROM events WHERE ts IS NOT NULL),
c AS (SELECT d AS cut FROM r ORDER BY d LIMIT 1 OFFSET (SELECT CAST(floor(0.8 * count(*)) AS BIGINT) FROM r))
SELECT event_id, ts, CASE WHEN d < (SELECT cut FROM c) THEN 'train' ELSE 'test' END AS split FROM r
"""
