"""Filling missing values with a whole-table statistic.

The statistics come out of one aggregation as a one-row table, which is joined back with a
broadcast cross join (its size is one row by construction), so no value passes through the
Python driver and the filled table keeps its partitioning.

Exact medians are found without sorting a column in one task: an approximate quantile sketch
first brackets the two middle ranks, and only the distinct values inside that bracket (a few
per ten thousand rows, whatever the table size) are counted and ranked exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative rank accuracy of the quantile sketch that brackets an exact median.
MEDIAN_SKETCH_ACCURACY = 100_000


def _fill_from_row(df: DataFrame, stats: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    joined = df.crossJoin(F.broadcast(stats))
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"{prefix}{c}")) for c in cols})
    return filled.select(*df.columns)


def fill_with_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NULLs of each column by the column's mean over the whole table."""
    if not cols:
        return df
    stats = df.agg(*[F.avg(c).cast("double").alias(f"_mean_{c}") for c in cols])
    return _fill_from_row(df, stats, cols, "_mean_")


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """One row: an approximate median of each column's non-null values (``_med_<col>``).

    Each is an actual value whose rank is within ``1 / accuracy`` of the middle.
    """
    return df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"_med_{c}") for c in cols])


def fill_with_approx_median(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Replace NULLs of each column by an approximate median of its non-null values."""
    if not cols:
        return df
    return _fill_from_row(df, approx_medians(df, cols, accuracy), cols, "_med_")


def exact_medians(df: DataFrame, cols: Sequence[str], accuracy: int = MEDIAN_SKETCH_ACCURACY) -> DataFrame:
    """One row: the interpolated median of each column's non-null values (``_med_<col>``).

    With k non-null values sorted, the median is the mean of the values at 0-based ranks
    floor((k - 1) / 2) and ceil((k - 1) / 2); NULL when k = 0.
    """
    cols = list(cols)
    margin = 3.0 / accuracy
    bounds = df.agg(*[x for c in cols for x in (
        F.count(c).alias(f"_k_{c}"),
        F.percentile_approx(F.col(c).cast("double"), [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)],
                            accuracy).alias(f"_b_{c}"))])

    # Every value at or below the upper bracket becomes (column, below-lower-bracket?, value);
    # values below the bracket collapse into one counted row per column.
    cells = []
    for c in cols:
        v = F.col(c).cast("double")
        lo, hi = F.col(f"_b_{c}")[0], F.col(f"_b_{c}")[1]
        cells.append(F.when(v.isNotNull() & (v <= hi), F.struct(
            F.lit(c).alias("name"), (v < lo).alias("below"), F.when(v >= lo, v).alias("value"))))
    exploded = df.select(*cols).crossJoin(F.broadcast(bounds)) \
        .select(F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("cell")) \
        .select("cell.*")
    counted = exploded.groupBy("name", "below", "value").agg(F.count(F.lit(1)).alias("n"))

    # Per column: rows below the bracket, then the bracketed distinct values in order.
    below = counted.where("below").select("name", F.col("n").alias("n_below"))
    inside = counted.where(~F.col("below"))
    w = Window.partitionBy("name").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("upto", F.sum("n").over(w))
    ks = bounds.select(F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"_k_{c}").alias("k"))
                                           for c in cols])).alias("kk")).select("kk.*")
    ranked = inside.join(below, "name", "left").join(F.broadcast(ks), "name") \
        .withColumn("end_rank", F.col("upto") + F.coalesce(F.col("n_below"), F.lit(0)) - F.lit(1)) \
        .withColumn("start_rank", F.col("end_rank") - F.col("n") + F.lit(1))
    lo_rank = F.floor((F.col("k") - 1) / 2)
    hi_rank = F.ceil((F.col("k") - 1) / 2)
    picks = ranked.groupBy("name").agg(
        F.max(F.when((F.col("start_rank") <= lo_rank) & (F.col("end_rank") >= lo_rank), F.col("value"))).alias("a"),
        F.max(F.when((F.col("start_rank") <= hi_rank) & (F.col("end_rank") >= hi_rank), F.col("value"))).alias("b"))
    med = picks.select("name", ((F.col("a") + F.col("b")) / F.lit(2.0)).alias("m"))
    # Pivot the per-column medians into one row; columns without values stay NULL.
    return med.groupBy().agg(*[F.max(F.when(F.col("name") == c, F.col("m"))).alias(f"_med_{c}") for c in cols])


def fill_with_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NULLs of each column by the interpolated median of its non-null values.

    A first aggregation counts the NULLs of every column (one small row read by the driver);
    medians are computed only for the columns that have any.
    """
    if not cols:
        return df
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    needed = [c for c in cols if nulls[c]]
    if not needed:
        return df
    return _fill_from_row(df, exact_medians(df, needed), needed, "_med_")
