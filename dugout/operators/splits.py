"""Time-ordered splits without a global sort in one task.

The time split needs only the cut date: rows are counted per date (one row per calendar day, a
table bounded by the calendar rather than by the data) and running totals over that small table
give the cut. The folds need each row's global rank: a range-partitioned sort gives every
partition a consecutive key range, and a table with one row per partition gives its offset. The
offsets and the split statistics are one-row, per-date or per-partition tables joined back by
broadcast; their size does not grow with the number of games, and no task holds a whole date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.session import ensure_checkpoint_dir


def _date_counts(df: DataFrame, date_col: str) -> DataFrame:
    counts = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("_n_date"))
    w = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("_upto", F.sum("_n_date").over(w))


def time_split(df: DataFrame, date_col: str = "date", ratio: float = 0.8, out: str = "split") -> DataFrame:
    """Label rows 'train' before the cut date and 'test' from it on; rows without a date dropped.

    With n dated rows sorted by date, the cut is the date of 0-based row floor(ratio * n), so no
    date is divided between the two sides.
    """
    dated = df.where(F.col(date_col).isNotNull())
    counts = _date_counts(dated, date_col)
    total = counts.agg(F.sum("_n_date").alias("_total"))
    cut = counts.crossJoin(total) \
        .where(F.col("_upto") > F.floor(F.col("_total") * F.lit(ratio))) \
        .agg(F.min(date_col).alias("_cut"))
    labelled = dated.crossJoin(F.broadcast(cut))
    label = F.when(F.col(date_col) < F.col("_cut"), F.lit("train")).otherwise(F.lit("test"))
    return labelled.withColumn(out, label).drop("_cut")


def with_global_position(df: DataFrame, date_col: str, tie: str, out: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """0-based position of each row in (date, tie) order.

    The rows are range-partitioned on (date, tie) and sorted within each partition, so the
    partitions hold consecutive key ranges and a hot date is spread over several of them. Each
    row's index inside its partition plus the row count of all earlier partitions (a table with
    one row per partition, broadcast back) is its position. The sorted rows are checkpointed to
    the session's checkpoint folder, so positions are assigned once and survive a lost executor.
    Without a number of ``partitions``, Spark merges small ones, which every later pass would visit.
    """
    spark = df.sparkSession
    order = [F.col(date_col).asc_nulls_last(), F.col(tie).asc_nulls_last()]
    cut = df.repartitionByRange(*order) if partitions is None else df.repartitionByRange(partitions, *order)
    ordered = (cut.sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ensure_checkpoint_dir(spark)
    ordered = ordered.checkpoint(eager=True)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = ordered.join(F.broadcast(offsets), on="_pid", how="left")
    return joined.withColumn(out, (F.col("_offset") + local).cast("long")).drop("_pid", "_mid", "_offset")


def fold_bounds(n: Column, k: int, min_ratio: float) -> tuple[Column, Column]:
    m = F.floor(n * F.lit(min_ratio))
    b = F.greatest(F.lit(1), F.floor((n - m) / F.lit(k)))
    return m, b


def walk_forward_folds(df: DataFrame, date_col: str = "date", tie: str = "game_id", k: int = 5,
                       min_ratio: float = 0.5) -> DataFrame:
    """Expanding-window fold memberships: (fold, position, role) per row and fold.

    With n rows in (date, tie) order, m = floor(n * min_ratio) and b = max(1, floor((n - m) / k)),
    fold i trains on positions [0, m + i*b) and validates on [m + i*b, min(m + (i+1)*b, n)).
    A fold whose validation range is empty does not exist, nor does any later fold.
    """
    rows = with_global_position(df, date_col, tie)
    stats = rows.agg(F.count(F.lit(1)).alias("_n"))
    rows = rows.crossJoin(F.broadcast(stats))
    n = F.col("_n")
    m, b = fold_bounds(n, k, min_ratio)
    p = F.col("position")
    cells = []
    for i in range(k):
        start = m + F.lit(i) * b
        end = F.least(m + F.lit(i + 1) * b, n)
        exists = start < n
        role = F.when(p < start, F.lit("train")).when(p < end, F.lit("valid"))
        cells.append(F.when(exists & role.isNotNull(), F.struct(F.lit(i).alias("fold"), role.alias("role"))))
    out = rows.withColumn("_m", F.explode(F.filter(F.array(*cells), lambda c: c.isNotNull())))
    return out.withColumns({"fold": F.col("_m.fold"), "role": F.col("_m.role")}).drop("_m", "_n")
