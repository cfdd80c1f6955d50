"""Data-quality reports: null profiles of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: (column_name, nulls); a floating NaN counts as null.

    One aggregation pass computes every count; the one-row result is unpivoted.
    """
    aggs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(field.name))
    counts = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("nulls"))
                      for f in df.schema.fields])
    return counts.select(F.inline(cells))


def most_missing(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` columns with the most nulls (ties by name), with a 1-based rank."""
    counts = null_counts(df)
    w = Window.orderBy(F.col("nulls").desc(), F.col("column_name").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select("rank", "column_name", "nulls")
