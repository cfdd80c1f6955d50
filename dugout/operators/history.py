"""Prior-only window operators over entity time series.

A game's features may use only the entity's *earlier* games. The operators here compute such
"as of just before this row" figures for every row of a table, for any entity key and ordering:
running totals and means, trailing row windows, an exponentially weighted mean, a day-bounded
load, and a smoothed rate.

Scale. A plain ``Window.partitionBy(entity)`` sends all rows of one entity to one task. In a
league feed one touring club, one busy player or one battery pair can hold a large share of all
rows, so these operators never window over a whole entity. Instead:

* Running totals are computed in two levels. Rows are cut into *blocks* that follow the
  ordering (by default one block per 64 days). Each block is summed (with map-side partial
  aggregation), the block totals are prefix-summed per entity over a table with one row per
  entity and block, and each row adds its block's offset to its running total inside the block.
  The widest window partition is one entity-block, never one entity. Where one entity may have
  very many rows on one day, :func:`with_range_block` cuts the rows into even blocks instead.
* Trailing windows over the previous ``n`` rows use the entity position from the running count
  and cut the entity into chunks of a fixed number of rows; the last ``n`` rows of each chunk are
  copied into the next chunk as a halo, so every row sees its whole frame inside one chunk.
* The exponentially weighted mean is a decayed running sum. It is computed within fixed-size
  chunks of the entity's non-null values, and each chunk receives the decayed total of the chunks
  before it through a small carry table; no task holds more than one chunk.

Every operator takes ``keys`` (entity columns), ``order`` (sort expressions within the entity,
ties broken by the caller) and ``block`` (an expression that never decreases along ``order``
within an entity and is never null; see :func:`day_block`). Rows whose key has a null get NULL.

Trial rows. A table may have a boolean column ``is_trial``. Its trial rows, say of games still to be played,
see the history like any other row but are no part of it: they change nothing for other rows, trial rows
included. (:func:`trailing_days_load` alone knows no trial rows.)
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.session import ensure_checkpoint_dir

# Block number given to rows whose ordering date is null; they sort after every real day.
NULL_DAY_BLOCK = 2**31 - 1
# Days per block. Most players have one row a day, so blocks of single days would have as many totals as there are rows.
BLOCK_DAYS = 64
# Marks rows that see the history without being part of it.
TRIAL = "is_trial"
# Rows per chunk of a trailing window; an entity shorter than this is one chunk.
TRAILING_CHUNK_ROWS = 8192


def day_block(date_col: Column) -> Column:
    """Block of a date-ordered history (date ascending, nulls last): the number of its stretch of days."""
    return F.coalesce(F.floor(F.unix_date(date_col.cast("date")) / F.lit(BLOCK_DAYS)), F.lit(NULL_DAY_BLOCK))


def text_block(text_col: Column, prefix_chars: int) -> Column:
    """Block of a history ordered by a text column (ascending): a fixed-length prefix of it."""
    return F.coalesce(F.substring(text_col, 1, prefix_chars), F.lit("￿"))


def number_block(num_col: Column, width: int) -> Column:
    """Block of a history ordered by a number (ascending): the number divided by ``width``."""
    return F.coalesce(F.floor(num_col / F.lit(width)), F.lit(NULL_DAY_BLOCK))


def with_range_block(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str,
                     blocks: int | None = None) -> DataFrame:
    """Add a block that follows the ordering and holds an even share of all rows, however busy one entity or day is.

    The rows are range-partitioned by ``keys`` and ``order``, and the partition's number is the block. Without a number
    of ``blocks``, Spark merges small partitions up to its advisory size. The rows are checkpointed in the session's
    checkpoint folder, so that each keeps its block for good, also when an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cut = df.repartitionByRange(*keys, *order) if blocks is None else df.repartitionByRange(blocks, *keys, *order)
    return cut.withColumn(name, F.spark_partition_id()).checkpoint()


def with_trials(history: DataFrame, trials: DataFrame) -> DataFrame:
    """The history with trial rows added; columns that the trial rows lack are null there."""
    return (history.withColumn(TRIAL, F.lit(False))
            .unionByName(trials.withColumn(TRIAL, F.lit(True)), allowMissingColumns=True))


def trial_columns(df: DataFrame) -> list[str]:
    """The mark of trial rows, if the table has any; to be kept in selections."""
    return [c for c in df.columns if c == TRIAL]


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def _scattered(df: DataFrame) -> Column:
    """A number that differs between rows: deals rows without a key, which have no history, to all tasks."""
    return F.xxhash64(*df.columns)


def prior_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column,
                 measures: Mapping[str, Column], inclusive: bool = False) -> DataFrame:
    """Add, per measure, the sum over the entity's earlier rows (0 if none); nulls add 0.

    With ``inclusive`` the row itself is counted too. A measure of ``F.lit(1)`` gives the
    0-based position of the row within its entity.
    """
    keys = list(keys)
    blk = "_h_blk"
    null_key = _any_null(keys)
    base = df.withColumn(blk, F.when(null_key, _scattered(df)).otherwise(block))
    vals = {name: F.coalesce(F.when(~F.col(TRIAL), col) if trial_columns(df) else col, F.lit(0)) for name, col in measures.items()}
    end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*keys, blk).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    rows = base.withColumns({f"_h_in_{n}": F.coalesce(F.sum(v).over(w_in), F.lit(0)) for n, v in vals.items()})

    totals = base.where(~null_key).groupBy(*keys, blk).agg(*[F.sum(v).alias(f"_h_t_{n}") for n, v in vals.items()])
    w_blk = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, blk, *[
        F.coalesce(F.sum(f"_h_t_{n}").over(w_blk), F.lit(0)).alias(f"_h_o_{n}") for n in vals])

    joined = rows.join(offsets, on=[*keys, blk], how="left")
    result = joined.withColumns({
        n: F.when(null_key, F.lit(None)).otherwise(F.col(f"_h_in_{n}") + F.coalesce(F.col(f"_h_o_{n}"), F.lit(0)))
        for n in vals})
    return result.select(*df.columns, *[n for n in vals if n not in df.columns])


def prior_means(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column,
                values: Mapping[str, Column], min_obs: int = 1, count_suffix: str | None = None,
                totals: Mapping[str, Column] | None = None) -> DataFrame:
    """Add, per value, the mean of the entity's earlier non-null values.

    NULL when fewer than ``min_obs`` such values exist. With ``count_suffix`` the number of
    earlier non-null values is kept as ``<name><count_suffix>``. ``totals`` adds running sums
    as :func:`prior_totals` does, computed in the same pass.
    """
    measures: dict[str, Column] = dict(totals or {})
    for name, col in values.items():
        measures[f"_h_s_{name}"] = col.cast("double")
        measures[f"_h_c_{name}"] = F.when(col.isNotNull(), F.lit(1)).otherwise(F.lit(0))
    out = prior_totals(df, keys, order, block, measures)
    exprs = {}
    for name in values:
        s, c = F.col(f"_h_s_{name}"), F.col(f"_h_c_{name}")
        exprs[name] = F.when(c >= F.lit(max(min_obs, 1)), s / c)
        if count_suffix:
            exprs[f"{name}{count_suffix}"] = c
    out = out.withColumns(exprs)
    return out.drop(*[m for m in measures if m not in (totals or {})])


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column,
                  name: str = "_h_pos") -> DataFrame:
    """Add the 0-based position of each row within its entity (NULL for a null key)."""
    return prior_totals(df, keys, order, block, {name: F.lit(1)})


def trailing(df: DataFrame, keys: Sequence[str], position: str,
             windows: Mapping[str, tuple[int, Column]], chunk_rows: int = TRAILING_CHUNK_ROWS) -> DataFrame:
    """Aggregate over each row's previous ``n`` rows of its entity, the row itself excluded.

    ``windows`` maps an output name to ``(n, aggregate)``, e.g. ``(10, F.avg("win"))``; the
    aggregate sees an empty frame on the entity's first row. ``position`` names the column from
    :func:`with_position`. Entities are cut into chunks of ``chunk_rows`` rows, each carrying a
    halo of the previous chunk's last rows, so hot entities spread over many tasks.
    """
    keys = list(keys)
    halo = max(n for n, _ in windows.values())
    if chunk_rows < halo:
        chunk_rows = halo
    pos, null_key = F.col(position), _any_null(keys)
    copies = F.when(pos % F.lit(chunk_rows) >= F.lit(chunk_rows - halo), F.array(F.lit(0), F.lit(1))) \
        .otherwise(F.array(F.lit(0)))
    d = df.withColumn("_h_copy", F.explode(copies)) \
        .withColumn("_h_chunk", F.when(null_key, _scattered(df)).otherwise(
            F.floor(pos / F.lit(chunk_rows)) + F.col("_h_copy")))
    frame = lambda n: Window.partitionBy(*keys, "_h_chunk").orderBy(pos).rowsBetween(-n, -1)
    if trial_columns(df):
        # A trial row shares its position with the next row of the history and stands before it. It is in
        # other rows' frames, but with nothing to add up.
        d = d.withColumn("_h_at", 2 * pos + F.when(F.col(TRIAL), 0).otherwise(1)).withColumn("_h_row", F.struct(*df.columns))
        d = d.withColumns({c: F.when(~F.col(TRIAL), F.col(c)) for c in df.columns if c not in (*keys, TRIAL)})
        frame = lambda n: Window.partitionBy(*keys, "_h_chunk").orderBy("_h_at").rangeBetween(-2 * n, -1)
    d = d.withColumns({name: F.when(null_key, F.lit(None)).otherwise(agg.over(frame(n))) for name, (n, agg) in windows.items()})
    d = d.where(F.col("_h_copy") == 0)
    if trial_columns(df):
        return d.select(*[F.col(f"_h_row.{c}").alias(c) for c in df.columns if c not in windows], *windows)
    return d.drop("_h_copy", "_h_chunk")


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column,
                    columns: Mapping[str, Column], position: str | None = None) -> DataFrame:
    """Add the previous row's value of each column within the entity (NULL on the first row).

    ``position`` names an existing :func:`with_position` column of the same keys and order, if any.
    """
    if position is None:
        d = with_position(df, keys, order, block, "_h_prev_pos")
        d = trailing(d, keys, "_h_prev_pos", {name: (1, F.first(col, ignorenulls=True)) for name, col in columns.items()})
        return d.drop("_h_prev_pos")
    return trailing(df, keys, position, {name: (1, F.first(col, ignorenulls=True)) for name, col in columns.items()})


# Chunks of 1e-20 each after which a weight is zero in double precision.
EWMA_CHUNKS = 17


def ewma_chunk_rows(decay: float) -> int:
    """Values per chunk of :func:`prior_ewma`: keeps ``decay ** -k`` below about 1e20."""
    return max(1, int(20.0 / math.log10(1.0 / decay)))


def prior_ewma(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column,
               value: Column, out: str, span: float = 10.0) -> DataFrame:
    """Exponentially weighted mean of the entity's earlier non-null values, newest weighted most.

    ``out`` = sum(r^i * x_i) / sum(r^i) over earlier non-null values, i = 0 for the newest,
    r = 1 - 2 / (span + 1); NULL when there is none. Uses every earlier value: within a chunk of
    k values the weights are exact, and each chunk inherits the decayed totals of the chunks before
    it, as far back as a weight is a number above zero in double precision.
    """
    keys = list(keys)
    r = 1.0 - 2.0 / (span + 1.0)
    k = ewma_chunk_rows(r)
    q, c, lpos = "_h_q", "_h_c", "_h_l"
    d = prior_totals(df, keys, order, block, {q: F.when(value.isNotNull(), F.lit(1)).otherwise(F.lit(0))})
    d = d.withColumn(c, F.floor(F.col(q) / F.lit(k))).withColumn(lpos, F.col(q) % F.lit(k))
    scaled = F.when(value.isNotNull(), value.cast("double") * F.pow(F.lit(r), -F.col(lpos)))
    d = d.withColumn("_h_x", scaled)
    d = prior_totals(d, [*keys, c], order, block, {"_h_s": F.col("_h_x")})

    chunk_tot = d.where(F.col(c).isNotNull()).groupBy(*keys, c).agg(
        (F.sum("_h_x") * F.lit(r ** (k - 1))).alias("_h_d"))
    shifts = F.array(*[F.struct(F.lit(j).alias("step"), F.lit(r ** (k * (j - 1))).alias("w")) for j in range(1, EWMA_CHUNKS + 1)])
    carry = chunk_tot.select(*keys, c, "_h_d", F.explode(shifts).alias("_h_sh")) \
        .select(*keys, (F.col(c) + F.col("_h_sh.step")).alias(c),
                (F.col("_h_d") * F.col("_h_sh.w")).alias("_h_cw")) \
        .groupBy(*keys, c).agg(F.sum("_h_cw").alias("_h_carry"))
    d = d.join(carry, on=[*keys, c], how="left")

    l_col = F.col(lpos)
    within = F.when(l_col >= 1, F.pow(F.lit(r), l_col - 1) * F.col("_h_s")).otherwise(F.lit(0.0))
    numer = F.pow(F.lit(r), l_col) * F.coalesce(F.col("_h_carry"), F.lit(0.0)) + within
    denom = (F.lit(1.0) - F.pow(F.lit(r), F.col(q))) / F.lit(1.0 - r)
    d = d.withColumn(out, F.when(_any_null(keys), F.lit(None))
                     .when(F.col(q) > 0, numer / denom))
    return d.select(*df.columns, out)


def trailing_days_load(df: DataFrame, keys: Sequence[str], order: Sequence[Column], date_col: str,
                       value: Column, out: str, days: int = 3, position: str | None = None,
                       block: Column | None = None) -> DataFrame:
    """Previous-row load over the last ``days`` days.

    Each row takes the previous row's value of its entity (lag 1; NULL or none counts 0). ``out``
    sums these lagged values over the rows from the entity's start up to and including this row
    whose date lies in ``[d - days + 1, d]``. Because the lag comes first, the previous game always
    counts, however old. NULL when the row's date is null.

    Computed without an entity-wide window: two earlier whole days come from a per-entity,
    per-day total table, and the row's own day from a running sum within that day. ``position``
    names an existing :func:`with_position` column of the same keys and order, if any. With ``block``
    a busy day's own running sum is cut into blocks as well.
    """
    keys = list(keys)
    d = previous_values(df, keys, order, day_block(F.col(date_col)) if block is None else block, {"_h_prev": value}, position)
    d = d.withColumn("_h_lag", F.coalesce(F.col("_h_prev").cast("double"), F.lit(0.0)))
    d = d.withColumn("_h_day", F.unix_date(F.col(date_col).cast("date")))
    if block is None:
        w_day = Window.partitionBy(*keys, "_h_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        d = d.withColumn("_h_today", F.sum("_h_lag").over(w_day))
    else:
        d = prior_totals(d, [*keys, "_h_day"], order, block, {"_h_today": F.col("_h_lag")}, inclusive=True)
    per_day = d.where(F.col("_h_day").isNotNull()).groupBy(*keys, "_h_day").agg(F.sum("_h_lag").alias("_h_dt"))
    w_prev = Window.partitionBy(*keys).orderBy("_h_day").rangeBetween(-(days - 1), -1)
    per_day = per_day.select(*keys, "_h_day", F.coalesce(F.sum("_h_dt").over(w_prev), F.lit(0.0)).alias("_h_before"))
    d = d.join(per_day, on=[*keys, "_h_day"], how="left")
    d = d.withColumn(out, F.when(_any_null(keys) | F.col("_h_day").isNull(), F.lit(None))
                     .otherwise(F.col("_h_today") + F.coalesce(F.col("_h_before"), F.lit(0.0))))
    return d.select(*df.columns, out)


def smoothed_rate(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column,
                  success: Column, out: str, prior_weight: float = 5.0, prior_rate: float = 0.5) -> DataFrame:
    """(earlier successes + prior_rate * prior_weight) / (earlier rows + prior_weight).

    Every earlier row counts in the denominator; a null ``success`` counts as no success.
    """
    d = prior_totals(df, keys, order, block, {"_h_wins": F.coalesce(success.cast("long"), F.lit(0)),
                                             "_h_n": F.lit(1)})
    d = d.withColumn(out, (F.col("_h_wins") + F.lit(prior_rate * prior_weight))
                     / (F.col("_h_n") + F.lit(prior_weight)))
    return d.drop("_h_wins", "_h_n")


def gap_days(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column, date_col: Column,
             out: str, default: int = 5, low: int = 0, high: int = 15) -> DataFrame:
    """Days of rest since the entity's previous row: date difference minus 1.

    ``default`` when there is no previous row or a date is missing; then clipped to
    ``[low, high]``. The default is applied before clipping.
    """
    d = df.withColumn("_h_date", date_col.cast("date"))
    d = previous_values(d, keys, order, block, {"_h_prev_date": F.col("_h_date")})
    gap = F.coalesce(F.datediff(F.col("_h_date"), F.col("_h_prev_date")) - F.lit(1), F.lit(default))
    d = d.withColumn(out, F.least(F.greatest(gap, F.lit(low)), F.lit(high)).cast("int"))
    return d.drop("_h_date", "_h_prev_date")
