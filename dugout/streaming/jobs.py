"""Structured Streaming versions of the ingestion and result jobs.

Each job reads a raw table as a file stream, transforms every micro-batch with the same code as
the batch jobs, and writes with exactly-once bookkeeping: a file sink with its own commit log,
or ``foreachBatch`` into a :class:`~dugout.sources.keyed_table.KeyedTable` or
:class:`~dugout.sources.keyed_table.MergedTable` whose batch log skips an epoch that was already
applied. Restarting a job with the same checkpoint and table folders
resumes after the last committed batch.

* ``start_lineup_ingest``: flatten lineup records as they land (append).
* ``start_player_log_upsert``: keep the latest fetch of every player game entry.
* ``start_schedule_index``: keep the first record of every game, from which the game index is read; a
  late first copy replaces an earlier-arrived later copy.
* ``start_pending_tracker``: keep the set of wanted files still missing as the listing grows.
* ``start_team_form``: per team, running results after its latest game, recomputed for the
  teams each batch touches.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dugout.operators import history as H
from dugout.operators.matchup import to_team_rows
from dugout.plans.base import (GAME_INDEX_SQL, LINEUPS_FLAT_SQL, REGULAR_SEASON, build_lineups_flat, first_by, index_from_first_records,
                               player_id_of_file)
from dugout.plans.ingest import PLAYER_LOG_UPSERT_SQL, BROKEN_FILE_BYTES, apply_entry_batch, player_log_table, wanted_files
from dugout.plans.results import TEAM_GAME_RESULTS_SQL
from dugout.schemas import RAW_SCHEMAS
from dugout.session import work_path
from dugout.sources.keyed_table import KeyedTable, MergedTable
from dugout.sources.tables import is_folder, path_exists, read_raw, table_path

FIRST_RECORD_ORDER = ["source_file", "list_key", "elem_pos"]


# Files read in one micro-batch, so that a large landing needs few merges.
FILES_PER_BATCH = 1000


def stream_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A file stream over one raw table: its folder of part files, or the single file it is.

    Spark streams folders only, so a single file is read from its parent folder by its exact name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("maxFilesPerTrigger", FILES_PER_BATCH)
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)


def batch_name(spark: SparkSession, checkpoint: str, epoch: int) -> str:
    """A micro-batch's name in a persistent table: the stream's own id and the epoch.

    Spark keeps the id in the checkpoint, so a restarted stream repeats its names, and a new stream
    on an old table never takes those of an earlier one.
    """
    metadata = spark.read.text(f"{checkpoint}/metadata").select(F.get_json_object("value", "$.id")).first()
    return f"{metadata[0]}-{epoch}"


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with an available-now trigger has processed everything."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------------------------------------

STREAM_LINEUP_COLUMNS = ["game_id", "team_code", "player_id", "position", "batting_order", "batting_order_num",
                         "is_starting", "bat_side"]


def start_lineup_ingest(spark: SparkSession, data_dir: str, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    flat = build_lineups_flat(stream_raw(spark, data_dir, "lineup_entries")).select(*STREAM_LINEUP_COLUMNS)
    writer = (flat.writeStream.format("parquet").outputMode("append").option("path", table_path)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def lineup_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat lineup rows produced by the streaming ingest, after all landed records."""
    root = work_path(spark, f"dugout-lineup-stream-{uuid.uuid4().hex}")
    run_available(start_lineup_ingest(spark, data_dir, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table").select(*STREAM_LINEUP_COLUMNS)


# ---------------------------------------------------------------------------------------------

def start_player_log_upsert(spark: SparkSession, data_dir: str, table_root: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    table = player_log_table(spark, table_root)

    def merge(batch: DataFrame, epoch: int) -> None:
        apply_entry_batch(table, batch_name(spark, checkpoint, epoch), batch)

    writer = stream_raw(spark, data_dir, "player_day_entries").writeStream.foreachBatch(merge) \
        .option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def player_log_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest fetch of every player game entry, kept current by a stream."""
    root = work_path(spark, f"dugout-log-stream-{uuid.uuid4().hex}")
    run_available(start_player_log_upsert(spark, data_dir, f"{root}/table", f"{root}/checkpoint"))
    current = player_log_table(spark, f"{root}/table").current()
    if current is None:
        current = read_raw(spark, data_dir, "player_day_entries").limit(0)
    return current.select("file_name", "game_key", player_id_of_file("file_name").alias("player_id"),
                          F.col("fetched_at").cast("timestamp").alias("fetched_at"), "H", "IP")


# ---------------------------------------------------------------------------------------------

def first_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season records as they arrive; the persistent table keeps the first of every game."""
    recs = stream_raw(spark, data_dir, "game_schedule")
    recs = recs.where((F.col("leagueType") == REGULAR_SEASON) & F.col("s_no").isNotNull()) \
        .withColumn("game_id", F.col("s_no").cast("string"))
    payload = [c for c in RAW_SCHEMAS["game_schedule"].fieldNames() if c not in FIRST_RECORD_ORDER]
    return recs.select("game_id", *FIRST_RECORD_ORDER, *payload)


def first_records_table(spark: SparkSession, root: str) -> MergedTable:
    """Persistent first record per game: batches of candidate records, merged by the earliest one.

    Keeping the earliest record is order-independent, so each micro-batch is stored as it comes
    and compacted now and then, instead of rewriting the table of every game per batch.
    """
    payload = [c for c in RAW_SCHEMAS["game_schedule"].fieldNames() if c not in FIRST_RECORD_ORDER]
    return MergedTable(spark, root, lambda rows: first_by(rows, ["game_id"], FIRST_RECORD_ORDER,
                                                          [*FIRST_RECORD_ORDER, *payload]))


def start_schedule_index(spark: SparkSession, data_dir: str, table_root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    firsts = first_records_table(spark, table_root)

    def upsert(batch: DataFrame, epoch: int) -> None:
        firsts.apply(batch_name(spark, checkpoint, epoch), batch)

    writer = first_records_stream(spark, data_dir).writeStream.outputMode("update").foreachBatch(upsert) \
        .option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


STREAM_INDEX_COLUMNS = ["game_id", "date", "home_team", "away_team", "home_score", "away_score", "target_home_win",
                        "is_draw"]


def schedule_stream_game_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game index maintained from a stream of schedule records."""
    root = work_path(spark, f"dugout-schedule-stream-{uuid.uuid4().hex}")
    run_available(start_schedule_index(spark, data_dir, f"{root}/firsts", f"{root}/checkpoint"))
    firsts = first_records_table(spark, f"{root}/firsts").current()
    if firsts is None:
        return index_from_first_records(read_raw(spark, data_dir, "game_schedule").limit(0)
                                        .withColumn("game_id", F.lit(None).cast("string"))).select(*STREAM_INDEX_COLUMNS)
    return index_from_first_records(firsts).select(*STREAM_INDEX_COLUMNS)


# ---------------------------------------------------------------------------------------------

def start_pending_tracker(spark: SparkSession, data_dir: str, table_root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the landed good files and, after each batch, the wanted files still missing."""
    landed = MergedTable(spark, f"{table_root}/landed", lambda rows: rows.distinct())
    pending = KeyedTable(spark, f"{table_root}/pending", ["path"])
    wanted = wanted_files(read_raw(spark, data_dir, "game_schedule"), read_raw(spark, data_dir, "roster_snapshots"))

    def track(batch: DataFrame, epoch: int) -> None:
        good = batch.where(F.col("size_bytes") > BROKEN_FILE_BYTES).select("path").distinct()
        name = batch_name(spark, checkpoint, epoch)
        landed.apply(name, good)
        have = landed.current()
        pending.apply(name, lambda _: wanted if have is None
                      else wanted.join(have, on="path", how="left_anti"))

    writer = stream_raw(spark, data_dir, "landed_files").writeStream.foreachBatch(track) \
        .option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def landed_file_stream_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wanted raw files still missing once the whole file listing has streamed in."""
    root = work_path(spark, f"dugout-pending-stream-{uuid.uuid4().hex}")
    run_available(start_pending_tracker(spark, data_dir, root, f"{root}/checkpoint"))
    current = KeyedTable(spark, f"{root}/pending", ["path"]).current()
    if current is None:
        return wanted_files(read_raw(spark, data_dir, "game_schedule"), read_raw(spark, data_dir, "roster_snapshots"))
    return current.select("path", "kind")


# ---------------------------------------------------------------------------------------------

TREND_SPAN = 10.0
LAST_GAMES = 10
TEAM_FORM_COLUMNS = ["team_code", "games", "wins", "last10_winrate", "trend", "last_date"]


def build_team_form(games: DataFrame) -> DataFrame:
    """Per team after its latest game: games, wins, last-ten win rate, weighted trend, last date.

    A marker row placed after each team's last game reads the prior-only operators (trailing
    ten-row mean, exponentially weighted mean over all games) as "after the latest game".
    """
    rows = to_team_rows(games).where(F.col("team_code").isNotNull()).select("game_id", "date", "team_code", "win")
    marker = rows.groupBy("team_code").agg(
        F.count(F.lit(1)).alias("games"), F.sum("win").cast("long").alias("wins"), F.max("date").alias("last_date"))
    ends = marker.select(F.lit("￿").alias("game_id"), F.lit(None).cast("date").alias("date"), "team_code",
                         F.lit(None).cast("int").alias("win"), F.lit(True).alias("_end"))
    seq = rows.withColumn("_end", F.lit(False)).unionByName(ends)
    order = [F.col("date").asc_nulls_last(), F.col("game_id").asc_nulls_last()]
    block = H.day_block(F.col("date"))
    seq = H.with_position(seq, ["team_code"], order, block, "_pos")
    seq = H.trailing(seq, ["team_code"], "_pos", {"last10_winrate": (LAST_GAMES, F.avg("win"))})
    seq = H.prior_ewma(seq, ["team_code"], order, block, F.col("win"), "trend", span=TREND_SPAN)
    at_end = seq.where("_end").select("team_code", "last10_winrate", "trend")
    return marker.join(at_end, on="team_code", how="left").select(*TEAM_FORM_COLUMNS)


def start_team_form(spark: SparkSession, data_dir: str, table_root: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    firsts = first_records_table(spark, f"{table_root}/firsts")
    form = KeyedTable(spark, f"{table_root}/form", ["team_code"])

    def teams_of(records: DataFrame) -> DataFrame:
        return records.select(F.explode(F.array("homeTeam", "awayTeam")).alias("team_code")) \
            .where(F.col("team_code").isNotNull())

    def update(batch: DataFrame, epoch: int) -> None:
        # Teams whose history changes: those of the updated games, before and after the update.
        before = firsts.current()
        touched = teams_of(batch)
        if before is not None:
            touched = touched.unionByName(teams_of(before.join(batch.select("game_id"), "game_id", "left_semi")))
        # Stored before the first write: a rerun after a stop no longer sees a changed game's old teams.
        name = batch_name(spark, checkpoint, epoch)
        stored = f"{table_root}/touched/{name}"
        if not path_exists(spark, f"{stored}/_SUCCESS"):
            touched.distinct().write.mode("overwrite").parquet(stored)
        touched = spark.read.schema("team_code string").parquet(stored)
        firsts.apply(name, batch)
        index = index_from_first_records(firsts.current())
        games = index.join(touched.withColumnRenamed("team_code", "home_team"), "home_team", "left_semi") \
            .unionByName(index.join(touched.withColumnRenamed("team_code", "away_team"), "away_team", "left_semi")) \
            .distinct()
        fresh = build_team_form(games).join(touched, "team_code", "left_semi")
        form.apply(name, lambda current: fresh if current is None else
                   current.join(touched, "team_code", "left_anti").unionByName(fresh.select(*current.columns)))

    writer = first_records_stream(spark, data_dir).writeStream.outputMode("update").foreachBatch(update) \
        .option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def live_team_form_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, running results after its latest game, maintained from a schedule stream."""
    root = work_path(spark, f"dugout-form-stream-{uuid.uuid4().hex}")
    run_available(start_team_form(spark, data_dir, root, f"{root}/checkpoint"))
    current = KeyedTable(spark, f"{root}/form", ["team_code"]).current()
    if current is None:
        return build_team_form(index_from_first_records(first_by(
            read_raw(spark, data_dir, "game_schedule").limit(0).withColumn("game_id", F.lit(None).cast("string")),
            ["game_id"], FIRST_RECORD_ORDER, [c for c in RAW_SCHEMAS["game_schedule"].fieldNames()])))
    return current.select(*TEAM_FORM_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): after all input, each stream equals its batch counterpart.

LINEUP_STREAM_INGEST_SQL = f"SELECT {', '.join(STREAM_LINEUP_COLUMNS)} FROM ({LINEUPS_FLAT_SQL}) l"
PLAYER_LOG_STREAM_UPSERT_SQL = (f"SELECT file_name, game_key, player_id, fetched_at, H, IP "
                                f"FROM ({PLAYER_LOG_UPSERT_SQL}) u")
SCHEDULE_STREAM_GAME_INDEX_SQL = f"SELECT {', '.join(STREAM_INDEX_COLUMNS)} FROM ({GAME_INDEX_SQL}) g"
LIVE_TEAM_FORM_STREAM_SQL = f"""
WITH ranked AS (
  SELECT team_code, date, win,
         row_number() OVER (PARTITION BY team_code ORDER BY date DESC NULLS FIRST, game_id DESC) - 1 AS i
  FROM ({TEAM_GAME_RESULTS_SQL}) r WHERE team_code IS NOT NULL
)
SELECT team_code, count(*) AS games, sum(win) AS wins,
       avg(CASE WHEN i < {LAST_GAMES} THEN win END) AS last10_winrate,
       sum(power(1 - 2 / ({TREND_SPAN} + 1), i) * win) / sum(power(1 - 2 / ({TREND_SPAN} + 1), i)) AS trend,
       max(date) AS last_date
FROM ranked GROUP BY team_code
"""
