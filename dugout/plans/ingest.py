"""Ingestion bookkeeping: what still has to be fetched, the merged player-log table, validation.

* ``pending_extracts``: raw files that are wanted but not landed (or landed broken), so a
  fetcher can resume after a stop.
* ``player_log_upsert``: a persistent table of the latest fetch of every player game entry,
  merged batch by batch (``dugout.sources.keyed_table``); a batch log makes reruns neither lose
  nor repeat a batch, and the merge itself (keep the greatest fetch) gives the same table for any
  batch order or repeats.
* ``log_validation``: count-rule checks on raw entries, with a quarantine of failing rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.plans.base import REGULAR_SEASON, newest, player_id_of_file
from dugout.session import work_path
from dugout.sources.documents import landed_documents, landed_files, parsed, records
from dugout.sources.keyed_table import MergedTable
from dugout.sources.tables import read_raw

# Seasons and team-batting periods a complete landing holds.
SEASONS = (2023, 2024, 2025)
TEAM_BATTING_PERIODS = ("full", "d30")
# A landed file this size or smaller is a broken download and counts as missing.
BROKEN_FILE_BYTES = 10


def wanted_files(schedule: DataFrame, roster: DataFrame, seasons: Sequence[int] = SEASONS,
                 periods: Sequence[str] = TEAM_BATTING_PERIODS) -> DataFrame:
    """Every raw file a complete landing holds: (path, kind)."""
    games = schedule.where((F.col("leagueType") == REGULAR_SEASON) & F.col("s_no").isNotNull()) \
        .select(F.concat(F.lit("lineups/"), F.col("s_no").cast("string"), F.lit(".json")).alias("path"),
                F.lit("lineups").alias("kind"))
    players = roster.where(F.col("p_no").isNotNull()).select("p_no").distinct() \
        .select(F.explode(F.array(*[F.format_string("player_day/%d_%d.json", F.col("p_no"), F.lit(y))
                                    for y in seasons])).alias("path"), F.lit("player_day").alias("kind"))
    team_batting = [f"team_batting/team_batting_{y}_{p}.json" for y in seasons for p in periods]
    teams = schedule.sparkSession.createDataFrame([(p, "team_batting") for p in team_batting], "path string, kind string")
    return games.unionByName(players).unionByName(teams).distinct()


def build_pending_extracts(schedule: DataFrame, roster: DataFrame, landed: DataFrame) -> DataFrame:
    """Wanted files not landed with more than ``BROKEN_FILE_BYTES`` bytes."""
    good = landed.where(F.col("size_bytes") > BROKEN_FILE_BYTES).select("path")
    return wanted_files(schedule, roster).join(good, on="path", how="left_anti")


def pending_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files still to fetch."""
    return build_pending_extracts(read_raw(spark, data_dir, "game_schedule"), read_raw(spark, data_dir, "roster_snapshots"),
                                  read_raw(spark, data_dir, "landed_files"))


def pending_in_folder(spark: SparkSession, root: str) -> DataFrame:
    """Raw files still to fetch into a landing folder, by the schedules and rosters that it holds already."""
    found = parsed(landed_documents(spark, root))
    return build_pending_extracts(records(found, "game_schedule"), records(found, "roster_snapshots"), landed_files(spark, root))


# ---------------------------------------------------------------------------------------------
# Persistent latest-fetch table

ENTRY_KEYS = ["file_name", "game_key"]


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Latest fetch per (file_name, game_key) over a stored table and a new batch.

    Keeping the greatest fetch is associative, commutative and idempotent, so any batching,
    arrival order or repeated batch gives the same table. Rows tying on the fetch are told apart by the other columns.
    """
    rows = batch if current is None else current.unionByName(batch.select(*current.columns))
    payload = [c for c in rows.columns if c not in ENTRY_KEYS]
    return newest(rows, ENTRY_KEYS, ["fetched_at", *[c for c in payload if c != "fetched_at"]])


def player_log_table(spark: SparkSession, root: str) -> MergedTable:
    """The persistent latest-fetch table of player game entries stored under ``root``."""
    return MergedTable(spark, root, lambda rows: merge_latest(None, rows))


def apply_entry_batch(table: MergedTable, batch_id: str, batch: DataFrame) -> bool:
    """Merge one batch of fetched entries into the table (skipped if already applied)."""
    return table.apply(batch_id, batch)


def fetch_month_batches(entries: DataFrame, staging: str) -> list[tuple[str, DataFrame]]:
    """Cut raw entries into batches by fetch month (every row falls in exactly one batch).

    The entries are written once under ``staging``, partitioned by month, and each batch reads
    its own partition, so replaying a long history scans the raw table once. A batch is named after
    its month and content, so entries that arrive later for an old month are a new batch.
    """
    month = F.coalesce(F.date_format("fetched_at", "yyyy-MM"), F.lit("unknown"))
    entries.withColumn("fetch_month", month).write.mode("overwrite").partitionBy("fetch_month").parquet(staging)
    staged = entries.sparkSession.read.parquet(staging)
    cols = entries.columns
    content = F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("content")
    months = sorted((str(m), rows, digest) for m, rows, digest in staged.groupBy("fetch_month").agg(F.count("*"), content).collect())
    return [(f"fetched-{m}-{rows}-{digest}", staged.where(F.col("fetch_month").cast("string") == m).select(*cols))
            for m, rows, digest in months]


UPSERT_COLUMNS = ["file_name", "game_key", "player_id", "fetched_at", "battingOrder", "t_code", "H", "IP", "ER", "NP"]


def player_log_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the fetched entries into the persistent table in ``table_dir``, one fetch month per batch.

    Batches that an earlier call has merged there are skipped, so a stopped or repeated call goes on where the last
    one ended. Without ``table_dir``, a new table is begun under the checkpoint folder.
    """
    root = work_path(spark, f"dugout-player-log-{uuid.uuid4().hex}")
    table = player_log_table(spark, table_dir or f"{root}/table")
    for batch_id, batch in fetch_month_batches(read_raw(spark, data_dir, "player_day_entries"), f"{root}/staged"):
        apply_entry_batch(table, batch_id, batch)
    current = table.current()
    if current is None:
        current = read_raw(spark, data_dir, "player_day_entries").limit(0)
    return current.withColumns({"player_id": player_id_of_file("file_name"), "fetched_at": F.col("fetched_at").cast("timestamp")}) \
        .select(*UPSERT_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Validation

COUNT_COLUMNS = ["G", "GS", "PA", "AB", "H", "H2", "H3", "HR", "RBI", "BB", "HBP", "SO", "SF", "SB", "CS", "R", "ER",
                 "TBF", "NP"]


def validation_rules() -> dict[str, F.Column]:
    """Rule name -> failure condition; a rule fails only when all its operands are present."""
    c = F.col
    tenths = (c("IP") - F.floor(c("IP"))) * F.lit(10.0)
    thirds = (F.abs(tenths - F.round(tenths)) < 1e-6) & F.round(tenths).isin(0, 1, 2)
    negative = F.lit(False)
    for name in COUNT_COLUMNS:
        negative = negative | F.coalesce(c(name) < 0, F.lit(False))
    return {
        "ab_gt_pa": F.coalesce(c("AB") > c("PA"), F.lit(False)),
        "h_gt_ab": F.coalesce((c("H") > c("AB")) & c("battingOrder").isNotNull(), F.lit(False)),
        "xbh_gt_h": F.coalesce(c("H2") + c("H3") + c("HR") > c("H"), F.lit(False)),
        "er_gt_r": F.coalesce(c("ER") > c("R"), F.lit(False)),
        "bad_innings": F.coalesce(~thirds, F.lit(False)),
        "negative": negative,
    }


def quarantine(entries: DataFrame) -> DataFrame:
    """One row per (failing entry, rule it breaks), with the entry's columns."""
    rules = validation_rules()
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]), lambda r: r.isNotNull())
    return entries.withColumn("rule", F.explode(failed))


def passing(entries: DataFrame) -> DataFrame:
    """Entries that break no rule, unchanged."""
    any_fail = F.lit(False)
    for cond in validation_rules().values():
        any_fail = any_fail | cond
    return entries.where(~any_fail)


def rule_report(failing: DataFrame) -> DataFrame:
    """Per rule: rows of a quarantine table and distinct files among them (0 for rules nothing breaks)."""
    counts = failing.groupBy("rule").agg(F.count(F.lit(1)).alias("failed_rows"),
                                                    F.count_distinct("file_name").alias("failed_files"))
    names = failing.sparkSession.createDataFrame([(r,) for r in validation_rules()], "rule string")
    return names.join(counts, on="rule", how="left").select(
        "rule", F.coalesce("failed_rows", F.lit(0)).cast("long").alias("failed_rows"),
        F.coalesce("failed_files", F.lit(0)).cast("long").alias("failed_files"))


def log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows and files per count rule over all player entries."""
    return rule_report(quarantine(read_raw(spark, data_dir, "player_day_entries")))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.

PENDING_EXTRACTS_SQL = f"""
WITH wanted AS (
  SELECT DISTINCT 'lineups/' || CAST(s_no AS VARCHAR) || '.json' AS path, 'lineups' AS kind
  FROM game_schedule WHERE leagueType = {REGULAR_SEASON} AND s_no IS NOT NULL
  UNION
  SELECT DISTINCT 'player_day/' || CAST(p_no AS VARCHAR) || '_' || CAST(y AS VARCHAR) || '.json', 'player_day'
  FROM roster_snapshots, (SELECT unnest([{", ".join(str(y) for y in SEASONS)}]) AS y) ys WHERE p_no IS NOT NULL
  UNION
  SELECT 'team_batting/team_batting_' || CAST(y AS VARCHAR) || '_' || p || '.json', 'team_batting'
  FROM (SELECT unnest([{", ".join(str(y) for y in SEASONS)}]) AS y) ys,
       (SELECT unnest([{", ".join(repr(p) for p in TEAM_BATTING_PERIODS)}]) AS p) ps
)
SELECT path, kind FROM wanted
WHERE path NOT IN (SELECT path FROM landed_files WHERE size_bytes > {BROKEN_FILE_BYTES} AND path IS NOT NULL)
"""

PLAYER_LOG_UPSERT_SQL = """
SELECT file_name, game_key, split_part(file_name, '_', 1) AS player_id, fetched_at, battingOrder, t_code, H, IP, ER, NP
FROM (SELECT *, row_number() OVER (PARTITION BY file_name, game_key ORDER BY fetched_at DESC) AS rn
      FROM player_day_entries) WHERE rn = 1
"""

LOG_VALIDATION_SQL = f"""
WITH flagged AS (
  SELECT file_name, unnest([
    CASE WHEN AB > PA THEN 'ab_gt_pa' END,
    CASE WHEN H > AB AND battingOrder IS NOT NULL THEN 'h_gt_ab' END,
    CASE WHEN H2 + H3 + HR > H THEN 'xbh_gt_h' END,
    CASE WHEN ER > R THEN 'er_gt_r' END,
    CASE WHEN round((IP - floor(IP)) * 10) NOT IN (0, 1, 2)
      OR abs((IP - floor(IP)) * 10 - round((IP - floor(IP)) * 10)) >= 1e-6 THEN 'bad_innings' END,
    CASE WHEN {" OR ".join(f"coalesce({c} < 0, false)" for c in COUNT_COLUMNS)} THEN 'negative' END
  ]) AS rule FROM player_day_entries
), rules AS (
  SELECT unnest(['ab_gt_pa', 'h_gt_ab', 'xbh_gt_h', 'er_gt_r', 'bad_innings', 'negative']) AS rule
)
SELECT r.rule, count(f.rule) AS failed_rows, count(DISTINCT f.file_name) AS failed_files
FROM rules r LEFT JOIN flagged f ON r.rule = f.rule GROUP BY r.rule
"""
