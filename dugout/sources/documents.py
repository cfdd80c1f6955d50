"""Landed JSON documents as the typed raw tables that all jobs read.

A document is one JSON object. Some of its keys are metadata; the others hold records, and what a key
means depends on the folder: a list of games, a team's players, a game's entry, or one player.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.functions.dates import date_from_parts
from dugout.schemas import RAW_SCHEMAS
from dugout.session import work_path
from dugout.sources.tables import read_table, table_path, write_table

METADATA_KEYS = ("result_cd", "result_msg", "update_time")
#: Per table: its folder, whether a key holds a list of records, and the columns that are not in the records.
LAYOUTS = {
    "game_schedule": ("games", True, ("source_file", "list_key", "elem_pos")),
    "lineup_entries": ("lineups", True, ("file_game_id", "team_key")),
    "player_day_entries": ("player_day", False, ("file_name", "game_key", "fetched_at")),
    "roster_snapshots": ("roster", False, ("file_stem", "entry_key")),
}


#: Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "allowNumericLeadingZeros": "false"}


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """The files below a landing folder, as the listing that the extract jobs read; no content is read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    path = _landed_path("path")
    return found.select(path.alias("path"), F.substring_index(path, "/", 1).alias("folder"), F.col("length").alias("size_bytes"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def landed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON file below a landing folder: path, whole body and time of modification."""
    found = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json")
    return found.select(_landed_path("_metadata.file_path").alias("path"), F.col("value").alias("body"),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"))


def _landed_path(uri: str) -> Column:
    """``folder/name`` of a file's address."""
    return F.url_decode(F.replace(F.substring_index(uri, "/", -2), F.lit("+"), F.lit("%2B")))


def parsed(documents: DataFrame) -> DataFrame:
    """``documents`` with folder, file and ``content``: the object's keys and values as text, null if it is broken.

    A body must be one whole, valid object. Spark's parser stops after the first value, so the body is read
    once inside a list and once inside an object: what follows it can't end both. ``typed`` tells an object
    from text that looks like one; it is null where an object repeats a name.
    """
    inside = lambda left, right, kind: F.from_json(F.concat(F.lit(left), "body", F.lit(right)), kind, STRICT)
    listed, held = inside("[", "]", "array<map<string,string>>"), inside('{"body":', "}", "map<string,map<string,string>>")
    whole = F.when((F.size(listed) == 1) & held.isNotNull(), F.get(listed, F.lit(0)))
    folder = F.when(F.contains("path", F.lit("/")), F.substring_index("path", "/", 1))
    fetched = F.col("modified_at") if "modified_at" in documents.columns else F.lit(None).cast("timestamp_ntz")
    return documents.select("path", folder.alias("folder"), F.substring_index("path", "/", -1).alias("file"), fetched.alias("modified_at"),
                            whole.alias("content"), F.from_json("body", "map<string,variant>", STRICT).alias("typed"))


def _is(kind: str, text: Column, typed: Column) -> Column:
    """Whether a value is an OBJECT or an ARRAY."""
    return text.startswith({"OBJECT": "{", "ARRAY": "["}[kind]) & F.coalesce(F.schema_of_variant(typed).startswith(kind), F.lit(True))


def objects(documents: DataFrame) -> DataFrame:
    """Every object that a sound document holds under a key of its own, or in a list there.

    Rows: path, folder, file, fetched_at, key, place in the list (null outside one) and the object as text.
    """
    updated = F.coalesce(F.element_at("content", "update_time").try_cast("timestamp_ntz"), "modified_at")
    # Each value takes only its own kind along: whole documents beside every value would grow with the square of their size.
    held = F.transform(F.map_entries("content"), lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"), F.try_element_at("typed", e["key"]).alias("kind")))
    entries = documents.where("content is not null").select("path", "folder", "file", updated.alias("fetched_at"), F.inline(held))
    entries = entries.where(~F.col("key").isin(*METADATA_KEYS))
    kept = ["path", "folder", "file", "fetched_at", "key"]
    single = entries.where(_is("OBJECT", F.col("value"), F.col("kind"))).select(*kept, F.lit(None).cast("int").alias("place"), F.col("value").alias("object"))
    kinds = F.coalesce(F.try_variant_get("kind", "$", "array<variant>"), F.array().cast("array<variant>"))
    elements = F.arrays_zip(F.from_json("value", "array<string>").alias("text"), kinds.alias("kind"))
    listed = (entries.where(_is("ARRAY", F.col("value"), F.col("kind"))).select(*kept, F.posexplode(elements).alias("place", "element"))
              .where(_is("OBJECT", F.col("element.text"), F.col("element.kind"))).select(*kept, "place", F.col("element.text").alias("object")))
    return single.unionByName(listed)


def _typed(text: Column, kind: T.DataType) -> Column:
    """Numbers may come as text; what can't be read is null."""
    if isinstance(kind, (T.IntegerType, T.LongType)):
        return F.coalesce(text.try_cast(kind), text.try_cast("double").try_cast(kind))
    return text if isinstance(kind, T.StringType) else text.try_cast(kind)


def records(documents: DataFrame, table: str) -> DataFrame:
    """The records of one raw table in the parsed documents, with that table's columns and types."""
    folder, listed, own = LAYOUTS[table]
    schema, stem = RAW_SCHEMAS[table], F.regexp_replace("file", r"\.json$", "")
    fields = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields if f.name not in own])
    rows = objects(documents.where(F.col("folder") == folder)).where(F.col("place").isNotNull() if listed else F.col("place").isNull())
    rows = rows.withColumn("record", F.from_json("object", fields))
    given = {"source_file": F.col("file"), "file_name": F.col("file"), "file_game_id": stem, "file_stem": stem, "elem_pos": F.col("place"),
             "fetched_at": F.col("fetched_at")}
    return rows.select(*[
        (given.get(f.name, F.col("key")) if f.name in own else _typed(F.col(f"record.{f.name}"), f.dataType)).alias(f.name) for f in schema.fields])


def document_faults(documents: DataFrame) -> DataFrame:
    """Per document its path, folder and fault: 'broken', 'empty' (it holds no record) or null.

    Schedules and lineups keep their records in lists, player files and rosters as single values; in any other
    folder both count.
    """
    found = parsed(documents)
    lists = [folder for folder, listed, _ in LAYOUTS.values() if listed]
    singles = [folder for folder, listed, _ in LAYOUTS.values() if not listed]
    fits = F.coalesce(~F.col("folder").isin(*singles), F.lit(True)) & F.col("place").isNotNull() | F.coalesce(~F.col("folder").isin(*lists), F.lit(True)) & F.col("place").isNull()
    filled = objects(found).where(fits).select("path").distinct().withColumn("filled", F.lit(True))
    fault = F.when(F.col("content").isNull(), "broken").when(F.col("filled").isNull(), "empty")
    return found.join(filled, "path", "left").select("folder", "path", fault.alias("fault"))


def broken_document_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed documents to be fetched again; ``document_counts`` beside it has sound, broken and empty ones per folder."""
    out_dir = out_dir or work_path(spark, f"dugout-document-report-{uuid.uuid4().hex}")
    write_table(document_faults(spark.read.parquet(table_path(data_dir, "raw_documents"))), f"{out_dir}/documents")
    checked = read_table(spark, f"{out_dir}/documents")
    counts = {name: F.count_if(F.col("fault").eqNullSafe(F.lit(fault))) for name, fault in (("sound", None), ("broken", "broken"), ("empty", "empty"))}
    write_table(checked.groupBy("folder").agg(*[n.alias(name) for name, n in counts.items()]), f"{out_dir}/document_counts")
    return checked.where("fault is not null")


def ingest_documents(spark: SparkSession, documents: DataFrame, out_dir: str) -> None:
    """Write the four raw tables and the list of broken documents under ``out_dir``."""
    found = parsed(documents)
    for table in LAYOUTS:
        write_table(records(found, table), table_path(out_dir, table))
    write_table(found.where("content is null").select("path"), table_path(out_dir, "broken_documents"))


def raw_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player listed in the landed documents, with the game's date, the player's line and registration."""
    out = work_path(spark, f"dugout-documents-{uuid.uuid4().hex}")
    ingest_documents(spark, spark.read.parquet(table_path(data_dir, "raw_documents")), out)
    games, lineups, entries, roster = (read_table(spark, table_path(out, t)) for t in LAYOUTS)
    listed = lineups.select(F.coalesce(F.col("s_no").cast("string"), "file_game_id").alias("game_id"),
                            F.coalesce(F.col("t_code").cast("string"), "team_key").alias("team_code"),
                            F.col("p_no").cast("string").alias("player_id"), F.col("p_name").alias("player_name"), "position",
                            F.col("battingOrder").alias("batting_order"), "starting")
    dates = games.select(F.col("s_no").cast("string").alias("game_id"), date_from_parts(F.col("year"), F.col("month"), F.col("day")).alias("date"))
    lines = entries.select(F.col("game_key").alias("game_id"), F.substring_index("file_name", "_", 1).alias("player_id"), "PA", "H", "HR", "BB", "SO", "IP")
    registered = roster.select(F.col("p_no").cast("string").alias("player_id"), "pj_date")
    return (listed.join(dates, "game_id", "left").join(lines, ["game_id", "player_id"], "left").join(registered, "player_id", "left")
            .select("game_id", "team_code", "player_id", "player_name", "position", "batting_order", "starting", "date", "PA", "H", "HR", "BB", "SO", "IP", "pj_date"))
