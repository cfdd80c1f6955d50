"""Table scans and sinks.

Raw tables are Parquet files named after the table inside one data folder. They are read with
their declared schema so that Parquet column pruning and filter pushdown apply and no type is
inferred. Produced tables are written as Parquet directories (overwritten as a whole), or
appended per batch by the streaming and incremental jobs.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dugout import __version__
from dugout.schemas import RAW_SCHEMAS
from dugout.session import work_path


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> None:
    """Write a produced table as Parquet, replacing the previous version by default."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_ordered(df: DataFrame, path: str, order: list) -> None:
    """Write a table whose files, read in name order, list the rows in ``order``.

    A range-partitioned sort: each output file holds one key range, so no single task sorts the
    whole table.
    """
    df.orderBy(*order).write.mode("overwrite").parquet(path)


def input_digest(df: DataFrame) -> str:
    """Digest of the paths, sizes and times of change of all files that ``df`` reads; no file is opened."""
    paths = [unquote(p) for p in df.inputFiles()]
    if not paths:
        return "0"
    files = df.sparkSession.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    n, digest = files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{n}-{digest % (1 << 64):016x}"


def write_if_changed(df: DataFrame, path: str, write: Callable[[DataFrame, str], None] = write_table) -> None:
    """Write a table unless it stands at ``path`` already, made from the same files by the same library version.

    A finished table is marked by an empty file in its own folder, which readers ignore. Overwriting the
    table removes the mark first, so a table that a failed run left half-written is written again.
    """
    spark = df.sparkSession
    mark = f"{path}/_made-by-{__version__}-from-{input_digest(df)}"
    if not path_exists(spark, mark):
        write(df, path)
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(mark)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(hpath)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write a table into a fresh folder under the shared checkpoint folder and read it back.

    For tables that later steps read several times: each reading would otherwise do all work before it anew.
    """
    spark = df.sparkSession
    path = work_path(spark, f"dugout-{name}-{uuid.uuid4().hex}")
    write_table(df, path)
    return read_table(spark, path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark is configured for."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any file system Spark is configured for."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str,
                   optional: bool = False) -> DataFrame | None:
    """Read a headered CSV table (a file or a folder of parts) with a declared schema.

    A leading byte-order mark is ignored, and a value that does not fit its column becomes NULL.
    When ``optional`` is set, an absent table gives None, so the features built on it are left out.
    """
    if optional and not path_exists(spark, path):
        return None
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("encoding", "UTF-8").csv(path))


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as headered UTF-8 CSV parts under ``path``, replacing an earlier version."""
    df.write.mode("overwrite").option("header", True).csv(path)
