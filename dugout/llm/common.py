"""Helpers shared by the corpus operators: table scans, written intermediates, connected components."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.session import work_path
from dugout.sources.tables import table_path

#: White space between words: tab, line feed, vertical tab, form feed, carriage return, space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file inside ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def portions(batches: Iterator[pa.RecordBatch], rows: int, size: int) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each has at most ``rows`` rows and, unless it is one row, ``size`` bytes of text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            full = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right"))
            stop = min(max(full, at + 1), at + rows)
            yield batch.slice(at, stop - at)
            at = stop


def arrow_column(read: Callable[[pa.Array], pa.Array], kind: str) -> Callable[..., Column]:
    """A column function of one column that ``read`` computes batch by batch.

    Memory freed after a batch goes back to the system, because Spark keeps Python workers for later stages.
    """
    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield read(batch)
            del batch
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(each, kind)


class Scratch:
    """Tables that a job writes for itself under the shared checkpoint folder.

    Writing cuts the lineage: after a lost executor Spark reads the table again instead of
    repeating the work before it. ``drop`` deletes a table that this object wrote.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_path(spark, f"{job}-{uuid.uuid4().hex}")
        self._paths: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self._paths)}"
        df.write.option("compression", "zstd").parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths.append((saved, path))
        return saved

    def drop(self, saved: DataFrame) -> None:
        written = next(path for table, path in self._paths if table is saved)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """Connected components of undirected ``links`` (a, b: long): one row (node, component) per node
    that has a link to another one; ``component`` is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, over to the smallest node it knows. Each step is a grouped minimum (combined before
    the shuffle) and an equi-join, so no task holds a component. Chains shrink by halving.
    """
    edges = scratch.save(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = (small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        after = scratch.save(small)
        found = after.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        scratch.drop(edges)
        edges = after
        if found == state:
            break
        state = found
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
