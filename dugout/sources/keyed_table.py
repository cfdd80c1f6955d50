"""Persistent keyed Parquet tables updated batch by batch, safe to rerun after a stop.

:class:`KeyedTable` rewrites the table per batch (for small tables and arbitrary updates);
:class:`MergedTable` stores batches as they come and compacts them now and then (for large
tables merged by an order-independent rule).


Layout under ``root``: ``data/v<N>`` holds version N of the table and ``log`` is an append-only
Parquet table of (batch_id, version). Applying a batch writes the next version and then appends
its log row; a batch whose id is already logged is skipped, so a restarted job neither loses nor
repeats a batch. A crash between the two writes leaves an unlogged version that the rerun
overwrites. Readers always see the latest logged version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark, self.root, self.keys = spark, root, list(keys)

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/log")
        except AnalysisException:
            return None

    def applied(self) -> set[str]:
        log = self._log()
        return set() if log is None else {r["batch_id"] for r in log.select("batch_id").distinct().collect()}

    def version(self) -> int:
        log = self._log()
        if log is None:
            return 0
        return int(log.agg(F.max("version").alias("v")).first()["v"] or 0)

    def current(self) -> DataFrame | None:
        v = self.version()
        return None if v == 0 else self.spark.read.parquet(f"{self.root}/data/v{v}")

    def apply(self, batch_id: str, step: Callable[[DataFrame | None], DataFrame]) -> bool:
        """Write ``step(current)`` as the next version under ``batch_id``; False if already applied."""
        if batch_id in self.applied():
            return False
        nxt = self.version() + 1
        step(self.current()).write.mode("overwrite").parquet(f"{self.root}/data/v{nxt}")
        self.spark.createDataFrame([(batch_id, nxt)], "batch_id string, version int") \
            .write.mode("append").parquet(f"{self.root}/log")
        return True

    def upsert(self, batch_id: str, updates: DataFrame) -> bool:
        """Replace the rows whose keys appear in ``updates`` and add the new ones."""
        def step(current: DataFrame | None) -> DataFrame:
            if current is None:
                return updates
            kept = current.join(updates.select(*self.keys), on=self.keys, how="left_anti")
            return kept.unionByName(updates.select(*current.columns))
        return self.apply(batch_id, step)

    def append(self, batch_id: str, rows: DataFrame) -> bool:
        """Add rows (the table is then a log rather than keyed)."""
        def step(current: DataFrame | None) -> DataFrame:
            return rows if current is None else current.unionByName(rows.select(*current.columns))
        return self.apply(batch_id, step)


class MergedTable:
    """A keyed table kept as its latest compaction plus the batches merged since.

    For merges that can be applied in any grouping (such as "keep the latest fetch per key"),
    rewriting the whole table per batch makes every batch cost the size of the table. Here a
    batch costs its own size:

    * ``batches/<batch_id>`` holds each applied batch's rows as received;
    * ``compactions/c<seq>`` holds ``reduce`` of everything logged before it;
    * ``log`` is an append-only Parquet table of (seq, kind, name), one row per applied batch or
      compaction. A folder without a log row is unfinished work and is overwritten on rerun.

    The table is ``reduce`` over the latest compaction and the batches logged after it. Every
    ``compact_every`` batches that result is written as a new compaction, so a read never merges
    more than that many batches into the last compaction. A batch id already in the log is
    skipped, so a restarted job neither loses nor repeats a batch. ``reduce`` must give the same
    table for any grouping, order or repetition of its input rows.
    """

    def __init__(self, spark: SparkSession, root: str, reduce: Callable[[DataFrame], DataFrame],
                 compact_every: int = 8):
        self.spark, self.root, self.reduce, self.compact_every = spark, root, reduce, compact_every
        self._log_rows: list[tuple[int, str, str]] | None = None

    def _entries(self) -> list[tuple[int, str, str]]:
        """The log, read once; this object is the table's only writer while it is in use."""
        if self._log_rows is None:
            try:
                rows = self.spark.read.parquet(f"{self.root}/log").collect()
            except AnalysisException:
                rows = []
            self._log_rows = sorted((int(r["seq"]), r["kind"], r["name"]) for r in rows)
        return list(self._log_rows)

    def _append_log(self, seq: int, kind: str, name: str) -> None:
        self.spark.createDataFrame([(seq, kind, name)], "seq long, kind string, name string") \
            .write.mode("append").parquet(f"{self.root}/log")
        self._entries()
        self._log_rows.append((seq, kind, name))

    @staticmethod
    def _pending(entries: list[tuple[int, str, str]]) -> tuple[str | None, list[str]]:
        last_compaction, batches = None, []
        for _, kind, name in entries:
            if kind == "compaction":
                last_compaction, batches = name, []
            else:
                batches.append(name)
        return last_compaction, batches

    def applied(self) -> set[str]:
        return {name for _, kind, name in self._entries() if kind == "batch"}

    def current(self) -> DataFrame | None:
        """The merged table, or None before the first batch."""
        compaction, batches = self._pending(self._entries())
        parts = [f"{self.root}/compactions/{compaction}"] if compaction else []
        parts += [f"{self.root}/batches/{b}" for b in batches]
        if not parts:
            return None
        rows = self.spark.read.parquet(*parts)
        return rows if (compaction and not batches) else self.reduce(rows)

    def apply(self, batch_id: str, rows: DataFrame) -> bool:
        """Merge one batch; False if a batch with this id was already applied."""
        entries = self._entries()
        if any(kind == "batch" and name == batch_id for _, kind, name in entries):
            return False
        rows.write.mode("overwrite").parquet(f"{self.root}/batches/{batch_id}")
        seq = (entries[-1][0] if entries else 0) + 1
        self._append_log(seq, "batch", batch_id)
        if len(self._pending(self._entries())[1]) >= self.compact_every:
            self.compact()
        return True

    def compact(self) -> None:
        """Write the merged table as a new compaction (a no-op when nothing is pending)."""
        entries = self._entries()
        compaction, batches = self._pending(entries)
        if not batches:
            return
        seq = (entries[-1][0] if entries else 0) + 1
        name = f"c{seq}"
        self.current().write.mode("overwrite").parquet(f"{self.root}/compactions/{name}")
        self._append_log(seq, "compaction", name)
