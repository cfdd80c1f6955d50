"""Remove every passage of a given length that also stands earlier in the corpus.

What a suffix array would put side by side, suffixes that agree over the whole length, is found in
three steps that each hold one bucket at a time:

1. Cover sample: a hash picks a position in every window of the length. It depends on the window's
   bytes alone, so equal windows pick the same place (about 3 % of positions are picked). Windows that
   follow each other and pick the same place form a run, and the run's text gets a name.
2. A bucket holds the runs whose picked bytes agree. Sorted by name, then by place in the corpus, all
   runs but the first of a name are repeated as a whole; that settles long ties.
3. Runs with different names in one bucket may still share some windows. Only their windows are named
   one by one and sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import Scratch, portions, read_table

#: Length of a passage, and of the bytes by which a window's place is picked.
LENGTH, PICKED = 100, 24
#: Windows looked at together; bounds the memory for hashes.
BLOCK = 1 << 20
#: Texts that one message can number.
MESSAGE_DOCS = 1 << 16
#: Bytes of text whose runs are compared before they are sent.
MESSAGE_BYTES = 32 << 20

_BYTE_HASHES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)

_RUNS = "shard int, docs binary, picked binary, high binary, low binary, holders binary, starts binary, sizes binary, repeated binary"
_WINDOWS = "shard int, docs binary, windows binary, holders binary, starts binary"
_RANGES = "doc_id long, start long, stop long, picked long"


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(29)) * _ODD
    return h ^ h >> np.uint64(32)


def _doubled(h: np.ndarray, size: int) -> np.ndarray:
    """Hashes of 2 * size bytes from those of size bytes; the last ones run into nothing."""
    out = h * (_ODD + np.uint64(2 * size))
    out[:-size] += h[size:]
    return out


def byte_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At every position the hash of the next PICKED bytes and of the next 64."""
    h, size = _BYTE_HASHES[data], 1
    while size < 64:
        h = _doubled(h, size)
        size *= 2
        if size == 16:
            short = h.copy()
            short[:-(PICKED - 16)] += _ODD * h[PICKED - 16:]
    return _mix(short), h


def _least(h: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the next ``width`` values at every position that has so many."""
    size = 1
    while 2 * size <= width:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    return np.minimum(h[:len(h) - (width - size)], h[width - size:])


def window_names(h64: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Names of the texts of 64 to 192 bytes that begin at ``starts``, from three parts that cover them."""
    middle, end = starts + (sizes - 64) // 2, starts + sizes - 64
    return _mix(_mix(_mix(h64[starts]) + h64[middle]) + h64[end] + np.uint64(1) * np.asarray(sizes, np.uint64))


def runs(data: np.ndarray, usable: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of usable windows that pick the same place: start, number of windows, picked hash, name."""
    for at in range(0, len(usable), BLOCK):
        ok = usable[at:at + BLOCK]
        if not ok.any():
            continue
        part = np.zeros(len(ok) + 2 * LENGTH, np.uint8)
        there = data[at:at + len(part)]
        part[:len(there)] = there
        short, h64 = byte_hashes(part)
        least = _least(short, LENGTH - PICKED + 1)[:len(ok)]
        new = np.ones(len(ok), bool)
        new[1:] = (least[1:] != least[:-1]) | (short[:len(ok) - 1] == least[:-1]) | (ok[1:] != ok[:-1])
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(ok)))
        first, sizes = first[ok[first]], sizes[ok[first]]
        yield first + at, sizes, _mix(least[first]) >> np.uint64(32), window_names(h64, first, sizes + LENGTH - 1) >> np.uint64(16)


def merged(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranges of documents' windows with those that touch joined."""
    order = np.lexsort((starts, docs))
    docs, starts, stops = docs[order], starts[order], stops[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > stops[:-1])
    first = np.flatnonzero(new)
    return docs[first], starts[first], np.maximum.reduceat(stops, first) if len(first) else stops


def earliest(names: list[np.ndarray], docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by names and place, and in it whether a row is the first of its names or repeats that very place."""
    order = np.lexsort((starts, docs, *reversed(names)))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([(n := x[order])[1:] != n[:-1] for x in names])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    same = (docs[order] == docs[order][first]) & (starts[order] == starts[order][first])
    return order, same


def run_messages(batch: pa.RecordBatch, shards: int) -> pa.RecordBatch:
    """The batch's runs for each shard of picked hashes; those repeated within the batch only as ranges."""
    texts = batch["text"].cast(pa.binary()).fill_null(b"")
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    usable = np.zeros(len(data) + 1, np.int8)
    long_ = sizes >= LENGTH
    np.add.at(usable, begins[long_], 1)
    np.add.at(usable, (begins + sizes - LENGTH + 1)[long_], -1)
    found = list(runs(data, np.cumsum(usable[:-1], dtype=np.int8) > 0))
    names = [c.split()[0] for c in _RUNS.split(", ")]
    kinds = [pa.int32()] + [pa.binary()] * 8
    if not found:
        return pa.RecordBatch.from_arrays([pa.array([], k) for k in kinds], names)
    starts, lengths, picked, name = map(np.concatenate, zip(*found))
    holder = np.searchsorted(begins + sizes, starts, "right")
    starts, ids = starts - begins[holder], batch["doc_id"].to_numpy()
    order, kept = earliest([picked, name], ids[holder], starts)
    again = order[~kept]
    repeated = np.stack(merged(ids[holder[again]], starts[again], starts[again] + lengths[again])).astype("<i8").tobytes()
    order = order[kept]
    shard = (picked[order] % np.uint64(shards)).astype(np.int64)
    order, rows = order[np.argsort(shard, kind="stable")], []
    bounds = np.concatenate([[0], np.cumsum(np.bincount(shard, minlength=shards))])
    for s in np.flatnonzero(np.diff(bounds)):
        own = order[bounds[s]:bounds[s + 1]]
        used, holders = np.unique(holder[own], return_inverse=True)
        parts = (ids[used].astype("<i8"), picked[own].astype("<u4"), (name[own] >> np.uint64(16)).astype("<u4"), name[own].astype("<u2"),
                 holders.astype("<u2"), starts[own].astype("<u4"), lengths[own].astype("u1"))
        rows.append([s, *(p.tobytes() for p in parts), b""])
    rows[int(picked[0]) % len(rows)][-1] = repeated
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _column(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in table[name].to_pylist()])


def _holders(table: pa.Table) -> np.ndarray:
    """The doc_id of every row in the messages."""
    return np.concatenate([np.frombuffer(d, "<i8")[np.frombuffer(h, "<u2")]
                           for d, h in zip(table["docs"].to_pylist(), table["holders"].to_pylist())])


def _ranges(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray, picked: np.ndarray | None = None) -> pa.Table:
    """Rows of _RANGES; a range with a picked hash is still open."""
    hashes = pa.nulls(len(docs), pa.int64()) if picked is None else pa.array(picked.astype(np.int64))
    return pa.table({"doc_id": docs.astype(np.int64), "start": starts.astype(np.int64), "stop": stops.astype(np.int64), "picked": hashes})


def settle_runs(table: pa.Table) -> pa.Table:
    """One shard's runs: ranges that stand earlier too, and ranges that must be looked at window by window."""
    docs, picked = _holders(table), _column(table, "picked", "<u4")
    name = _column(table, "high", "<u4").astype(np.uint64) << np.uint64(16) | _column(table, "low", "<u2")
    starts, sizes = _column(table, "starts", "<u4").astype(np.int64), _column(table, "sizes", "u1")
    order, kept = earliest([picked, name], docs, starts)
    again, first = order[~kept], order[kept]
    own = picked[first]
    alone = np.ones(len(own), bool)
    alone[1:] &= own[1:] != own[:-1]
    alone[:-1] &= own[:-1] != own[1:]
    open_ = first[~alone]
    known = [np.frombuffer(x, "<i8").reshape(3, -1) for x in table["repeated"].to_pylist()]
    ranges = merged(*np.hstack([*known, np.stack([docs[again], starts[again], starts[again] + sizes[again]])]))
    return pa.concat_tables([_ranges(*ranges), _ranges(docs[open_], starts[open_], starts[open_] + sizes[open_], picked[open_])])


def window_messages(batch: pa.RecordBatch, shards: int) -> pa.RecordBatch:
    """The windows of the batch's open ranges, named one by one."""
    texts, ids, found = batch["text"].cast(pa.binary()), batch["doc_id"].to_numpy(), []
    for i, ranges in enumerate(batch["open"].to_pylist()):
        text = texts[i].as_py()
        found += [(i, r["start"], r["stop"], r["picked"], text[r["start"]:r["stop"] + LENGTH - 1]) for r in ranges]
    names = [c.split()[0] for c in _WINDOWS.split(", ")]
    kinds, rows = [pa.int32()] + [pa.binary()] * 4, []
    for at in range(0, len(found), BLOCK // LENGTH):
        holder, start, stop, picked, parts = zip(*found[at:at + BLOCK // LENGTH])
        sizes, begins = np.subtract(stop, start), np.cumsum([0, *map(len, parts)])[:-1]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        h64 = byte_hashes(np.frombuffer(b"".join(parts), np.uint8))[1]
        windows = window_names(h64, np.repeat(begins, sizes) + within, LENGTH)
        holder, starts, shard = np.repeat(holder, sizes), np.repeat(start, sizes) + within, np.repeat(picked, sizes) % shards
        order = np.argsort(shard, kind="stable")
        bounds = np.concatenate([[0], np.cumsum(np.bincount(shard, minlength=shards))])
        for s in np.flatnonzero(np.diff(bounds)):
            own = order[bounds[s]:bounds[s + 1]]
            used, holders = np.unique(holder[own], return_inverse=True)
            parts = (ids[used].astype("<i8"), windows[own], holders.astype("<u2"), starts[own].astype("<u4"))
            rows.append((s, *(p.tobytes() for p in parts)))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)], names)


def settle_windows(table: pa.Table) -> pa.Table:
    """One shard's windows: ranges of those that stand earlier too."""
    docs, starts = _holders(table), _column(table, "starts", "<u4").astype(np.int64)
    order, kept = earliest([_column(table, "windows", "<u8")], docs, starts)
    again = order[~kept]
    return _ranges(*merged(docs[again], starts[again], starts[again] + 1))


def without(text: bytes, ranges: list[dict] | None) -> tuple[bytes, int]:
    """The text without the bytes of the ranges' windows, and the number of gaps."""
    if not ranges:
        return text, 0
    starts, stops = (np.array([r[c] for r in ranges]) for c in ("start", "stop"))
    _, starts, stops = merged(np.zeros(len(starts), np.int8), starts, stops + LENGTH - 1)
    bounds = [0, *np.stack([starts, stops], 1).ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])), len(starts)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Ranges (doc_id, start, stop) of windows of LENGTH bytes that also begin earlier: in a document with
    a smaller doc_id, or before in the same one. Rows without a doc_id take no part; rows that repeat
    a doc_id with the same text count as one document."""
    scratch = Scratch(docs.sparkSession, "repeated-text")
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def each(messages):
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in portions(batches, MESSAGE_DOCS, MESSAGE_BYTES):
                yield messages(batch, shards)
        return send

    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    found = scratch.save(docs.mapInArrow(each(run_messages), _RUNS).groupBy("shard").applyInArrow(settle_runs, _RANGES))
    open_ = found.where("picked is not null").groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "picked")).alias("open"))
    windows = (docs.join(open_, "doc_id").mapInArrow(each(window_messages), _WINDOWS)
               .groupBy("shard").applyInArrow(settle_windows, _RANGES))
    return scratch.save(found.where("picked is null").unionByName(windows).select("doc_id", "start", "stop"))


def without_repeated_text(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, kept (binary), n_bytes, n_removed and n_spans. Null texts are empty."""
    def keep(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, gaps in zip(texts.cast(pa.binary()), ranges.to_pylist()):
            text = text.as_py() or b""
            kept, spans = without(text, gaps)
            rows.append({"kept": kept, "n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": spans})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    ranges = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    kept = F.arrow_udf(keep, "struct<kept:binary,n_bytes:long,n_removed:long,n_spans:long>")("text", "ranges")
    return docs.select("doc_id", "text").join(ranges, "doc_id", "left").select("doc_id", kept.alias("found")).select("doc_id", "found.*")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how much of it stands earlier in the corpus, and a digest of what remains."""
    kept = without_repeated_text(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
