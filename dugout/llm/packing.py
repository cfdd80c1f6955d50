"""Pack the tokens of all documents into sequences of one window with almost no padding.

1. Each document's ids are cut into whole windows, then one piece of a multiple of ``unit`` tokens,
   then a tail shorter than ``unit``. So there are few different lengths, whatever the documents.
2. The lengths' histogram (at most window / unit + unit rows) goes to the driver. There, combinations
   of two or three lengths that fill a window exactly are listed, and non-negative least squares
   finds how often to repeat each so that the histogram is used up. The repeats are rounded down, and
   what is left is packed greedily, longest first, tails filling the gaps.
3. Each piece takes the place in that plan which its running number among pieces of its length has.

Only counts are planned on the driver, so its work is the same for any number of documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.common import Scratch, portions, read_table, tokenizer_file
from dugout.llm.tokens import BATCH_BYTES, token_ids

#: A pattern: how many pieces of each length one sequence holds, longest first; and its repeats.
Plan = list[tuple[dict[int, int], int]]

#: Groups into which the pieces of one length are dealt, so that no task numbers all of them.
DEALT = 256


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by growing and shrinking the set of positive entries."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if used.all() or gain.max() <= 1e-7 * max(1.0, b.max()):
            break
        used[gain.argmax()] = True
        while used.any():
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (best <= 0)
            if not below.any():
                x = best
                break
            x = x + (x[below] / (x[below] - best[below])).min() * (best - x)
            x[below & (x <= 1e-9)] = 0
            used &= x > 0
    return x


def plan_sequences(lengths: dict[int, int], window: int, unit: int) -> Plan:
    """Patterns and repeats that use every piece of the histogram ``lengths`` exactly once."""
    left = Counter({n: k for n, k in lengths.items() if k})
    plan: Plan = [({window: 1}, left.pop(window))] if window in left else []
    known = sorted(n for n in left if n % unit == 0)
    fills = [Counter((*some, last)) for parts in (1, 2) for some in combinations_with_replacement(known, parts)
             if (last := window - sum(some)) in left and last >= some[-1] and last % unit == 0]
    if fills:
        row = {n: i for i, n in enumerate(known)}
        a = np.zeros((len(known), len(fills)))
        for j, fill in enumerate(fills):
            for n, k in fill.items():
                a[row[n], j] = k
        wanted = non_negative_least_squares(a, np.array([float(left[n]) for n in known]))
        for j in np.argsort(-wanted):
            repeats = min(int(wanted[j] + 1e-6), *(left[n] // k for n, k in fills[j].items()))
            if repeats > 0:
                plan.append((dict(sorted(fills[j].items(), reverse=True)), repeats))
                left.subtract({n: k * repeats for n, k in fills[j].items()})
    left = +left
    while left:
        gap, pattern = window, {}
        for n in sorted(left, reverse=True):
            if k := min(gap // n, left[n]):
                pattern[n] = k
                gap -= k * n
        repeats = min(left[n] // k for n, k in pattern.items())
        plan.append((pattern, repeats))
        left = left - Counter({n: k * repeats for n, k in pattern.items()})
    return plan


def cut_lengths(tokens: int, window: int, unit: int) -> list[int]:
    rest = tokens % window
    return [window] * (tokens // window) + [n for n in (rest - rest % unit, rest % unit) if n]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int, unit: int, keep_ids: bool,
                 portion: int) -> DataFrame:
    """The pieces of every document with the CRC-32 of their ids and, if asked for, the ids."""
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * keep_ids
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1 << 15, portion):
            rows, texts = [], ((ids[a:b] for a, b in pairwise(bounds)) for ids, bounds in token_ids(batch["text"], tokenizer))
            for doc, ids in zip(batch["doc_id"].to_pylist(), chain.from_iterable(texts)):
                ids, start = ids.astype("<u4").tobytes() + end, 0
                for n in cut_lengths(len(ids) // 4, window, unit):
                    piece = ids[4 * start:4 * (start + n)]
                    rows.append((doc, start, n, zlib.crc32(piece), len(ids) // 4, piece)[:5 + keep_ids])
                    start += n
            columns = list(zip(*rows)) or [[]] * (5 + keep_ids)
            kinds = [pa.int64()] * 5 + [pa.binary()] * keep_ids
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][:5 + keep_ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = 4096, unit: int = 32,
                   keep_ids: bool = False, portion: int = BATCH_BYTES) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset (and ids).

    Every document ends with ``end_id``; a null or empty text is that id alone. Sequences are gapless
    from offset 0 and hold at most ``window`` tokens. Repeated rows and rows without a doc_id are
    packed like any other. An empty table gives no rows. Further columns are left out. ``portion`` is the
    size in bytes of the texts encoded together: smaller ones need less memory and more time.
    """
    spark = docs.sparkSession
    pieces = Scratch(spark, "packing").save(token_pieces(docs, tokenizer, end_id, window, unit, keep_ids, portion))
    pieces = pieces.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(DEALT)))
    counts = pieces.groupBy("length", "dealt").count()
    # At most (window / unit + unit) lengths.
    plan = plan_sequences({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()},
                          window, unit)
    taken, places, first_sequence = Counter(), [], 0
    for pattern, repeats in plan:
        at = 0
        for n, k in pattern.items():
            places.append((n, taken[n], taken[n] + k * repeats, k, first_sequence, at))
            taken[n] += k * repeats
            at += n * k
        first_sequence += repeats
    places = spark.createDataFrame(places, "length long, low long, high long, each long, first_sequence long, at long")
    before = Window.partitionBy("length").orderBy("dealt").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "dealt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "dealt").orderBy("doc_id", "start"))
    numbered = (pieces.withColumn("in_group", number - 1).join(starts, ["length", "dealt"])
                .withColumn("number", F.col("before") + F.col("in_group")))
    placed = numbered.join(F.broadcast(places), (numbered["length"] == places["length"]) & F.col("number").between(
        F.col("low"), F.col("high") - 1)).drop(places["length"])
    nth = F.col("number") - F.col("low")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("at") + (nth % F.col("each")) * F.col("length")).alias("offset"), *["ids"] * keep_ids)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
