"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits. The tables of the search keep the bits under structured masks: each bit
has a vector of radius + 1 binary digits, each non-zero vector v makes a mask of the bits whose
vector has an odd product with v. Bits that differ between two fingerprints, at most ``radius`` of
them, can't span all digits, so some v is orthogonal to all of theirs, and under its mask the two
are equal. Every pair within the radius therefore meets in a table; none is missed.
"""

from __future__ import annotations

from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dugout.llm.common import Scratch, arrow_column, components, read_table

#: Fingerprints compared with each other in one bucket; larger buckets are divided by further masks.
BUCKET = 1000
#: After so many masks at most a few bits are free, so that buckets are small whatever the data.
LEVELS = 4

_AT_ONCE = 1 << 17


def text_fingerprint(text: bytes, shingle: int, seed: int) -> int:
    """Signed 64-bit fingerprint: bit i is set if it is set in over half the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    n, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, n, _AT_ONCE):
        part = words[at:at + _AT_ONCE + size - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter(map(xxh64_intdigest, joined, repeat(seed)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 3, seed: int = 42) -> Column:
    """Column of fingerprints (long) of whole texts: words without white space, A-Z lower-cased, in
    shingles with repeats. A text with fewer words is one shingle; without words it is 0."""
    def read(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py() or b"", shingle, seed) for t in texts.cast(pa.large_binary())], pa.int64())

    return arrow_column(read, "long")(text)


def covering_masks(radius: int, level: int) -> list[int]:
    """The 2^(radius + 1) - 1 masks, signed; each level deals the vectors out to the bits anew."""
    vectors = 2 ** (radius + 1) - 1
    dealt = sorted(range(64), key=lambda i: crc32(f"{level}:{i}".encode()))
    of_bit = {bit: 1 + k % vectors for k, bit in enumerate(dealt)}
    masks = (sum(1 << bit for bit, x in of_bit.items() if (x & v).bit_count() % 2) for v in range(1, vectors + 1))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(scratch: Scratch, points: DataFrame, radius: int) -> DataFrame:
    """Pairs (a, b) of ``points`` (node, bits; each bits once) that differ in at most ``radius`` bits.

    A pair may come from several tables.
    """
    found, points = [], points.withColumn("mask", F.lit(0).cast("long"))
    for level in range(LEVELS):
        masks = F.explode(F.array(*(F.lit(m).cast("long") for m in covering_masks(radius, level))))
        keyed = (points.select("node", "bits", "mask", masks.alias("more"))
                 .select("node", "bits", F.col("mask").bitwiseOR(F.col("more")).alias("mask")).distinct()
                 if level else points.select("node", "bits", masks.alias("mask")))
        keyed = scratch.save(keyed.withColumn("key", F.col("bits").bitwiseAND(F.col("mask"))))
        sizes = keyed.groupBy("mask", "key").count()
        last = level == LEVELS - 1
        met = keyed.join(sizes.where("count > 1" if last else f"count between 2 and {BUCKET}"), ["mask", "key"], "left_semi")
        a, b = met.alias("a"), met.alias("b")
        near = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= radius
        found.append(a.join(b, (F.col("a.mask") == F.col("b.mask")) & (F.col("a.key") == F.col("b.key"))
                            & (F.col("a.node") < F.col("b.node")) & near).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
        if last or (large := sizes.where(F.col("count") > BUCKET)).isEmpty():
            break
        points = keyed.join(large, ["mask", "key"], "left_semi")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Per row of ``docs``: doc_id, its fingerprint (long) and component_id, the smallest doc_id that is
    reachable over fingerprints with at most ``radius`` differing bits, its own included.

    Equal fingerprints are compared once, however many documents have them. Null texts count as
    empty. A row without a doc_id belongs to the component of its fingerprint but never names it.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.save(docs.select(F.col("doc_id").cast("long"), fingerprint("text", shingle).alias("bits")))
    points = scratch.save(prints.groupBy("bits").agg(F.min("doc_id").alias("node")))
    groups = components(scratch, close_pairs(scratch, points.where("node is not null"), radius))
    named = points.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest doc_id.

    Rows without a doc_id stay, and rows that share a doc_id stay or go together.
    """
    gone = near_duplicates(docs, shingle, radius).where("doc_id != component_id")
    gone = Scratch(docs.sparkSession, "simhash").save(gone.select(F.col("doc_id").alias("gone")).distinct())
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, as hexadecimal digits, and its component of near-duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
