"""The highest-scoring documents for each of a set of text queries, by term weights.

Every task turns its documents into segments of an inverted index. A segment's posting lists are cut into
blocks of neighbouring documents, and each block keeps its largest term count and its shortest document,
which bound every score in it. Segments meet the queries in shards. For one query, the lists whose bounds
together can't reach the scores found so far are set aside, and documents that stand only in those are never
looked at. The remaining candidates are checked against the block bounds, and a block is decoded only if one
of its candidates can still win. The shards' best documents are ranked together at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dugout.llm.common import Scratch, read_table
from dugout.llm.terms import batches_of, term_codes

#: Bytes of text in a segment, documents in a block.
SEGMENT_BYTES, BLOCK = 32 << 20, 256
#: Bytes of postings and rows of query terms that one shard holds.
SHARD_BYTES, SHARD_TERMS = 16 << 20, 1_000_000
#: Terms are indexed if a query has one with the same last bits of the hash, so what tasks are sent has a fixed size.
HASH_MASK = (1 << 20) - 1
#: Stands for a missing doc_id; such a document comes last among equals.
NO_ID = (1 << 63) - 1

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_INDEX = "segment long, term string, docs long, terms long, blocks binary, places binary, counts binary"


def index_segment(docs: pa.Table, segment: int, wanted: np.ndarray) -> pa.Table:
    """One row per wanted term with its postings, and one without a term with the documents' ids and lengths.

    ``blocks`` has per block its number, the end of its postings, their largest count and shortest document.
    ``places`` holds each posting's place in its block, ``counts`` how often the term occurs there.
    """
    terms, codes, owners = term_codes(docs["text"].combine_chunks(), digits=True)
    lengths = np.bincount(owners, minlength=len(docs))
    there = np.flatnonzero(lengths)
    number = np.cumsum(lengths > 0) - 1
    rows = [(segment, None, len(there), int(lengths.sum()), None, docs["doc_id"].fill_null(NO_ID).to_numpy()[there].tobytes(),
             lengths[there].tobytes())]
    hashes = np.fromiter((xxh64_intdigest(t, 42) & HASH_MASK for t in terms.to_pylist()), np.int64, len(terms))
    kept = wanted[hashes][codes] if len(codes) else np.zeros(0, bool)
    held, counts = np.unique(codes[kept].astype(np.int64) * len(docs) + number[owners[kept]], return_counts=True)
    code, doc = np.divmod(held, max(len(docs), 1))
    block_starts = np.flatnonzero(np.diff(code * len(docs) + doc // BLOCK, prepend=-1))
    if len(held):
        blocks = np.stack([doc[block_starts] // BLOCK, np.append(block_starts[1:], len(held)), np.maximum.reduceat(counts, block_starts),
                           np.minimum.reduceat(lengths[there][doc], block_starts)], axis=1)
        starts = np.append(np.flatnonzero(np.diff(code, prepend=-1)), len(held))
        cuts = np.searchsorted(block_starts, starts)
        places = (doc % BLOCK).astype(np.uint8)
        for at, stop, first, last in zip(starts[:-1], starts[1:], cuts[:-1], cuts[1:]):
            own = counts[at:stop]
            rows.append((segment, terms[int(code[at])].as_py().decode(), int(stop - at), None, (blocks[first:last] - [0, at, 0, 0]).tobytes(),
                         places[at:stop].tobytes(), own.astype(np.min_scalar_type(own.max())).tobytes()))
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                    ["segment", "term", "docs", "terms", "blocks", "places", "counts"])


class Segment:
    """A segment's posting lists, decoded block by block as queries need them."""

    def __init__(self, rows: list[dict], docs: int, terms: int):
        own = next(row for row in rows if row["term"] is None)
        self.ids, lengths = np.frombuffer(own["places"], np.int64), np.frombuffer(own["counts"], np.int64)
        self.lists = {row["term"]: row for row in rows if row["term"] is not None}
        self.scale = lambda n: 8 * (25 + (75 * n * docs) // terms)
        if int(lengths.max(initial=0)) * docs * 75 >= 1 << 63:  # the product needs more than 64 bits
            self.scale = lambda n: 8 * (25 + ((75 * n.astype(object) * docs) // terms).astype(np.int64))
        self.norms = self.scale(lengths)
        self.bounds: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self.whole: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def part(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return (1_000_000_000 * counts) // (1000 * counts + norms)

    def bound(self, term: str) -> tuple[np.ndarray, np.ndarray]:
        """The term's blocks, and for every block of the segment the most that the term can add to a score."""
        if term not in self.bounds:
            blocks = np.frombuffer(self.lists[term]["blocks"], np.int64).reshape(-1, 4)
            most = np.zeros(len(self.ids) // BLOCK + 1, np.int64)
            most[blocks[:, 0]] = self.part(blocks[:, 2], self.scale(blocks[:, 3]))
            self.bounds[term] = blocks, most
        return self.bounds[term]

    def postings(self, term: str, only: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents with the term and what it adds to their scores; ``only`` marks the blocks to decode."""
        if term in self.whole:
            return self.whole[term]
        row, (blocks, _) = self.lists[term], self.bound(term)
        sizes = np.diff(blocks[:, 1], prepend=0)
        places = np.frombuffer(row["places"], np.uint8)
        counts = np.frombuffer(row["counts"], f"u{len(row['counts']) // len(places)}")
        first = np.repeat(blocks[:, 0] * BLOCK, sizes)
        if only is not None:
            kept = np.repeat(only[blocks[:, 0]], sizes)
            first, places, counts = first[kept], places[kept], counts[kept]
        docs = first + places
        found = docs, self.part(counts.astype(np.int64), self.norms[docs])
        if only is None:
            self.whole[term] = found
        return found

    def search(self, weights: dict[str, int], k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents that may be among the ``k`` best with at least ``floor``, with their scores."""
        lists = sorted(((int(self.bound(t)[1].max()) * w, t, w) for t, w in weights.items() if t in self.lists), reverse=True)
        rest = np.append(np.cumsum([bound for bound, _, _ in lists][::-1])[::-1], 0).astype(np.int64)
        scores, at, floor = np.zeros(len(self.ids), np.int64), 0, max(floor, 1)
        while at < len(lists) and rest[at] >= floor:  # essential lists
            docs, parts = self.postings(lists[at][1])
            scores[docs] += lists[at][2] * parts
            at += 1
            if len(scores) > k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
        docs = np.flatnonzero((scores > 0) & (scores + rest[at] >= floor))
        for place in range(at, len(lists)):
            _, term, weight = lists[place]
            docs = docs[scores[docs] + weight * self.bound(term)[1][docs // BLOCK] + rest[place + 1] >= floor]
            only = np.zeros(len(self.ids) // BLOCK + 1, bool)
            only[docs // BLOCK] = True
            holders, parts = self.postings(term, only)
            scores[holders] += weight * parts
            if len(docs) > k:
                floor = max(floor, int(np.partition(scores[docs], -k)[-k]))
        docs = docs[scores[docs] >= floor]
        return self.ids[docs], scores[docs]


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): for each item of ``items`` (item_id, text) its ``k`` best documents
    of ``docs`` (doc_id, text), equal scores by doc_id.

    A term's weight falls with the number of documents that hold it; what an occurrence adds levels off and
    is less in a long document. Only scores above 0 count, so an item without known terms has no rows.
    Null texts have no terms. Rows that repeat an item_id form one item with the terms of all their different
    texts. Repeated documents are ranked each on their own. Other columns don't matter.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "lexical-search")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = scratch.save(items.select("item_id", "text").distinct()
                         .select("item_id", F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term"))
                         .groupBy("item_id", "term").agg(F.count("*").alias("times")))
    marks = asked.select(F.xxhash64("term").bitwiseAND(HASH_MASK).alias("mark")).distinct().toArrow()["mark"].to_numpy()
    wanted = np.zeros(HASH_MASK + 1, bool)
    wanted[marks] = True

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, docs in enumerate(batches_of(batches, SEGMENT_BYTES)):
            yield from index_segment(docs, first + number, wanted).to_batches()
            pa.default_memory_pool().release_unused()

    index = scratch.save(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(segments, _INDEX))
    size = F.octet_length("places") + F.octet_length("counts") + F.coalesce(F.octet_length("blocks"), F.lit(0))
    n_docs, n_terms, held = index.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in (F.when(F.isnull("term"), F.col("docs")), "terms", size)]).first()
    shards, parts = -(-held // SHARD_BYTES) or 1, -(-asked.count() // SHARD_TERMS) or 1

    rarity = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("holders") + 1)))
    weights = (asked.join(index.where("term is not null").groupBy("term").agg(F.sum("docs").alias("holders")), "term")
               .select("item_id", "term", (F.col("times") * rarity).alias("weight")).where("weight > 0"))
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    queries = weights.select("*", F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("int").alias("part"), every(shards, "shard"))
    lists = index.select("*", F.pmod(F.xxhash64("segment"), F.lit(shards)).cast("int").alias("shard"), every(parts, "part"))

    def search(lists: pa.Table, queries: pa.Table) -> pa.Table:
        asked, best = {}, {}
        for item, term, weight in zip(*(queries[c].to_pylist() for c in ("item_id", "term", "weight"))):
            asked.setdefault(item, {})[term] = weight
        rows = {}
        for row in lists.select(["segment", "term", "blocks", "places", "counts"]).to_pylist() if asked else []:
            rows.setdefault(row["segment"], []).append(row)
        for own in rows.values():
            segment = Segment(own, n_docs, n_terms)
            for item, weights in asked.items():
                ids, scores = best.get(item, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
                more = segment.search(weights, k, int(scores[-1]) if len(scores) == k else 0)
                ids, scores = np.append(ids, more[0]), np.append(scores, more[1])
                first = np.lexsort((ids, -scores))[:k]
                best[item] = ids[first], scores[first]
        found = [(item, int(i), int(s)) for item, (ids, scores) in best.items() for i, s in zip(ids, scores)]
        return pa.table([pa.array([row[i] for row in found], kind) for i, kind in enumerate((queries.schema.field("item_id").type, pa.int64(), pa.int64()))],
                        ["item_id", "doc_id", "score"])

    kind = asked.schema["item_id"].dataType.simpleString()
    found = lists.groupBy("shard", "part").cogroup(queries.groupBy("shard", "part")).applyInArrow(search, f"item_id {kind}, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def benchmark_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item in wording."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
