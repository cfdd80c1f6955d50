"""Score all documents with a word-pair language model learnt from the corpus itself.

Every batch of documents sorts its word pairs by context and sends each shard of contexts the pairs
with the documents that hold them. A shard adds up the training documents' counts, builds its part of
the model as a trie, and looks up all its pairs. Pairs never seen in training fall back to the
follower's own frequency, which another shard knows, so only those travel once more. No part of the
model is ever gathered as a whole.

A context with more than an even shard's share of all words is split by its followers. Its occurrences are
counted beforehand; its number of followers is added up over its shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dugout.llm.common import Scratch, portions, read_table
from dugout.llm.ngram_trie import DISCOUNT, NgramTrie

#: Documents that a shard's message can number; the sixteenth bit marks where a new pair begins.
MESSAGE_DOCS = 1 << 15
#: Bytes of text whose pairs are sorted together.
MESSAGE_BYTES = 16 << 20
#: The mark between texts: context of a text's first word and follower of its last.
EDGE = 0
#: Stands for a missing doc_id.
NO_ID = -(1 << 63)

#: Split contexts in ascending order of their keys: key, number of parts, occurrences in training.
Split = tuple[np.ndarray, np.ndarray, np.ndarray]

_MESSAGE = "shard int, docs binary, held_out binary, contexts binary, pairs binary, high binary, low binary, holders binary"
_SCORED = "kind int, doc_id long, word long, n long, known long, base double, score double, context long"


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the batch's distinct words (EDGE last), and per token its context, itself and its text's number."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = lists.flatten().dictionary_encode()
    keys = np.fromiter(map(xxh3_64_intdigest, words.dictionary.cast(pa.binary()).to_pylist()), np.uint64, len(words.dictionary))
    of_text = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
    ids = words.indices.to_numpy()
    blank = words.dictionary.index("").as_py()  # what splitting leaves before leading white space
    of_text, ids = of_text[ids != blank], ids[ids != blank]
    line = np.full(len(ids) + len(texts) + 1, len(keys))
    line[np.arange(len(ids)) + of_text + 1] = ids
    sizes = np.bincount(of_text, minlength=len(texts)) + 1
    return np.append(keys, np.uint64(EDGE)), line[:-1], line[1:], np.repeat(np.arange(len(texts)), sizes)


def count_contexts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """How often each word of the batch is a context, in all texts and in those that aren't held out."""
    keys, contexts, _, texts = word_pairs(batch["text"])
    train = ~np.array(batch["held_out"])[texts]
    counts = [np.bincount(c, minlength=len(keys)) for c in (contexts, contexts[train])]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (keys.view(np.int64), *counts)], ["word", "n", "train"])


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the ascending ``keys``, and the places of those."""
    at = np.searchsorted(keys, wanted)
    there = at < len(keys)
    there[there] = keys[at[there]] == wanted[there]
    return there, at[there]


def messages(batch: pa.RecordBatch, shards: int, split: Split) -> pa.RecordBatch:
    """The batch's pairs, for each shard of contexts, in order of context, follower and document."""
    keys, contexts, words, texts = word_pairs(batch["text"])
    entries, part = keys, np.zeros(len(keys), np.uint64)
    there, at = find(split[0], keys)
    if len(at):  # each part of a split context is an entry of its own
        parts = split[1][at]
        first = np.zeros(len(keys), np.int64)
        first[there] = len(keys) + np.cumsum(parts) - parts
        count = np.ones(len(keys), np.uint64)
        count[there] = parts
        entries = np.append(keys, np.repeat(keys[there], parts))
        part = np.append(part, np.concatenate([np.arange(n, dtype=np.uint64) for n in parts]))
        move = there[contexts]
        followers = keys[words[move]] >> np.uint64(16)
        contexts = contexts.copy()
        contexts[move] = first[contexts[move]] + (followers % count[contexts[move]]).astype(np.int64)
    shard = ((entries % np.uint64(shards) + part) % np.uint64(shards)).astype(np.int64)
    by_shard, by_key = np.lexsort((entries, shard)), np.argsort(keys)
    place, name = np.empty(len(entries), np.int64), np.empty(len(keys), np.int64)
    place[by_shard], name[by_key] = np.arange(len(entries)), np.arange(len(keys))
    pairs = (place[contexts] * len(keys) + name[words]) * batch.num_rows + texts
    pairs.sort()
    pairs, texts = np.divmod(pairs, batch.num_rows)
    new = np.diff(pairs, prepend=-1) != 0
    holders = (texts | new.astype(np.int64) << 15).astype("<u2")
    first, pairs = np.flatnonzero(new), pairs[new]
    contexts, names = np.divmod(pairs, len(keys))
    followers = keys[by_key[names]] >> np.uint64(16)
    starts = np.searchsorted(shard[by_shard[contexts]], np.arange(shards + 1))
    first = np.append(first, len(holders))
    docs, held_out = np.array(batch["doc_id"].fill_null(NO_ID)), np.array(batch["held_out"].cast(pa.uint8()))
    rows = []
    for s, (a, b) in enumerate(zip(starts, starts[1:])):
        if b > a:
            known, sizes = np.unique(contexts[a:b], return_counts=True)
            parts = (docs, held_out, entries[by_shard[known]], sizes.astype("<u4"), (followers[a:b] >> np.uint64(16)).astype("<u4"),
                     followers[a:b].astype("<u2"), holders[first[a]:first[b]])
            rows.append((s, *(p.tobytes() for p in parts)))
    names = [c.split()[0] for c in _MESSAGE.split(", ")]
    kinds = [pa.int32()] + [pa.binary()] * 7
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def opened(row: dict) -> tuple[np.ndarray, ...]:
    """A message's documents, which are held out, its pairs, and per occurrence its pair and document."""
    read = lambda name, kind: np.frombuffer(row[name], kind)
    contexts = np.repeat(read("contexts", "<u8"), read("pairs", "<u4"))
    followers = read("high", "<u4").astype(np.uint64) << np.uint64(16) | read("low", "<u2")
    holders = read("holders", "<u2")
    return (read("docs", "<i8"), read("held_out", np.uint8), contexts, followers, np.cumsum(holders >> 15, dtype=np.int64) - 1,
            holders & np.uint16(MESSAGE_DOCS - 1))


def count_pairs(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shard's training pairs in order, with their counts."""
    counted = []
    for row in rows:
        _, held_out, contexts, followers, pair, holder = opened(row)
        counts = np.bincount(pair[held_out[holder] == 0], minlength=len(contexts))
        seen = counts > 0
        counted.append((contexts[seen], followers[seen], counts[seen]))
    contexts, followers, counts = map(np.concatenate, zip(*counted))
    order = np.lexsort((followers, contexts))
    contexts, followers, counts = contexts[order], followers[order], counts[order]
    first = np.flatnonzero((np.diff(contexts, prepend=np.uint64(1)) != 0) | (np.diff(followers, prepend=np.uint64(1)) != 0)
                           | (np.arange(len(contexts)) == 0))
    return contexts[first], followers[first], np.add.reduceat(counts, first) if len(first) else counts


def score_shard(messages: pa.Table, split: Split) -> pa.Table:
    """Builds one shard's trie and looks up its pairs. Rows of three kinds: 0 for a document's sums, 1 for a
    word's training count and number of followers, 2 for an unseen pair's follower in a document, with the
    context if that is split."""
    rows = messages.to_pylist()
    trie = NgramTrie(NgramTrie.pack(*count_pairs(rows)))
    found = [(1, np.full(len(trie.contexts), NO_ID), trie.contexts >> np.uint64(16), trie.context_counts, np.diff(trie.pointers), 0.0, 0.0, 0)]
    for row in rows:
        docs, _, contexts, followers, pair, holder = opened(row)
        counts, left = trie.counts(contexts)
        logs = trie.log_probability(contexts, followers)
        unseen = np.isnan(logs)
        there, at = find(split[0], contexts)
        logs[there] += np.log10(np.maximum(counts[there], 1) / np.maximum(split[2][at], 1))
        counts[there], left[there] = split[2][at], 0.0
        apart = np.where(there & (counts > 0), (contexts >> np.uint64(16)).astype(np.int64), -1)
        total = lambda per_pair: np.bincount(holder, per_pair[pair], len(docs))
        n = np.bincount(holder, minlength=len(docs))
        here = n > 0
        found.append((0, docs[here], 0, n[here], total((counts > 0).astype(float))[here], total(np.log10(counts + 1))[here],
                      total(np.where(unseen, left, logs))[here], 0))
        again = unseen[pair]
        found.append((2, docs[holder[again]], followers[pair[again]], 1, 0, 0.0, 0.0, apart[pair[again]]))
    names = [c.split() for c in _SCORED.split(", ")]
    column = lambda i, kind: np.concatenate([np.broadcast_to(f[i], len(f[1])).astype(kind) for f in found])
    return pa.table({name: column(i, {"int": np.int32, "long": np.int64, "double": float}[kind]) for i, (name, kind) in enumerate(names)})


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Per doc_id of ``docs``: held_out, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the text's words, A-Z lower-cased, and one end. The model learns from the documents that
    aren't held out. A pair's probability is (count - DISCOUNT) / count of its context; what that leaves
    goes to other followers by their own discounted frequency, and to unknown words as one more kind.
    ``base_score`` is what add-one word frequencies give. Null and empty texts are an end alone. Rows
    that share a doc_id are scored as one document, and so are all rows without one.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "language-model")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(count_contexts, portions(batches, MESSAGE_DOCS, MESSAGE_BYTES))

    counted = scratch.save(rows.select("text", "held_out").mapInArrow(count, "word long, n long, train long")
                           .groupBy("word").agg(F.sum("n").alias("n"), F.sum("train").alias("train")))
    share = (counted.agg(F.sum("n")).first()[0] or 0) / shards
    common = sorted((r["word"] % (1 << 64), int(r["n"] / share) + 1, r["train"]) for r in counted.where(F.col("n") > share).collect())
    split = tuple(np.array([c[i] for c in common], kind) for i, kind in enumerate((np.uint64, np.int64, np.int64)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, MESSAGE_DOCS, MESSAGE_BYTES):
            yield messages(batch, shards, split)

    scored = scratch.save(rows.mapInArrow(send, _MESSAGE).groupBy("shard").applyInArrow(lambda table: score_shard(table, split), _SCORED))
    words = scored.where("kind = 1").groupBy("word").agg(F.sum("n").alias("count"), F.sum("known").alias("followers"))
    size, kinds = (x or 0 for x in words.agg(F.sum("count"), F.count("*")).first())
    frequency = F.coalesce((F.col("count") - DISCOUNT) / size, F.lit(DISCOUNT * kinds / size)) if size else F.lit(1.0)
    names = [int(key) >> 16 for key in split[0]]
    kept = words.where(F.col("word").isin(names)).select(F.col("word").alias("context"), F.log10(DISCOUNT * F.col("followers") / F.col("count")).alias("left"))
    unseen = (scored.where("kind = 2").select("doc_id", "word", "context").join(words, "word", "left")
              .join(F.broadcast(kept), "context", "left"))
    parts = scored.where("kind = 0").select("doc_id", "n", "known", "base", "score").unionByName(
        unseen.select("doc_id", (F.log10(frequency) + F.coalesce("left", F.lit(0.0))).alias("score")), allowMissingColumns=True)
    sums = parts.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n", "known", "base", "score")))
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    return sums.select(doc_id.alias("doc_id"), F.col("n").alias("n_tokens"), F.col("known").alias("n_known"),
                       F.lit(size).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n") * F.log10(F.lit(float(size + kinds + 1)))).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_documents(read_table(spark, data_dir, "documents"), held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
