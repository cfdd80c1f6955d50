"""Token ids and token counts of whole texts, as a public tokenizer's own library gives them.

Texts are cut only at safe boundaries, where the tokens before and after never depend on each other.
For a tokenizer that drops white space every word stands alone, so each distinct word of a batch is
encoded once. For the others only long texts are cut, at a single space between two letters.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import arrow_column, read_table, tokenizer_file

#: Bytes of text handled at a time; longer texts are cut.
BATCH_BYTES = 20 << 20

#: Texts or words encoded in one call of the library.
CALL_TEXTS = 10_000

_IDS = pa.list_(pa.uint32())
_SPACE = re.compile(rb"[\t-\r ]")
_LONE_SPACE = re.compile(rb"(?<=[A-Za-z]) (?=[A-Za-z])")


class Encoder:
    """A tokenizer file loaded with its library: ``.json`` by tokenizers, ``.model`` by sentencepiece."""

    def __init__(self, path: str):
        self.special = []
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: model.encode(texts, num_threads=1)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self.encode = lambda texts: [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)]
            self.special = [token.content for token in model.get_added_tokens_decoder().values()]
        joined, a, b, space_b = self.encode(["the cat", "the", "cat", " cat"])
        lines, = self.encode(["\nthe\t\r\ncat \x0b\x0c"])
        self.drops_space = lines == joined == a + b and space_b == b
        self.cut_after_space = joined == a + b
        upper, marked, mark = self.encode(["THE", "the,!|", ",!|"])
        self.folds_case = self.drops_space and upper == a and marked == a + mark

    def parts(self, text: bytes) -> Iterator[bytes]:
        """The text in parts of about BATCH_BYTES whose tokens add up to the text's own."""
        at, space = 0, _SPACE if self.drops_space else _LONE_SPACE
        while len(text) - at > BATCH_BYTES and (cut := space.search(text, at + BATCH_BYTES)):
            yield text[at:cut.start()]
            at = cut.end() if self.cut_after_space else cut.start()
        yield text[at:]

    def each(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text. The library keeps far more than ids for a call, so a call has few texts."""
        calls = (self.encode(texts[at:at + CALL_TEXTS]) for at in range(0, len(texts), CALL_TEXTS))
        return pa.concat_arrays([pa.array([], _IDS), *(pa.array(ids, _IDS) for ids in calls)])

    def words(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each word. Where case doesn't matter, ASCII words share those of their letters and marks."""
        if not self.folds_case:
            return self.each(words.to_pylist())
        apart = pc.replace_substring_regex(pc.ascii_lower(words), "([a-z])([!-&(-/:-@\\[-`{-~]+)", "\\1 \\2")
        plain = pc.string_is_ascii(words)
        for special in self.special:
            plain = pc.and_(plain, pc.invert(pc.match_substring(words, special, ignore_case=True)))
        parts = pc.ascii_split_whitespace(pc.if_else(plain, apart, words))
        distinct = parts.flatten().dictionary_encode()
        found = self.each(distinct.dictionary.to_pylist()).take(distinct.indices)
        return pa.ListArray.from_arrays(found.offsets.take(parts.offsets), found.values)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, and where each text's begin and the last one's end."""
        texts = texts.fill_null(b"")
        if not self.drops_space:
            found, starts = self.each([t.decode("utf-8", "replace") for t in texts.to_pylist()]), np.arange(len(texts) + 1)
        else:
            words = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
            starts = words.offsets.to_numpy()
            distinct = words.flatten().dictionary_encode()
            found = self.words(distinct.dictionary).take(distinct.indices)
        return found.flatten().to_numpy(), found.offsets.to_numpy()[starts - starts[0]] - found.offsets[0].as_py()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def token_ids(texts: pa.Array, tokenizer: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids of a batch's texts with their bounds, for runs of texts of about BATCH_BYTES; null is empty."""
    reader, texts = encoder(tokenizer), texts.cast(pa.binary())
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = int(np.searchsorted(ends, before + BATCH_BYTES, "right"))
        if stop > at:
            yield reader.ids(texts.slice(at, stop - at))
        else:
            stop = at + 1
            parts = [reader.ids(pa.array([part], pa.binary()))[0] for part in reader.parts(texts[at].as_py())]
            yield np.concatenate(parts), np.array([0, sum(map(len, parts))])
        at = stop
        pa.default_memory_pool().release_unused()  # workers live on, idle ones too


def token_count(text: Column | str, tokenizer: str) -> Column:
    """Column of token counts (long) of whole texts; a null or empty text has none."""
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.diff(bounds) for _, bounds in token_ids(texts, tokenizer)] or [[]]), pa.int64())

    return arrow_column(count, "long")(text)


def with_token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """``docs`` with n_bytes (of the UTF-8 text), n_tokens and over_limit (more than ``limit`` tokens).

    Null texts count as empty. Rows are kept as they are, repeated rows and null ids too.
    """
    text = F.coalesce("text", F.lit(""))
    return (docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": token_count(text, tokenizer)})
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 2048 tokens."""
    docs = with_token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return docs.select("doc_id", "n_bytes", "n_tokens", "over_limit")
