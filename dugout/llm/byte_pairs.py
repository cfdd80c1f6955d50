"""Byte-level BPE of whole texts, encoded piecewise at certain cuts and decoded again.

Two bytes that stand side by side inside no token of the vocabulary can never be merged, so a text may be
cut between them and its fragments encoded on their own. Each distinct fragment of a batch is encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import arrow_column, read_table, tokenizer_file

#: Bytes of text cut and encoded at a time, and fragments in one call of the tokenizer's library.
STRETCH_BYTES, CALL_FRAGMENTS = 8 << 20, 10_000

#: Last bytes of the white space characters beyond ASCII.
_SPACE_ENDS = sorted({chr(c).encode()[-1] for c in [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]})


def byte_characters() -> dict[str, int]:
    """The characters that stand for single bytes in a byte-level vocabulary.

    Visible Latin-1 characters stand for their own byte; the other bytes follow in order from U+0100.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class PiecewiseTokenizer:
    """A byte-level BPE tokenizer file with its certain cuts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        whole = {i: token.content.encode() for i, token in self.library.get_added_tokens_decoder().items()}
        single = byte_characters()
        spelled = {i: bytes(single[c] for c in token) for token, i in self.library.get_vocab(with_added_tokens=False).items()} | whole
        tokens = [spelled.get(i, b"") for i in range(max(spelled, default=-1) + 1)]
        #: The bytes of each id; the last entry, empty, stands for all unknown ids.
        self.tokens = pa.array([*tokens, b""], pa.binary())
        self.cuts = certain_cuts(tokens)

    def fragments(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Fragments of consecutive texts that begin at ``bounds`` in ``data``, with the places where they begin."""
        at = 0
        while at < len(data):
            stop = at + STRETCH_BYTES
            while True:
                part = data[at:stop]
                begins = np.zeros(len(part), bool)
                begins[1:] = self.cuts[part[:-1], part[1:]]
                begins[bounds[(bounds >= at) & (bounds < at + len(part))] - at] = True
                begins[0] = True
                starts = np.flatnonzero(begins)
                if at + len(part) == len(data) or len(starts) > 1:
                    break
                stop += len(part)  # no cut so far: look further
            if at + len(part) < len(data):
                part, starts = part[:starts[-1]], starts[:-1]  # the last fragment may go on
            offsets = np.append(starts, len(part)).astype(np.int32)
            yield pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(part)]), starts + at
            at += len(part)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; a null text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        ids, counts = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for parts, starts in self.fragments(data, bounds):
            distinct = parts.dictionary_encode()
            words = distinct.dictionary.to_pylist()
            calls = (self.library.encode_batch_fast(words[i:i + CALL_FRAGMENTS], add_special_tokens=False) for i in range(0, len(words), CALL_FRAGMENTS))
            coded = pa.concat_arrays([pa.array([x.ids for x in call], pa.list_(pa.int32())) for call in calls]).take(distinct.indices)
            ids.append(coded.flatten().to_numpy())
            np.add.at(counts, np.searchsorted(bounds, starts, "right") - 1, coded.value_lengths().to_numpy())
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), np.concatenate(ids))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; unknown ids have none, and bytes that aren't UTF-8 become U+FFFD."""
        lists = ids.fill_null([])
        flat = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        known = np.where((flat >= 0) & (flat < len(self.tokens)), flat, len(self.tokens) - 1)
        sizes = pc.binary_length(self.tokens).to_numpy()[known]
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        bounds = ends[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)])]
        spelled = self.tokens.cast(pa.large_binary()).take(pa.array(known))
        joined = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(bounds), spelled.buffers()[2]])
        try:
            return joined.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.large_string())


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """Table [left byte, right byte] of the places where a text may always be cut.

    The pair stands inside no token. The split into words must not change either, so only two places count:
    before the white space after a word or mark, and between two ASCII letters.
    """
    seen = np.zeros((256, 256), bool)
    joined = np.frombuffer(b"".join(tokens), np.uint8)
    inside = np.ones(len(joined), bool)
    inside[np.cumsum([len(t) for t in tokens], dtype=np.int64)[:-1] % max(len(joined), 1)] = False
    seen[joined[:-1][inside[1:]], joined[1:][inside[1:]]] = True
    kind = lambda places: np.isin(np.arange(256), places)
    space, letter = kind([*range(9, 14), 32]), kind([*range(65, 91), *range(97, 123)])
    word_end = ~space & ~kind(_SPACE_ENDS)
    return ~seen & (np.outer(word_end, space) | np.outer(letter, letter))


@lru_cache(maxsize=2)
def piecewise_tokenizer(path: str) -> PiecewiseTokenizer:
    return PiecewiseTokenizer(path)


def encoded(text: Column | str, tokenizer: str) -> Column:
    """Column of the token ids (array of int) of whole texts; a null or empty text has none."""
    return arrow_column(lambda texts: piecewise_tokenizer(tokenizer).encode(texts), "array<int>")(text)


def decoded(ids: Column | str, tokenizer: str) -> Column:
    """Column of the texts that lists of token ids stand for; a null or empty list gives an empty text."""
    return arrow_column(lambda lists: piecewise_tokenizer(tokenizer).decode(lists).cast(pa.string()), "string")(ids)


def round_trips(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document its number of tokens, and digests of its ids (decimal, joined by commas) and of the text they give.

    Null texts count as empty, repeated documents each have their row, and other columns don't matter.
    """
    coded = docs.select("doc_id", encoded("text", tokenizer).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2(decoded("ids", tokenizer), 256).alias("decoded_sha256"))


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    return round_trips(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
