"""Terms of whole texts, found in the UTF-8 bytes of a batch at once.

A term is a longest run of letters, or of letters and digits; every character beyond ASCII counts as a
letter. Only A to Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text searched at a time; a longer text is cut where no term runs on.
PIECE_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _term_bytes(digits: bool) -> np.ndarray:
    inside = np.zeros(256, bool)
    for first, last in [("A", "Z"), ("a", "z"), *([("0", "9")] if digits else [])]:
        inside[ord(first):ord(last) + 1] = True
    inside[128:] = True
    return inside


def _pieces(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive stretches of about PIECE_BYTES that end with a text or between terms."""
    at, last = 0, len(data)
    while at < last:
        stop = min(at + PIECE_BYTES, last)
        if stop < last:
            whole = bounds[np.searchsorted(bounds, stop, "right") - 1]
            if whole > at:
                stop = int(whole)
            else:
                while stop < last and inside[data[stop]] and stop not in bounds:
                    stop += 1
        yield at, stop
        at = stop


def term_codes(texts: pa.Array, digits: bool) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Every term of some texts in order: the distinct terms (binary), and for each occurrence the number
    of its term among them and of its text. A null text has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]] if len(texts) else np.zeros(0, np.uint8)
    bounds, inside = bounds - bounds[0], _term_bytes(digits)
    found, owners = [], []
    for at, stop in _pieces(data, bounds, inside):
        part = data[at:stop]
        held = inside[part]
        first, last = held.copy(), held.copy()
        first[1:] &= ~held[:-1]
        last[:-1] &= ~held[1:]
        edges = bounds[(bounds > at) & (bounds < stop)] - at  # a term never runs on into the next text
        first[edges] = held[edges]
        last[edges - 1] = held[edges - 1]
        starts = np.flatnonzero(first)
        sizes = np.flatnonzero(last) + 1 - starts
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        found.append(pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[part[held]])]))
        owners.append((np.searchsorted(bounds, starts + at, "right") - 1).astype(np.int32))
    coded = pa.chunked_array(found, pa.binary()).dictionary_encode().unify_dictionaries()
    distinct = coded.chunk(0).dictionary if coded.num_chunks else pa.array([], pa.binary())
    codes = [chunk.indices.to_numpy(zero_copy_only=False) for chunk in coded.chunks]
    return distinct, np.concatenate([np.zeros(0, np.int32), *codes]), np.concatenate([np.zeros(0, np.int32), *owners])


def batches_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Batches joined until they hold ``size`` bytes of text."""
    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += pc.sum(pc.binary_length(batch["text"])).as_py() or 0
        if total >= size:
            yield pa.Table.from_batches(held).combine_chunks()
            held, total = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
