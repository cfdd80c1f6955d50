"""Find secrets in whole texts, also where they are hidden under nested encodings.

The plain text is the first layer. From each layer every decoder (percent signs, Unicode escapes,
base64 with or without compression) makes a new layer in which the encoded passages stand decoded;
a worklist goes on until no decoder gives an unseen text. Each layer is scanned with the same
patterns, and every character of a layer knows which characters of the original it came from, so
all findings are spans of the original text.

A short compressed passage can hold any amount of text. Layers are therefore read piece by piece, and
one that is longer than a piece is decoded anew each time it is read instead of being kept.
"""

from __future__ import annotations

import binascii
import codecs
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128

from dugout.llm.common import arrow_column, read_table

#: Patterns of the kinds, in the order in which findings at one place are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED_LENGTH = 8
_VALUE = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)+={0,2}")

#: What any secret, plain or encoded, has at least; words that only look like base64 decode to less.
_STRETCH = re.compile(r"[A-Za-z0-9+/_.=%\\-]{8}")

#: Characters of a layer that are held at once. An unfinished match of up to as many is held on to for the next ones.
PIECE = 4 << 20
#: Characters or bytes that are looked at to tell what a passage holds.
HEAD = 1 << 16
#: Compressed bytes unpacked in one step: at most 32 MB come out.
_STEP = 1 << 10

SPANS = "array<struct<kind:string,start:long,end:long,decoded:boolean>>"

#: A piece of a layer: its text, and per character the start and end of its source in the original text.
Piece = tuple[str, np.ndarray, np.ndarray]


def scan(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind's place in KINDS, start, end) of every match in one layer."""
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        yield from ((0, m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH)
    yield from ((1, m.start(), m.end()) for m in ACCESS.finditer(text))
    yield from ((2, m.start(), m.end()) for m in HEX.finditer(text))


def _unpacker(data: bytes):
    """A decompressor for gzip, zlib or Zstandard data; None for other data."""
    if data[:3] == b"\x1f\x8b\x08" or data[:1] == b"\x78" and int.from_bytes(data[:2]) % 31 == 0:
        return zlib.decompressobj(47)
    return zstandard.ZstdDecompressor().decompressobj() if data[:4] == b"\x28\xb5\x2f\xfd" else None


def unpacked(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of all gzip members, zlib streams and Zstandard frames in a row, unpacked until it is no
    longer compressed. Other data, also after them or after a damaged place, comes as it is."""
    data = b""
    while True:
        while len(data) < 4 and (more := next(chunks, None)) is not None:
            data += more
        unpacker = _unpacker(data)
        if not unpacker:
            yield data
            yield from chunks
            return
        rest = [data]

        def content() -> Iterator[bytes]:
            begin = b""  # given back if the data only looked compressed
            while not unpacker.eof:
                if not rest[0] and not (more := next(chunks, b"")):
                    return
                rest[0] = rest[0] or more
                step, rest[0] = rest[0][:_STEP], rest[0][_STEP:]
                begin += step if len(begin) < HEAD else b""
                try:
                    new = unpacker.decompress(step)
                except (zlib.error, zstandard.ZstdError):
                    damaged.append(begin if len(begin) < HEAD else step)
                    return
                if new:
                    yield new
            rest[0] = unpacker.unused_data + rest[0]

        damaged: list[bytes] = []
        yield from unpacked(content())
        if damaged:
            yield damaged[0] + rest[0]
            yield from chunks
            return
        data = rest[0]
        if not data and (data := next(chunks, b"")) == b"":
            return


def _bytes(parts: Iterable[str]) -> Iterator[bytes]:
    """What base64 digits stand for, without the white space between them."""
    left = ""
    for part in parts:
        left += "".join(part.rstrip("=").split()).translate({ord("-"): "+", ord("_"): "/"})
        whole = len(left) // 4 * 4
        if whole:
            yield binascii.a2b_base64(left[:whole])
        left = left[whole:]
    if len(left) > 1:
        yield binascii.a2b_base64(left + "=" * (4 - len(left)))


def _content(parts: Iterable[str]) -> Iterator[str]:
    """The text that base64 digits hold, unpacked.

    Bytes that aren't UTF-8 become marks. All patterns are ASCII, so leaving out zero bytes is enough to
    read UTF-16, and long runs of spaces can be shortened.
    """
    chunks = (chunk.replace(b"\0", b"") for chunk in unpacked(_bytes(parts)))
    try:
        for text in codecs.iterdecode(chunks, "utf-8", "replace"):
            yield re.sub(r"\x20{256,}", " ", text)
    except RecursionError:  # data that unpacks to itself holds no text
        return


def _legible(data: bytes) -> bool:
    text = data.replace(b"\0", b"").decode("utf-8", "ignore")
    return sum(len(c.encode()) for c in text if c.isprintable() or c.isspace()) > 0.85 * len(data.replace(b"\0", b""))


def _starts(found: str) -> list[int]:
    """Where encoded data begins in a run of base64 digits: at its start, or after a path, a name or a line."""
    starts, packed = [], False
    for m in re.finditer(r"(?:^|[/_\s-])(?=[A-Za-z0-9+/_-]{12})", found):
        data = b"".join(_bytes([found[m.end():m.end() + 64]]))
        sure = data[:3] == b"\x1f\x8b\x08" or data[:4] == b"\x28\xb5\x2f\xfd"
        if sure or not packed and (_unpacker(data) or _legible(data)):
            starts.append(m.end())
            packed = sure or data[:1] == b"\x78" and not _legible(data)
    return starts or [0]


#: What a decoder gives for a passage: parts of it, each with its start, end and text.
Decoded = Iterator[tuple[int, int, Iterable[str]]]


def _from_percent(found: str) -> Decoded:
    yield 0, len(found), [bytes.fromhex(found.replace("%", "")).decode("utf-8", "replace")]


def _from_escapes(found: str) -> Decoded:
    units = re.findall(r"\\[ux]([0-9A-Fa-f]+)", found)
    yield 0, len(found), [b"".join(int(u, 16).to_bytes(2, "little") for u in units).decode("utf-16-le", "replace")]


def _from_base64(found: str) -> Decoded:
    starts = _starts(found)
    for start, end in zip(starts, [*starts[1:], len(found)]):
        texts, head = _content([found[start:end]]), ""
        while len(head) < HEAD and (more := next(texts, None)) is not None:
            head += more
        if len(head) >= HEAD or _STRETCH.search(head) or head and "�" not in head and _legible(head.encode()):
            yield start, end, chain([head], texts)


#: Pattern of the passages, their decoder, what a passage that goes on in the next piece ends with (in reverse),
#: and what the next piece then begins with, if a passage can be too long to be held.
Decoder = tuple[re.Pattern, Callable[[str], Decoded], re.Pattern, re.Pattern | None]
_DIGIT = "[A-Za-z0-9+/_-]"
DECODERS: tuple[Decoder, ...] = (
    (_PERCENT, _from_percent, re.compile(r"(?:[0-9A-Fa-f]?%)?"), None),
    (_ESCAPE, _from_escapes, re.compile(r"(?:(?:[0-9A-Fa-f]{0,3}u|[0-9A-Fa-f]?x)?\\)?"), None),
    (_BASE64, _from_base64, re.compile(f"{_DIGIT}*"), re.compile(f"{_DIGIT}*")),
    (_LINES, _from_base64, re.compile(rf"(?:[\x20\t]*\n)?\r?{_DIGIT}*(?:[\x20\t]*\n\r?{_DIGIT}+)*"),
     re.compile(rf"(?:\r?\n)?[\x20\t]*{_DIGIT}*(?:\r?\n[\x20\t]*{_DIGIT}+)*(?:\r?\n[\x20\t]*\Z)?")))


def _part(piece: Piece, start: int, end: int | None = None) -> Piece:
    return piece[0][start:end], piece[1][start:end], piece[2][start:end]


def _joined(pieces: list[Piece]) -> Piece:
    texts, lows, highs = zip(*pieces)
    return ("".join(texts), np.concatenate(lows), np.concatenate(highs)) if len(pieces) > 1 else pieces[0]


def _gathered(pieces: Iterable[Piece]) -> Iterator[Piece]:
    """The same layer in pieces of at least PIECE characters, but for the last."""
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece[0])
        if size >= PIECE:
            yield _joined(held)
            held, size = [], 0
    if held:
        yield _joined(held)


def unwrap(pieces: Iterator[Piece], pattern: re.Pattern, decode: Callable[[str], Decoded],
           opened: re.Pattern, goes_on: re.Pattern | None) -> Iterator[Piece]:
    """The layer with every passage decoded that the decoder can read."""
    def spread(text: str, low: int, high: int) -> Piece:
        return text, np.full(len(text), low), np.full(len(text), high)

    piece = next(pieces, None)
    while piece is not None:
        more = next(pieces, None)
        text, low, high = piece
        stop, at = len(text) if more is None else len(text) - opened.match(text[::-1]).end(), 0
        for m in pattern.finditer(text, 0, stop):
            for start, end, texts in decode(m[0]):
                start, end = start + m.start(), end + m.start()
                yield _part(piece, at, start)
                yield from (spread(new, low[start], high[end - 1]) for new in texts)
                at = end
        yield _part(piece, at, stop)
        if more is None:
            return
        if len(text) - stop <= PIECE:
            piece = _joined([_part(piece, stop), more])
            continue
        stop += _starts(text[stop:stop + HEAD])[0]
        rest = [more]

        def run() -> Iterator[str]:
            yield text[stop:]
            while rest[0] is not None:
                following = rest[0][0]
                length = goes_on.match(following).end()
                yield following[:length]
                if length < len(following):
                    rest[0] = _part(rest[0], length)
                    return
                rest[0] = next(pieces, None)

        parts = run()
        yield from (spread(new, low[stop], high[-1]) for new in _content(parts))
        for _ in parts:
            pass
        piece = rest[0]


def _findings(pieces: Iterator[Piece], name: xxh3_128) -> Iterator[tuple[int, int, int]]:
    """(start, kind's place, end) in the original text of all matches in a layer, whose text goes into ``name``."""
    piece = next(pieces, None)
    if piece:
        name.update(piece[0].encode("utf-8", "surrogatepass"))
    while piece is not None:
        more = next(pieces, None)
        text, low, high = piece
        at = len(text)
        if more is not None:
            name.update(more[0].encode("utf-8", "surrogatepass"))
            for part in (_VALUE, "\"'", " ", ":=", " ", "\"'", _VALUE):
                at = len(text[:at].rstrip(part))
        kept = max(at, len(text) - PIECE)
        yield from ((int(low[s]), kind, int(high[e - 1])) for kind, s, e in scan(text)
                    if e < len(text) or more is None or s < kept)
        piece = more and _joined([_part(piece, kept), more])


def secret_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """All findings in a text as (kind, start, end, decoded), by start, then kind; ends are exclusive."""
    plain = {(start, kind, end) for kind, start, end in scan(text)}
    if not any(pattern.search(text) for pattern, *_ in DECODERS):
        return [(KINDS[kind], start, end, False) for start, kind, end in sorted(plain)]
    whole = (text, np.arange(len(text)), np.arange(1, len(text) + 1))
    hidden, seen = set(), {xxh3_128(text.encode("utf-8", "surrogatepass")).digest()}
    work: list[Callable[[], Iterator[Piece]]] = [lambda: iter([whole])]
    while work:
        layer = work.pop()
        for decoder in DECODERS:
            read = partial(_decoded_layer, layer, decoder)
            pieces = read()
            first = list(islice(pieces, 2))
            if len(first) == 1:  # short enough to be kept
                read = partial(iter, first)
            name = xxh3_128()
            found = set(_findings(chain(first, pieces), name))
            if name.digest() not in seen:
                seen.add(name.digest())
                work.append(read)
                hidden |= found
    found = [(*x, False) for x in plain] + [(*x, True) for x in hidden - plain]
    return [(KINDS[kind], start, end, decoded) for start, kind, end, decoded in sorted(found)]


def _decoded_layer(layer: Callable[[], Iterator[Piece]], decoder: Decoder) -> Iterator[Piece]:
    return _gathered(unwrap(layer(), *decoder))


def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("decoded", pa.bool_())]))
    names = ("kind", "start", "end", "decoded")
    return pa.array([[dict(zip(names, s)) for s in secret_spans(t.as_py() or "")] for t in texts], kind)


def _redacted(texts: pa.Array, mask: str) -> pa.Array:
    def clean(text: str | None) -> str | None:
        out, at = [], 0
        for _, start, end, _ in secret_spans(text or ""):
            if end > at:
                if start >= at:
                    out += [text[at:start], mask]
                at = end
        return "".join([*out, text[at:]]) if at else text

    return pa.array([clean(t.as_py()) for t in texts], pa.string())


def with_secret_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secret_spans``: kind, start, end (code points, end exclusive) and whether decoding
    was needed. Empty for null and empty texts; rows are kept as they are."""
    return docs.withColumn("secret_spans", arrow_column(_spans, SPANS)(text))


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mask``; other texts stay as they are.

    An encoded passage that hides a secret is replaced as a whole. A column n_chars follows the text.
    """
    cleaned = docs.withColumn("text", arrow_column(partial(_redacted, mask=mask), "string")("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else cleaned


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of plain findings by kind, a digest of them, and all findings."""
    found = with_secret_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.filter("secret_spans", lambda s: ~s["decoded"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"),
                        _listed(F.col("secret_spans")).alias("spans"))
