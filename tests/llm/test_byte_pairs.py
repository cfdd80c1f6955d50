"""Piecewise byte-level BPE against the tokenizer's own library."""

import hashlib
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dugout.llm import byte_pairs
from dugout.llm.byte_pairs import certain_cuts, piecewise_tokenizer, round_trips
from dugout.llm.common import tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")
# Invented texts: runs of white space, contractions, special strings, other scripts and marks.
TEXTS = [None, "", " ", "The cat's  own\n\nhat, isn't it?  ", "x  y　 z  a", "a  <|endoftext|>  b<|endoftext|>",
         "zqxjkvZQXJKV" * 30, "\n \n\tword", "'s'''t 'll!'s", "été Ñandú 漢字かな 안녕 👍🏽 \u0085 end", "1234 56,78", "a" * 500, " " * 300 + "x"]


def random_texts(n):
    rng = random.Random(5)
    letters = ["a", "e", "s", "t", "Q", "z", "'", " ", " ", "  ", "\n", "\t", " ", "　", "é", "漢", "!", "-", "0", "9", "'s", "'re", "\x1c", "\x00", "<|endoftext|>"]
    return ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(n)]


@pytest.mark.parametrize("stretch", [1, 7, 8 << 20])
def test_ids_equal_the_library(monkeypatch, stretch):
    monkeypatch.setattr(byte_pairs, "STRETCH_BYTES", stretch)
    texts = TEXTS + random_texts(300 if stretch < 10 else 20_000)
    library, own = Tokenizer.from_file(PATH), piecewise_tokenizer(PATH)
    ids = own.encode(pa.array(["cut off", *texts]).slice(1))
    assert ids.to_pylist() == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert own.decode(ids).to_pylist() == [library.decode(i, skip_special_tokens=False) for i in ids.to_pylist()] == [t or "" for t in texts]


def test_odd_ids_decode_like_the_library():
    library, lists = Tokenizer.from_file(PATH), [[447], [247, 447], [220, 50256], [], [170, 120], [99999999, 64]]
    own = piecewise_tokenizer(PATH).decode(pa.array(lists, pa.list_(pa.int32())))
    assert own.to_pylist() == [library.decode(i, skip_special_tokens=False) for i in lists]
    assert piecewise_tokenizer(PATH).decode(pa.array([None, [None, 64]], pa.list_(pa.int32()))).to_pylist() == ["", "a"]


def test_cuts_lie_only_where_no_token_reaches_over():
    cuts = certain_cuts([b"ab", b" a", b"b", b"", b"c "])
    at = lambda pair: bool(cuts[pair[0], pair[1]])
    assert [at(p) for p in (b"ab", b"ba", b"b ", b" a", b"c ", b"  ", b"a1", b"\xa0 ")] == [False, True, True, False, False, False, False, False]


def test_digests_of_documents(spark):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int, n_tokens string")
    library, sha = Tokenizer.from_file(PATH), lambda s: hashlib.sha256(s.encode()).hexdigest()
    wanted = []
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        wanted.append((i, len(ids), sha(",".join(map(str, ids))), sha(text or "")))
    assert sorted(map(tuple, round_trips(docs, PATH).collect())) == wanted
    assert round_trips(docs.limit(0), PATH).count() == 0
