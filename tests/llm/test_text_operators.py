"""Operators on documents against plain calculations over small tables made up for the tests.

The rows are odd on purpose: null and empty texts, repeated rows, ties, a very long text, and columns
whose names the operators use themselves. Passwords and keys in them are invented.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dugout.llm import language_model, mixing, packing, quality, repeated_text, secrets, simhash, tokens

SCHEMA = "size int, doc_id long, text string, source string, `a.b` string, score double, row int, n_chars int"
LONG = 99


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdeéñ") for _ in range(rnd.randint(1, 9))) for _ in range(300)] + ["The", "it's", "<|endoftext|>", "7"]
    prose = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    shared = prose(40)
    out = {0: None, 1: "", 2: " \n\t", 3: "word", 4: prose(60), 6: "x " * 90, 7: f"{prose(20)} {shared}", 8: f"{shared} {prose(30)}",
           9: shared.upper(), LONG: prose(9000)}
    out[5] = out[4]
    near = out[4].split()
    near[30] = "other"
    return out | {10: " ".join(near)} | {i: prose(rnd.randint(1, 80)) for i in range(11, 60)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(1, i, t, [None, "b", "a"][i % 3], "x", 0.5, 1, 3) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_are_the_librarys(docs, texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    got = {r["doc_id"]: r["n_tokens"] for r in tokens.with_token_counts(docs, path).collect()}
    whole = tokens.Encoder(path).encode([t or "" for t in texts.values()])
    assert got == {i: len(ids) for i, ids in zip(texts, whole)}


def test_packed_pieces_give_every_id_once(docs, nothing, texts, tokenizer):
    rows = packing.pack_documents(docs.unionByName(docs.where("doc_id = 4")), tokenizer, keep_ids=True).collect()
    library = Tokenizer.from_file(tokenizer)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert b"".join(x for _, x in sorted(set(pieces[i]))) == struct.pack(f"<{len(ids)}I", *ids)
    assert len(pieces[4]) == 2 * len(set(pieces[4]))
    for places in sequences.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 4096
    assert packing.pack_documents(nothing, tokenizer).count() == 0


def test_plan_uses_each_length_and_wastes_little():
    rnd = random.Random(3)
    lengths = Counter(n for _ in range(20000) for n in packing.cut_lengths(int(rnd.lognormvariate(6, 1)) + 1, 4096, 32))
    plan = packing.plan_sequences(lengths, 4096, 32)
    used = Counter()
    for pattern, repeats in plan:
        assert sum(n * k for n, k in pattern.items()) <= 4096
        used.update({n: k * repeats for n, k in pattern.items()})
    assert used == lengths
    assert sum(n * k for n, k in lengths.items()) > 0.995 * 4096 * sum(repeats for _, repeats in plan)


def test_language_model_counts_and_beats_word_frequencies(docs, nothing, texts):
    held_out = F.col("doc_id") % 5 == 0
    got = {r["doc_id"]: r for r in language_model.score_documents(docs, held_out).collect()}
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in words.items() if i % 5 for w in ws)
    assert set(got) == set(words)
    for i, ws in words.items():
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(ws), sum(w in counts for w in ws))
        assert got[i]["train_tokens"] == sum(counts.values()) and got[i]["score"] <= 0
    assert sum(r["score"] for r in got.values()) > sum(r["base_score"] for r in got.values())
    assert language_model.score_documents(nothing, held_out).count() == 0


def test_common_context_is_split_and_scored_as_a_whole(spark):
    rnd = random.Random(6)
    rows = [(i, " ".join(f"the w{rnd.randint(1, 400)}" for _ in range(50)), i % 5 == 0) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    pairs, words = Counter(), Counter()
    lines = {i: ["", *text.split(), ""] for i, text, _ in rows}
    for i, _, held_out in rows:
        if not held_out:
            pairs.update(zip(lines[i], lines[i][1:]))
            words.update(lines[i][1:])
    followers, size = Counter(a for a, _ in pairs), sum(words.values())

    def log(a, b):
        if pairs[a, b]:
            return math.log10((pairs[a, b] - 0.75) / words[a])
        own = (words[b] - 0.75) / size if words[b] else 0.75 * len(words) / size
        return math.log10(own) + (math.log10(0.75 * followers[a] / words[a]) if words[a] else 0)

    got = {r["doc_id"]: r["score"] for r in language_model.score_documents(table, F.col("held_out")).collect()}
    assert got == {i: pytest.approx(sum(map(log, ws, ws[1:])), abs=0.02) for i, ws in lines.items()}
    batch = pa.RecordBatch.from_pydict({"doc_id": [r[0] for r in rows], "text": [r[1] for r in rows], "held_out": [r[2] for r in rows]})
    key = np.array([xxhash.xxh3_64_intdigest(b"the")], np.uint64)
    sent = language_model.messages(batch, 8, (key, np.array([4]), np.array([1600]))).to_pylist()
    assert sum(key[0] in np.frombuffer(m["contexts"], "<u8") for m in sent) == 4


def test_repeated_passages_as_by_brute_force(docs, nothing, texts):
    got = {r["doc_id"]: r for r in repeated_text.without_repeated_text(docs.unionByName(docs.where("doc_id = 8"))).collect()}
    seen = set()
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        again = set()
        for at in range(len(data) - 99):
            again |= set(range(at, at + 100)) if data[at:at + 100] in seen else set()
            seen.add(data[at:at + 100])
        spans = sum(p - 1 not in again for p in again)
        assert bytes(got[i]["kept"]) == bytes(b for p, b in enumerate(data) if p not in again), i
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(data), len(again), spans)
    assert got[5]["n_removed"] == got[5]["n_bytes"] > 0
    assert repeated_text.without_repeated_text(nothing).count() == 0


def test_quality_on_held_out_texts(spark, docs, nothing):
    rnd = random.Random(1)
    prose = lambda: " ".join("".join(rnd.choice("etaoins") for _ in range(rnd.randint(2, 8))) for _ in range(rnd.randint(20, 200))) + "."
    rows = [(i, prose() if i % 3 else prose().upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(300)]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(made, made.select("doc_id", "quality"))
    scored = made.select("quality", quality.held_out("doc_id").alias("held_out"), quality.quality_score("text", model).alias("score")).collect()
    unseen = [r for r in scored if r["held_out"]]
    assert len(unseen) > 40 and all((r["score"] >= quality.KEEP) == (r["quality"] == 1) for r in unseen)
    assert all(0 <= r[0] <= 1 for r in docs.select(quality.quality_score("text", model)).collect())
    assert quality.fit_quality(nothing, made.limit(0)) is None


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket", [1000, 1])
def test_near_duplicates_as_by_brute_force(docs, nothing, texts, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints, group = {i: fingerprint(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: r["bits"] % (1 << 64) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == group
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(group.values())
    assert simhash.near_duplicates(nothing).count() == 0


def test_covering_masks_miss_no_pair():
    rnd = random.Random(2)
    for level in range(simhash.LEVELS):
        masks = simhash.covering_masks(3, level)
        assert all(any(not m & sum(1 << b for b in rnd_bits) for m in masks) for rnd_bits in (rnd.sample(range(64), 3) for _ in range(2000)))


def test_secrets_plain_nested_and_masked(spark):
    plain = "password = hunter2hunter2"
    packed = quote(base64.b64encode(gzip.compress(plain.encode())).decode(), safe="")
    escaped = "".join(f"\\u{ord(c):04x}" for c in "abcdefghij")
    cases = {plain: [("assign", 0, 25, False)], f"é {packed} z": [("assign", 2, 2 + len(packed), True)],
             f"secret: {escaped}": [("assign", 0, 68, True)], "secret: token: abcdefghijk": [], "": [],
             "x AKIAABCDEFGHIJKL " + "ab" * 16: [("access", 2, 18, False), ("hex", 19, 51, False)], "token=short": []}
    for text, found in cases.items():
        assert secrets.secret_spans(text) == found
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*cases, None])], "doc_id long, text string, n_chars int")
    masked = {r["doc_id"]: (r["text"], r["n_chars"]) for r in secrets.redact_secrets(rows).collect()}
    assert masked[0] == ("[secret]", 8) and masked[1] == ("é [secret] z", 12) and masked[3][0] == "secret: token: abcdefghijk"
    assert masked[len(cases)] == (None, None)


#: Made up for the tests.
PASSWORD = b"password = hunter2hunter2"


def encoded(data: bytes) -> str:
    return base64.b64encode(data).decode()


def test_secrets_in_all_of_a_compressed_passage():
    noise = b"some words " * 99
    long = gzip.compress(b"some words " * 900_000 + PASSWORD)
    for data in (gzip.compress(gzip.compress(PASSWORD)), gzip.compress(noise) + gzip.compress(PASSWORD),
                 zstandard.compress(noise) + zstandard.compress(zlib.compress(PASSWORD)), gzip.compress(long)):
        text = encoded(data)
        assert ("assign", 2, 2 + len(text), True) in secrets.secret_spans(f"a {text} z")


def test_secrets_in_wrapped_base64_and_after_a_path():
    noise = "".join(random.Random(2).choices("ghijklmnop ", k=601)).encode()
    wrapped = base64.encodebytes(gzip.compress(noise + PASSWORD)).decode().rstrip()
    broken = base64.encodebytes(b"some words, " * 4 + PASSWORD + b" and more words").decode().rstrip()
    for text in (wrapped, broken, broken.replace("\n", "\r\n  ")):
        assert any(start <= 4 + 64 and end > 4 + 77 for _, start, end, _ in secrets.secret_spans(f"see\n{text}\nend"))
    for path in ("example.com/", "example.com/files/v1/"):
        for data in (PASSWORD, gzip.compress(PASSWORD)):
            text = path + encoded(data)
            assert secrets.secret_spans(text) == [("assign", len(path), len(text), True)]


def test_secrets_among_unprintable_characters():
    text = PASSWORD.decode()
    for data in (b"\xef\xbb\xbf" + PASSWORD, b"\0" + PASSWORD, b"\x1b[31m" + PASSWORD + b"\x1b[0m", random.Random(3).randbytes(99) + PASSWORD,
                 text.encode("utf-16"), text.encode("utf-16-le"), text.encode("utf-16-be")):
        assert [kind for kind, *_, decoded in secrets.secret_spans(encoded(data)) if decoded] == ["assign"]


def test_mix_takes_targets_and_repeats_little(docs, nothing, texts):
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    rows = mixing.mix_sources(sized, block_words=8, shard_words=500).collect()
    again = mixing.mix_sources(sized.repartition(5), block_words=8, shard_words=500)
    assert {(r["doc_id"], r["taken"]) for r in rows} == {(r["doc_id"], r["taken"]) for r in again.collect()}
    taken, target = Counter(), {}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert len(rows) == len(texts) and all(abs(taken[s] - t) <= 0.02 * t + 16 for s, t in target.items())
    assert abs(sum(target.values()) - sum(r["size"] for r in rows)) < 1e-6
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(nothing).count() == 0


def test_apportionment_gives_the_highest_quotients(spark):
    rnd = random.Random(4)
    for seats in (1, 7, 100):
        votes = {i: rnd.choice([0, 1, 5, rnd.randint(1, 1000)]) for i in range(12)}
        table = spark.createDataFrame([(i, float(v), seats) for i, v in votes.items()], "party int, votes double, seats int")
        got = {r["party"]: r["quota"] for r in mixing.apportion(table, [], "party", "votes", "seats").collect()}
        best = sorted(((-v / (j + 0.5), i) for i, v in votes.items() for j in range(seats)))[:seats]
        assert got == {i: sum(p == i for _, p in best) for i in votes}


def test_every_stage_takes_odd_documents(spark, docs, nothing, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for table in (docs, nothing):
        kept = table
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, str(tmp_path))
            assert kept.columns == docs.columns, name
        packed = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path))
        assert (packed.count() > 0) == (table is docs)


def test_digest_of_findings(spark, tmp_path):
    text = "password = hunter2hunter2 " + "ab" * 16
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assert rows[1]["spans"] == "assign:0:25,hex:26:58"
    assert rows[1]["base_sha256"] == hashlib.sha256(rows[1]["spans"].encode()).hexdigest()
    assert (rows[2]["n_assign"], rows[2]["spans"], rows[2]["base_sha256"]) == (0, "", hashlib.sha256(b"").hexdigest())


def test_mix_gives_small_sources_their_share(spark):
    """Forty invented sources of three words beside a large one, then twelve of twelve words."""
    for count, words in ((40, 3), (12, 12)):
        rows = [(i, f"s{i}", words, "x") for i in range(count)] + [(1000 + i, "z", 100, "x") for i in range(200)]
        docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
        taken = {r.source: (r.target, r.taken) for r in mixing.mix_sources(docs).groupBy("source").agg(
            F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
        assert len(taken) == count + 1
        assert all(abs(got - target) <= max(1, 0.01 * target) for target, got in taken.values())


def test_secret_longer_than_what_is_read_ahead():
    """A made-up password that goes on behind an encoded letter, where one piece of the decoded text ends."""
    filler, value = "x " * (secrets.PIECE // 2), "w" * 100_000
    text = f"{filler}password={value}%41{value} end"
    assert secrets.secret_spans(text) == [("assign", len(filler), len(filler) + 9 + len(value), False),
                                          ("assign", len(filler), len(text) - 4, True)]
