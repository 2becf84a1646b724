"""Tokenizers, shards and quality counts against the libraries and plain Python. All texts are made up for the test."""

import base64
import hashlib
import os
import random
import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from repopulse.llm import byte_bpe, quality, sharding, token_counts, token_files
from repopulse.llm.batches import part_rows
from repopulse.llm.pieces import piece_lists

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [
    None, "", "  ", " a  b\n\n c \n d\t\te ", "it's I'LL don't 'st x!'s ''re", " <|endoftext|> x<|endoftext|>y  <|startoftext|>",
    "ΑΣ ΣΑΣ İstanbul ǅ ﬁ Å é ́x", "中文字符 ½ ⅷ 𝒳 😀👍🏽 \x1c\x1d a\x1cb \x85 　x ​z", "a" * 5000, " " * 3000 + "x", "\x00\x01 \x7f",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    pick = lambda: chr(rng.choice([rng.randrange(32, 127), rng.randrange(32, 0x3000), rng.randrange(0x10000, 0x1FFFF), 32, 32, 10]))
    drawn = ["".join(c for c in (pick() for _ in range(200)) if unicodedata.category(c) != "Cn") for _ in range(60)]
    return [*ODD, "1İ! İ,", *drawn, *["same text"] * 3]


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "d")
    spark.createDataFrame([(k, t, "x", k) for k, t in enumerate(texts)], "doc_id long, text string, row string, n_tokens long").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(_file(name))


def test_token_counts_equal_the_library(docs, texts):
    library = _library("word_bpe_49k.json")
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, _file("word_bpe_49k.json"), limit=100).collect()}
    for k, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[k].n_tokens, got[k].n_bytes, got[k].over_limit) == (n, len((text or "").encode()), n > 100), repr(text)


def test_chunks_compose_to_the_whole(texts, monkeypatch):
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as file:
        counter = token_counts.counter(file.read())
    whole = [counter.count(t) for t in texts]
    monkeypatch.setattr(token_counts, "CHUNK", 7)
    assert [counter.count(t) for t in texts] == whole


def test_bpe_equals_merging_and_decodes_back(texts):
    import tiktoken

    codec = byte_bpe.codec(byte_bpe.read_ranks(_file("byte_bpe_multi_50k.tiktoken")))
    ranks = {token: rank for rank, token in codec.bytes.items()}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in texts:
        ids = list(chain.from_iterable(codec.encode(text)))
        assert ids == library.encode_ordinary(text or "")
        assert codec.decode(ids) == (text or "").encode()


def test_encoded_documents_hold_the_ids_of_whole_texts(docs, texts):
    ranks = _file("byte_bpe_multi_50k.tiktoken")
    codec = byte_bpe.codec(byte_bpe.read_ranks(ranks))
    got = {r.doc_id: r.token_ids for r in byte_bpe.encode_documents(docs, ranks).collect()}
    assert got == {k: list(chain.from_iterable(codec.encode(t))) for k, t in enumerate(texts)}
    assert byte_bpe.encode_documents(docs.limit(0), ranks).columns == [*docs.columns, "token_ids"]


def test_round_trip_digests_equal_those_of_the_library(docs, texts):
    path = _file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = Counter()
    for text in texts:
        ids = library.encode_ordinary(text or "")
        want[len(ids), digest(",".join(map(str, ids)).encode()), digest((text or "").encode())] += 1
    assert Counter(tuple(r)[1:] for r in byte_bpe.round_trip_digests(docs, path).collect()) == want


def test_parts_cover_a_batch_in_order():
    texts = pa.array(["ab", None, "", "abcdefgh", "c", "de"])
    assert list(part_rows(texts, 3)) == [(0, 3), (3, 1), (4, 2)]
    assert list(part_rows(texts.slice(4), 3)) == [(0, 2)]
    assert list(part_rows(texts[:0])) == []


def test_pieces_give_the_text_back(texts, monkeypatch):
    from repopulse.llm import pieces

    monkeypatch.setattr(pieces, "WINDOW", 5)
    for text in filter(None, texts):
        assert "".join(chain.from_iterable(piece_lists(text))) == text


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    library, folder = _library("byte_bpe_50k.json"), str(tmp_path / "tokens")
    token_files.write_token_files(docs, _file("byte_bpe_50k.json"), folder, end_id=2)
    got, start = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}, 0
    for k, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[k].start, np.frombuffer(got[k].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_token_files_of_an_empty_table(spark, docs, tmp_path):
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(docs.filter("doc_id < 0"), _file("byte_bpe_50k.json"), folder, end_id=2)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_shards_have_gapless_slots_and_grow_into_the_new_one(docs, texts):
    rows = sharding.shard_documents(docs.union(docs.filter("doc_id < 5")), 8).collect()
    slots = defaultdict(list)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        assert r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) + 5 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_jump_hash_is_even_and_consistent():
    keys = np.random.default_rng(1).integers(0, 2**64, 40_000, dtype=np.uint64)
    before = sharding.jump_hash(keys, 1)
    assert not before.any()
    for n in range(2, 12):
        after = sharding.jump_hash(keys, n)
        assert ((after == before) | (after == n - 1)).all() and np.bincount(after).min() > 0.9 * len(keys) / n
        before = after


def test_jump_hash_equals_the_published_loop():
    def shard_of(key, shards):
        shard, ahead = -1, 0
        while ahead < shards:
            shard = ahead
            key = (key * 2862933555777941757 + 1) % 2**64
            ahead = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
        return shard

    keys = [0, 1, 2**63, 2**64 - 1, *(random.Random(4).randrange(2**64) for _ in range(500))]
    for shards in (1, 2, 8, 1000):
        assert sharding.jump_hash(np.array(keys, np.uint64), shards).tolist() == [shard_of(k, shards) for k in keys]


def test_surface_counts(spark):
    rng = random.Random(3)
    texts = [*ODD, *("".join(rng.choice(["a ", "b ", "c|", "d\n", "e$ ", "\n", "\x0b"]) for _ in range(rng.randrange(200))) for _ in range(60))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("words", quality.words(F.col("text")))
    for r in quality.with_surface_counts(rows).collect():
        text = r.text or ""
        words, runs = WORDS.findall(text), defaultdict(list)
        for k in range(len(words) - 7):
            runs[tuple(words[k : k + 8])].append(k)
        repeated = {i for places in runs.values() if len(places) > 1 for k in places for i in range(k, k + 8)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, repr(text)


def test_quality_tells_unseen_junk_from_good_text(spark):
    rng = random.Random(4)
    good, junk = [f"word{k}" for k in range(50)], [f"zz{k}" for k in range(50)]
    rows = [(k, " ".join(rng.choices(junk if k % 4 == 0 else good, k=60)), "clash") for k in range(400)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(200)] + [(None, None, None)], "doc_id long, quality int, toxic int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert not any(k % 4 == 0 for k in ids) and len([k for k in ids if k >= 200]) >= 145
    assert quality.keep_good(docs, labels.limit(0)).count() == 400
    assert quality.keep_good(docs.limit(0), labels).count() == 0
