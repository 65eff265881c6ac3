"""Encoding, packing and token files against the tokenizer libraries themselves."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from parley.llm import bpe, jobs, packing, token_files
from parley.llm.texts import Texts

# Made up for the tests: unusual spacing, scripts, symbols and lengths.
ODD_TEXTS = [
    None, "", " ", "a  b", " a \n b\n\n  c d ", "it's 's 'really ''s I'LL don't.'t", "İstanbul ΑΣ é é ́x",
    "日本語 テスト。12½²Ⅷ x\x1cy \x1c z\x85a\xa0b c", "<|endoftext|> a<|endoftext|>", "🙂🙂 hi🙂 _a_b __",
    "नमस्ते दुनिया", "x" * 5000, "ab" * 3000 + "!" * 99, "word " * 3000, "the same text", "the same text",
]


def packed_ids(ids):
    return np.array(ids, dtype="<u4").tobytes()


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, a repeated row, and extra columns whose names operators use themselves."""
    rows = [(i, t, i, "x") for i, t in enumerate(ODD_TEXTS)] + [(3, "a  b", 3, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, id long, ids string")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    def encode(name, text):
        if name not in known:
            known[name] = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
            known[name].encode_special_tokens = True
        return known[name].encode(text or "", add_special_tokens=False).ids + [1]

    known = {}
    return encode


def test_bpe_equals_tiktoken_and_decodes_to_the_text(spark, docs, sf001):
    import tiktoken

    path = jobs.vocabulary("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(f.read()), special_tokens={})
    real = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    for source in (docs, real):
        texts = {r.doc_id: r.text or "" for r in source.collect()}
        found = bpe.decode_ids(bpe.encode_texts(source, path), path, block=7).collect()
        assert len(found) == source.count()
        for row in found:
            assert row.ids == own.encode_ordinary(texts[row.doc_id])
            assert row.text == texts[row.doc_id]


def test_split_character_waits_and_broken_bytes_are_replaced():
    tokens = [b"\xc3", b"\xa9", b"a"]
    assert list(bpe.decode_stream([np.array([2, 0]), np.array([1])], tokens)) == ["a", "é", ""]
    assert "".join(bpe.decode_stream([np.array([0])], tokens)) == "�"


def test_encoded_documents_digest(spark, sf001):
    import tiktoken

    with open(jobs.vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(f.read()), special_tokens={})
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = jobs.encode_and_decode_documents(spark, sf001).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = own.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_packing_places_every_token_once(docs, library):
    pieces = packing.pack_documents(docs, jobs.vocabulary("byte_bpe_50k.json"), length=64)
    rows = pieces.collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(ODD_TEXTS):
        want = packed_ids(library("byte_bpe_50k.json", text))
        copies = 2 if i == 3 else 1
        parts = sorted(by_doc[i], key=lambda r: r.start)
        assert {r.doc_tokens for r in parts} == {len(want) // 4}
        assert sum(r.length for r in parts) == copies * len(want) // 4
        if copies == 1:
            assert b"".join(r.ids for r in parts) == want
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    full = packing.sequences(pieces, 64).collect()
    assert len(full) == len(by_sequence)
    assert all(len(s.ids) == 64 or len(s.ids) & (len(s.ids) - 1) == 0 for s in full)


def test_hilbert_curve_visits_each_cell_in_steps_of_one():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_similar_texts_lie_near_each_other():
    points = packing.content_points(["red green blue " * 20, "red green blue " * 19 + "red green", "one two three " * 20])
    near, far = np.abs(points[0] - points[1]).sum(), np.abs(points[0] - points[2]).sum()
    assert near * 10 < far


@pytest.mark.parametrize("length", [16, 2048])
def test_token_files_read_back(docs, library, scratch, length):
    manifest = token_files.write_token_files(docs, jobs.vocabulary("word_bpe_49k.json"), scratch, length=length)
    rows = token_files.read_token_files(manifest).orderBy("start").collect()
    start = 0
    assert [r.id for r in rows] == sorted([*range(len(ODD_TEXTS)), 3])
    for r in rows:
        want = packed_ids(library("word_bpe_49k.json", ODD_TEXTS[r.id]))
        assert (r.start, r.n_tokens, r.ids) == (start, len(want) // 4, want)
        start += r.n_tokens


def test_token_file_rows_have_one_length_and_a_mask(docs, scratch):
    import pyarrow as pa

    manifest = token_files.write_token_files(docs, jobs.vocabulary("word_bpe_49k.json"), scratch, length=16).collect()
    for entry in manifest:
        table = pa.ipc.open_file(pa.memory_map(entry.path + ".arrow")).read_all()
        assert table.schema.field("ids").type.list_size == 16
        assert sum(map(sum, table["mask"].to_pylist())) == entry.n_tokens


def test_empty_tables(docs, scratch):
    none = docs.limit(0)
    path = jobs.vocabulary("byte_bpe_50k.json")
    assert packing.pack_documents(none, path).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(none, path, scratch)).count() == 0
    assert bpe.encode_texts(none, jobs.vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def test_words_follow_scripts():
    batch = Texts(["Ab 12,cd", "", "日本 x"])
    words = batch.words()
    found = [batch.joined[a:b] for a, b in zip(words.starts, words.ends)]
    assert found == ["Ab", "12", "cd", "日", "本", "x"]
    assert list(words.bounds) == [0, 3, 3, 6]


def test_document_jobs_match_the_library(spark, sf001, library):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    start, found = 0, {r.doc_id: r for r in jobs.write_and_read_token_files(spark, sf001).collect()}
    for doc in docs:
        ids = library("word_bpe_49k.json", doc.text)
        row = found[doc.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(packed_ids(ids)))
        start += len(ids)
    pieces = defaultdict(list)
    for r in jobs.pack_documents(spark, sf001).collect():
        pieces[r.doc_id].append(r)
    for doc in docs:
        ids = library("byte_bpe_50k.json", doc.text)
        for r in pieces[doc.doc_id]:
            assert r.ids_crc32 == zlib.crc32(packed_ids(ids[r.start:r.start + r.length]))
        assert sum(r.length for r in pieces[doc.doc_id]) == len(ids)
