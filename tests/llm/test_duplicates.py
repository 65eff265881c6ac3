"""Exact and near duplicates of texts, vectors and pages against brute force."""

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from parley.llm import embedding_dedup, exact_dedup, jobs, minhash_dedup, warc
from parley.llm.components import connected_components


def groups(pairs, ids):
    """Smallest id of each id's group, by plain union."""
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7), (3, 2)]
    random.Random(1).shuffle(links)
    found = {r.id: r.component for r in connected_components(spark.createDataFrame([*links, (None, 5)], "a long, b long")).collect()}
    ids = {x for pair in links for x in pair}
    assert found == groups(links, ids)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    with pytest.raises(RuntimeError):
        connected_components(spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long"), most_rounds=1)


def test_exact_duplicates_of_all_documents(spark, sf001):
    want = defaultdict(list)
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        text = re.sub("[\x20\x09-\x0d]+", " ", r.text or "")
        want[hashlib.sha256(text.encode()).hexdigest()].append(r.doc_id)
    rows = jobs.find_exact_duplicates(spark, sf001).collect()
    assert len(rows) == sum(map(len, want.values()))
    for r in rows:
        ids = want[r.text_sha256]
        assert r.doc_id in ids
        assert (r.keep_id, r.group_size, r.kept) == (min(ids), len(ids), r.doc_id == min(ids))


def test_index_remembers_earlier_batches(spark, scratch):
    schema = "doc_id long, text string, digest string, keep_id string"
    first = spark.createDataFrame([(5, "a  b", "", ""), (6, "a\tb", "", ""), (7, None, "", ""), (7, None, "", "")], schema)
    second = spark.createDataFrame([(1, "a b", "", ""), (2, "new", "", ""), (None, "new", "", ""), (3, "", "", ""), (None, "only", "", "")], schema)
    index = exact_dedup.DigestIndex(spark, f"{scratch}/index", buckets=4)
    rows = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_duplicates(first, index).collect())
    assert rows == [(5, 5, 2, True), (6, 5, 2, False), (7, 7, 2, True), (7, 7, 2, True)]
    again = exact_dedup.DigestIndex(spark, f"{scratch}/index", buckets=4)
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_duplicates(second, again).collect()}
    assert rows == {(1, 5, 1, False), (2, 2, 2, True), (None, 2, 2, False), (3, 7, 1, False), (None, None, 1, True)}
    assert again.rows().count() == again.rows().distinct().count() == 4
    assert exact_dedup.find_duplicates(second.limit(0), again).count() == 0


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_exact_copies_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a  b"), (None, "c"), (4, "c")], "doc_id long, text string")
    found = exact_dedup.find_duplicates(docs, exact_dedup.new_index(docs)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found) == [
        ("4", "4", 2, True), ("None", "4", 2, False), ("None", "None", 2, True), ("None", "None", 2, True)]


def test_near_duplicates_are_grouped_and_others_left_alone(spark):
    # Made-up prose: base texts, edited copies and texts that only share a passage.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    passage = [word() for _ in range(60)]
    texts = {}
    for g in range(30):
        base = [word() for _ in range(rng.randint(150, 400))]
        texts[g * 100] = base
        for c in range(1, rng.choice([1, 2, 3, 12])):
            copy = list(base)
            for _ in range(len(base) // 60):  # a changed word breaks five shingles
                copy[rng.randrange(len(copy))] = word()
            texts[g * 100 + c] = copy
        texts[g * 100 + 50] = [word() for _ in range(200)] + passage
    rows = [(i, " ".join(t), 1) for i, t in texts.items()]
    rows += [(9000, None, 1), (9001, "", 1), (9002, "... !", 1), (9003, "one two", 1), (9004, "One, two!", 1), (None, "one two", 1), (0, " ".join(texts[0]), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group_id long")
    found = minhash_dedup.group_near_duplicates(docs).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: r.group_id for r in found}
    similar = []
    ids = sorted(texts)
    counted = {i: shingles(" ".join(texts[i])) for i in ids}
    for i in ids:
        for j in ids:
            if i < j and (counted[i] & counted[j]).total() >= 0.8 * (counted[i] | counted[j]).total():
                similar.append((i, j))
    want = groups(similar, ids)
    assert {i: got[i] for i in ids} == want
    assert [got[i] for i in (9000, 9001, 9002, 9003, 9004, None)] == [9000, 9001, 9002, 9003, 9003, None]
    assert all(r.kept == (r.doc_id == r.group_id) for r in found)
    assert minhash_dedup.group_near_duplicates(docs.limit(0)).count() == 0


def test_pairs_within_a_large_template_family_are_found(spark):
    # Made-up texts: one template with many fillings, of which every two neighbours share a part.
    rng = random.Random(4)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    template = words(240)
    texts = []
    for _ in range(250):
        shared = words(24)
        texts += [template + shared + words(rng.randint(12, 18)) for _ in range(2)]
    counted = [set(shingles(" ".join(t))) for t in texts]
    similar = [(i, j) for i in range(len(texts)) for j in range(i + 1, len(texts)) if len(counted[i] & counted[j]) >= 0.8 * len(counted[i] | counted[j])]
    assert similar == [(i, i + 1) for i in range(0, len(texts), 2)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in minhash_dedup.group_near_duplicates(docs).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_alignment_follows_order():
    one = np.arange(100, dtype=np.uint64)
    assert minhash_dedup.alignment_similarity(one, one, 0.8) == 1
    assert minhash_dedup.alignment_similarity(one, one[5:], 0.8) == 0.95
    assert minhash_dedup.alignment_similarity(one, one[::-1].copy(), 0.8) < 0.1
    assert minhash_dedup.alignment_similarity(one, one[:50], 0.8) == 0


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 64))
    rows = [(i, (centres[i % 40] + rng.standard_normal(64) * rng.choice([0.05, 0.2, 0.3, 3])).tolist()) for i in range(1500)]
    rows += [(1500 + i, (centres[0] + rng.standard_normal(64) * 0.05).tolist()) for i in range(700)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [1.0] * 63 + [None], [1.0, 2.0], [1e-30, 2e-30]]
    vectors = spark.createDataFrame(rows + [(5000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embedding_dedup.find_near_vectors(vectors).collect()}
    assert len(found) == len(rows) + len(odd)
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    n = np.array([found[i].n_links for i in range(len(rows))])
    assert (n <= links.sum(1)).all()
    assert n.sum() >= 0.97 * links.sum()
    want = groups(zip(*np.nonzero(np.triu(links))), range(len(rows)))
    assert np.mean([found[i].component_id == want[i] for i in range(len(rows))]) > 0.99
    assert [found[5000 + i].n_links for i in range(len(odd))] == [0] * 6 + [1, 1]
    assert embedding_dedup.find_near_vectors(vectors.limit(0)).count() == 0


def test_repeated_ids_and_equal_vectors_link_row_by_row(spark):
    rows = [(3, [1.0, 0.0]), (3, [1.0, 0.0]), (2, [1.0, 0.1]), (5, [0.0, 1.0]), (5, [0.1, 1.0]), (7, [-1.0, 0.0]), (7, [0.0, -1.0]), (None, [1.0, 0.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, component string")
    found = embedding_dedup.find_near_vectors(vectors).collect()
    assert sorted(map(repr, ((r.vec_id, r.n_links, r.component_id, r.kept) for r in found))) == sorted(map(repr, [
        (3, 2, 2, False), (3, 2, 2, False), (2, 2, 2, True), (5, 1, 5, True), (5, 1, 5, True), (7, 0, 7, True), (7, 0, 7, True), (None, 0, None, True)]))


def test_comparisons_of_unrelated_vectors_grow_slower_than_the_table():
    unrelated = []
    for rows in (10_000, 10_000_000):
        projections, tables = embedding_dedup.plan_tables(rows, 0.9)
        assert 1 - (1 - embedding_dedup.shared_step(0.9) ** projections) ** tables >= 0.95
        unrelated.append(rows * tables * embedding_dedup.shared_step(0) ** projections)
    assert unrelated[1] < 10 * unrelated[0]


@pytest.fixture(scope="module")
def pages(spark):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x" * 600_000, "a\r\n\r\nb", "<p>é</p>", "one"]
    rows = [(i, f"https://example.org/a b/{i}" if i else None, h, "q") for i, h in enumerate(html)] + [(6, "u", "<p>é</p>", "q"), (None, "u", "one", "q")]
    return spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string")


@pytest.mark.parametrize("least", [0, 5])
def test_archives_round_trip(pages, scratch, least):
    found = warc.read_archives(warc.write_archives(pages, scratch, min_revisit_bytes=least)).collect()
    given = pages.collect()
    assert len(found) == len(given) and all(r.intact for r in found)
    largest = {}
    for r in given:
        if r.page_id is not None and len((r.html or "").encode()) >= least:
            largest[r.html or ""] = max(largest.get(r.html or "", -1), r.page_id)
    want = []
    for r in given:
        payload = (r.html or "").encode()
        to = largest.get(r.html or "")
        revisit = r.page_id is not None and to is not None and to != r.page_id
        want.append((str(r.page_id), len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                     "revisit" if revisit else "response", to if revisit else None, None if revisit else payload))
    got = [(str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) or (None if r.payload is None else b"")) for r in found]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_no_pages_give_no_records(pages, scratch):
    assert warc.read_archives(warc.write_archives(pages.limit(0), scratch)).count() == 0


def test_pages_that_share_an_id_give_one_record_each(spark, scratch):
    rows = [(1, "u", "<p>one</p>"), (1, "u", "<p>two</p>"), (2, "u", "<p>one</p>"), (3, "u", "<p>two</p>")]
    found = warc.read_archives(warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch)).collect()
    assert sorted((r.page_id, r.refers_to or 0) for r in found) == [(1, 2), (1, 3), (2, 0), (3, 0)]


def test_a_damaged_record_is_not_intact():
    record = warc.record_bytes(1, "u", b"hello", None, "2025-01-01T00:00:00Z")
    assert warc.parse_record(record)["intact"]
    assert not warc.parse_record(record.replace(b"hello", b"jello"))["intact"]
