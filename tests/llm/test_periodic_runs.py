"""Periodic runs against a brute-force search over all periods."""

import hashlib

import numpy as np

from parley.llm import periodic_runs


def brute_runs(words):
    """Every maximal run by trying each period at each start."""
    n, found = len(words), []
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                found.append((i, j - i + q, q))
            i = j + 1
    smallest = lambda s, length, q: all(any(words[x] != words[x + p] for x in range(s, s + length - p)) for p in range(1, q))
    return sorted((r for r in found if smallest(*r)), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    """Words from a small alphabet with stretches repeated several times, some of them inside others."""
    words = []
    while len(words) < 150:
        block = [str(x) for x in rng.integers(0, rng.choice([1, 2, 3, 9]) + 1, rng.integers(1, 40))]
        if rng.random() < 0.3:
            block = block * int(rng.integers(2, 4)) + block[:1]
        words += block * int(rng.integers(1, 6)) + block[:int(rng.integers(0, len(block) + 1))]
    return words[:400]


def test_runs_equal_brute_force():
    rng = np.random.default_rng(5)
    cases = [made_up_words(rng) for _ in range(120)] + [["a"] * 23, ["a"] * 24, [], ["a", "b"] * 12, list("abcdefghi" * 3), list("abcdefghi" * 3)[:26]]
    found = 0
    for words in cases:
        hashes = np.array([hash(w) for w in words], dtype=np.int64).view(np.uint64)
        runs = periodic_runs.periodic_runs(hashes)
        assert runs == brute_runs(words)
        assert not runs or 0 in periodic_runs.with_repeated_grams(hashes, np.array([0, len(words)]))
        found += len(runs)
    assert found > 120


def test_collapsed_texts_and_digests(spark):
    loop = "spam and eggs "  # made up for the test
    rows = [(1, "say " + loop * 10 + "spam now", "x"), (2, None, "x"), (3, "", "x"), (4, " one\t two\n", "x"), (4, " one\t two\n", "x"),
            (None, "go " * 300_000, "x"), (5, "a b " * 30, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.collapse_runs(docs)
    by_id = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows)
    assert [tuple(r) for r in by_id[1].runs] == [(1, 31, 3)] and by_id[1].collapsed == "say spam and eggs now"
    assert by_id[2].collapsed == by_id[3].collapsed == "" and by_id[4].collapsed == "one two"
    assert [tuple(r) for r in by_id[None].runs] == [(0, 300_000, 1)] and by_id[None].collapsed == "go"
    assert by_id[5].collapsed == "a b"
    told = {r.doc_id: r for r in periodic_runs.describe_runs(found).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(told[1])[1:] == (1, 1, 31, 3, 10333, digest("1,31,3\n"), digest("say spam and eggs now"))
    assert tuple(told[2])[1:] == (0, None, None, None, None, digest(""), digest(""))
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_strongest_run_wins_with_ties_to_the_first(spark):
    runs = [(0, 30, 10), (40, 40, 10), (90, 24, 6), (200, 24, 6)]
    rows = spark.createDataFrame([(1, runs, "")], f"doc_id long, runs {periodic_runs.RUN}, collapsed string")
    told = periodic_runs.describe_runs(rows).first()
    assert (told.start, told.length, told.period, told.exponent_milli) == (40, 40, 10, 4000)
