"""Mixing sources: targets against a plain loop, shares near them, and shards that hold exactly what is taken."""

from collections import Counter

import pytest

from parley.llm import mixing


def plain_targets(sizes, weights, most=3):
    """Share the total by weight; what a full source can't take is shared again."""
    total, full = sum(sizes.values()), set()
    while True:
        open_weight = sum(w for s, w in weights.items() if s not in full)
        left = total - most * sum(sizes[s] for s in full)
        found = {s: most * sizes[s] if s in full else left * w / open_weight for s, w in weights.items()}
        over = {s for s in weights if s not in full and found[s] > most * sizes[s]}
        if not over:
            return found
        full |= over


def test_targets_equal_repeated_sharing(spark):
    sizes = {"=a": 10, "=b": 500, "=c": 20_000, "=d": 3, "=e": 0, "-": 900}
    weights = {"=a": 5.0, "=b": 2.0, "=c": 1.0, "=d": 5.0, "=e": 2.0, "-": 1.0}
    table = spark.createDataFrame([(k, sizes[k], weights[k]) for k in sizes], "key string, size long, weight double")
    found = {r.key: r.target for r in mixing.source_targets(table).collect()}
    assert found == pytest.approx(plain_targets(sizes, weights))


def made_up_documents(spark):
    rows = [(i, f"word{i} " * (1 + i * 7 % 40), ("big", "small", "tiny", None)[min(i % 17 % 5, 3)]) for i in range(2000)]
    rows += [(5000, None, "big"), (5001, "", None), (5002, " \n", "small"), (None, "null id", "big"), (3, rows[3][1], rows[3][2]), (6000, "", "empty")]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, key string")


def test_shares_come_near_their_targets(spark):
    docs = made_up_documents(spark)
    weights = mixing.repeating_weights(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"big": 5, "empty": 2, "small": 1, "tiny": 5, None: 2}
    mix = mixing.mix_sources(docs, weights, block_words=500)
    rows = mix.shares().collect()
    assert len(rows) == docs.count()
    again = mixing.mix_sources(docs.repartition(5), weights, block_words=500).shares().collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))
    taken, size = Counter(), Counter()
    for r in rows:
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        taken[r.target, r.source_size] += r.taken
        size[r.target, r.source_size] += r.size
    assert sum(t for t, _ in taken) == pytest.approx(sum(size.values()))
    for (target, source_size), words in taken.items():
        assert size[target, source_size] == source_size and abs(words - target) <= 20
    # The shards hold each document as often as it is taken, in gapless positions.
    shards = mix.shards().collect()
    assert len({r.shard for r in shards}) == 4
    held = Counter(r.id for r in shards)
    for r in rows:
        if r.size and r.id not in (None, 3):
            assert held[r.id] == r.taken // r.size
    positions = Counter(r.shard for r in shards)
    assert {(r.shard, r.position) for r in shards} == {(s, i) for s, n in positions.items() for i in range(n)}


def test_quotas_split_exactly_and_by_chance(spark):
    quotas = {"a": 700, "b": 90, "c": 1}
    found = mixing.split_quotas(spark.createDataFrame(list(quotas.items()), "key string, draws long"), 3, seed=1).collect()
    by_source, by_shard = Counter(), Counter()
    for r in found:
        by_source[r.key] += r.n
        by_shard[r.shard] += r.n
    assert by_source == quotas
    assert len(by_shard) == 8 and max(by_shard.values()) - min(by_shard.values()) <= 1
    assert len({r.n for r in found if r.key == "b"}) > 1


def test_no_documents(spark):
    docs = made_up_documents(spark).limit(0)
    assert mixing.mix_sources(docs, mixing.repeating_weights(docs)).shares().count() == 0
