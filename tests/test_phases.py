"""Bursts and phases of mood against every possible division of short series, and planted ones."""

import datetime as dt
from itertools import combinations
from math import log

import numpy as np
import pytest

from parley.operators import phases
from tests.conftest import message_rows


def brute_bursts(days, counts):
    """The best set of bursts by trying all sets of calendar days."""
    n_days = days[-1] - days[0] + 1
    by_day = dict(zip(days, counts))
    usual = sum(counts) / n_days
    best = (0.0, 0, [])
    for mask in range(1 << n_days):
        chosen = [days[0] + i for i in range(n_days) if mask >> i & 1]
        spans = []
        for day in chosen:
            if spans and spans[-1][1] == day - 1:
                spans[-1][1] = day
            else:
                spans.append([day, day])
        total = sum(by_day.get(d, 0) for d in chosen) * log(3) - 2 * usual * len(chosen) - len(spans) * log(n_days)
        if total > best[0] + 1e-9 or abs(total - best[0]) < 1e-9 and (len(chosen), spans) < (best[1], best[2]):
            best = (total, len(chosen), spans)
    return [tuple(span) for span in best[2]]


def test_bursts_equal_brute_force():
    rng = np.random.default_rng(1)
    found = 0
    for _ in range(150):
        days = np.sort(rng.choice(11, rng.integers(1, 10), replace=False)) + 100
        counts = rng.choice([1, 1, 2, 3, 12, 30], len(days))
        bursts = list(phases.find_bursts(days, counts))
        assert [b[1:3] for b in bursts] == brute_bursts(days.tolist(), counts.tolist())
        assert all(b[4] > 0 for b in bursts)
        found += len(bursts)
    assert found > 50


def brute_phases(counts, means, variance):
    """The cheapest division by trying all sets of start days."""
    n = len(counts)
    best = None
    for k in range(n // 7):
        for cuts in combinations(range(7, n - 6), k):
            bounds = [0, *cuts, n]
            if min(np.diff(bounds)) < 7 and k:
                continue
            cost = 3 * variance * log(n) * k
            for a, b in zip(bounds, bounds[1:]):
                cost += np.sum(counts[a:b] * (means[a:b] - np.average(means[a:b], weights=counts[a:b])) ** 2)
            if best is None or cost < best[0] - 1e-6:
                best = (cost, bounds[:-1])
    return best[1] if best else [0]


def test_phases_equal_brute_force():
    rng = np.random.default_rng(2)
    several = 0
    for _ in range(60):
        n = int(rng.integers(1, 30))
        counts = rng.integers(1, 6, n)
        level = np.where(np.arange(n) < rng.integers(0, n + 1), 0.2, rng.choice([0.2, 0.5, 0.9]))
        means = np.clip(level + rng.normal(0, 0.1, n), 0, 1)
        sums, squares = counts * means, counts * means ** 2
        variance = squares.sum() / counts.sum() - (sums.sum() / counts.sum()) ** 2
        found = list(phases.find_phases(np.arange(n), counts, sums, squares))
        assert [p[1] for p in found] == brute_phases(counts, means, variance)
        several += len(found) > 1
    assert several > 5


def test_planted_burst_and_shift_in_messages(spark):
    # Made-up chats: one a day for 60 days, 20 a day from the 30th to the 32nd, and a better mood from the 40th on.
    start = dt.datetime(2024, 1, 1, 12)
    rows = [("a", 100 * day + i, start + dt.timedelta(days=day), "Ann", "hello") for day in range(60) for i in range(20 if 30 <= day < 33 else 1)]
    rows += [("b", 1, start, "Ann", "hello"), ("c", 1, None, "Ann", "hello"), (None, 1, start, "Ann", "hello")]
    messages = message_rows(spark, rows)
    bursts = phases.activity_bursts(messages).collect()
    assert [(b.chat_id, b.burst_no, str(b.first_day), str(b.last_day), b.n_messages) for b in bursts] == [("a", 1, "2024-01-31", "2024-02-02", 60)]
    scored = messages.selectExpr("*", "IF(ts >= '2024-02-10', 0.9, 0.4) + (msg_seq % 3) * 0.01 AS sentiment_score")
    found = [p for p in phases.sentiment_change_points(scored).orderBy("chat_id", "phase_no").collect()]
    assert [(p.chat_id, p.phase_no, str(p.first_day)) for p in found] == [
        (None, 1, "2024-01-01"), ("a", 1, "2024-01-01"), ("a", 2, "2024-02-10"), ("b", 1, "2024-01-01")]
    assert found[2].change == pytest.approx(found[2].mean_score - found[1].mean_score) and found[1].change is None
    assert phases.activity_bursts(messages.limit(0)).count() == phases.sentiment_change_points(scored.limit(0)).count() == 0
