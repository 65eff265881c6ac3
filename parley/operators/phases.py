"""Phases of a chat: when it was far busier than usual, and when its mood shifted for good.

Messages are first summed by chat and day.  What is then divided into phases is
one number or two for each day of a chat's life, so even the busiest chat is a
short series.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators.filters import with_ts

#: How many times the usual rate a burst is measured against.
BURST_RATE = 3

#: Strengths that differ by less count as equal.
EQUAL_STRENGTH = 1e-9

#: Fewest days with messages in a phase of mood.
PHASE_DAYS = 7

#: Costs that differ by less count as equal.
EQUAL_COST = 1e-6


def by_chat(series: DataFrame, fields: list[str], divide: Callable, result: str) -> DataFrame:
    """Apply ``divide`` to each chat's sorted days; it takes arrays of ``fields`` and yields the rows of ``result``."""
    chats = series.groupBy("chat_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("days"))

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = []
            for days in batch.column(1):
                rows = days.values
                found.append(list(divide(*[rows.field(i).to_numpy(zero_copy_only=False) for i in range(len(fields))])))
            offsets = np.repeat(np.arange(len(found)), [len(x) for x in found])
            columns = list(zip(*[row for rows in found for row in rows])) or [[] for _ in names]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(offsets, pa.int64())), *[pa.array(list(c)) if c else pa.nulls(0) for c in columns]],
                                             ["chat_id", *names])

    names = [part.split()[0] for part in result.split(", ")]
    return chats.mapInArrow(run, f"chat_id string, {result}")


class Bursts:
    """Some bursts so far: messages and days in them, how many there are, and the last one linked to those before."""

    __slots__ = ("messages", "days", "count", "last", "before")

    def __init__(self, messages: int, days: int, count: int, last: tuple[int, int] | None, before: Bursts | None):
        self.messages, self.days, self.count, self.last, self.before = messages, days, count, last, before

    def spans(self) -> list[tuple[int, int]]:
        found, node = [], self
        while node and node.last:
            found.append(node.last)
            node = node.before
        return found[::-1]


def find_bursts(days: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
    """The set of bursts with the greatest total strength in one chat's daily counts (days without messages left out).

    Going from day to day, the best bursts so far are kept for two cases: the
    day is in a burst or not.  A burst never starts or ends on a silent day.
    """
    calendar = int(days[-1] - days[0]) + 1
    usual = int(counts.sum()) / calendar

    def strength(messages: int, length: int, bursts: int = 1) -> float:
        return messages * log(BURST_RATE) - (BURST_RATE - 1) * usual * length - log(calendar) * bursts

    def best(*options: Bursts | None) -> Bursts:
        held = None
        for option in options:
            if option is None:
                continue
            if held is not None:
                gain = strength(option.messages, option.days, option.count) - strength(held.messages, held.days, held.count)
                if gain <= -EQUAL_STRENGTH:
                    continue
                if gain < EQUAL_STRENGTH and (held.days, held.spans()) <= (option.days, option.spans()):
                    continue
            held = option
        return held

    calm, busy, last = Bursts(0, 0, 0, None, None), None, None
    for day, n in zip(days.tolist(), counts.tolist()):
        free = best(calm, busy)
        # A burst that ended the day before may only go on.
        start = calm if last == day - 1 else free
        going = None
        if busy is not None:
            first = busy.last[0]
            going = Bursts(busy.messages + n, busy.days + day - last, busy.count, (first, day), busy.before)
        busy = best(going, Bursts(start.messages + n, start.days + 1, start.count + 1, (day, day), start if start.last else None))
        calm, last = free, day
    sums = np.concatenate([[0], np.cumsum(counts)])
    for number, (first, last) in enumerate(best(calm, busy).spans(), 1):
        n = int(sums[np.searchsorted(days, last, side="right")] - sums[np.searchsorted(days, first)])
        yield number, first, last, n, strength(n, last - first + 1)


def activity_bursts(messages: DataFrame) -> DataFrame:
    """Periods in which a chat had about three times its usual daily messages or more.

    A burst's ``strength`` says how much better that rate explains its days
    than the usual one, less a price per burst that grows with the chat's life.
    Each chat gets the bursts whose strengths sum to most; equal sums go to
    fewer days, then to earlier ones.
    """
    days = with_ts(messages).groupBy("chat_id", F.unix_date(F.to_date("ts")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    found = by_chat(days, ["day", "n"], find_bursts, "burst_no long, first long, last long, n_messages long, strength double")
    date = lambda c: F.date_from_unix_date(F.col(c).cast("int"))
    return found.select("chat_id", F.col("burst_no").cast("int").alias("burst_no"), date("first").alias("first_day"),
                        date("last").alias("last_day"), "n_messages", "strength")


def find_phases(days: np.ndarray, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> Iterator[tuple[int, int, int, int, float, float | None]]:
    """The cheapest division of one chat's days into phases, by their counts and their sums of scores and of squared scores.

    Costs are least squares around each phase's mean plus a price per phase.
    For each day the cheapest division up to it is found from those before.
    """
    n, s = (np.concatenate([[0], np.cumsum(x)]) for x in (counts.astype(np.float64), sums))
    spread = np.concatenate([[0], np.cumsum(sums * sums / counts)])
    total, mean = n[-1], s[-1] / n[-1]
    variance = max(float(squares.sum()) / total - mean * mean, 0.0)
    price = 3 * variance * log(len(days))
    cost = np.full(len(days) + 1, np.inf)
    cost[0] = -price
    starts: list[tuple[int, ...]] = [()] * (len(days) + 1)

    for end in range(min(PHASE_DAYS, len(days)), len(days) + 1):
        first = np.arange(max(end - PHASE_DAYS, 0) + 1)
        costs = cost[first] + price + spread[end] - spread[first] - (s[end] - s[first]) ** 2 / (n[end] - n[first])
        equal = np.flatnonzero(costs < costs.min() + EQUAL_COST)
        chosen = int(equal[0]) if len(equal) == 1 else min(equal.tolist(), key=lambda i: (len(starts[i]), *starts[i], i))
        cost[end], starts[end] = costs[chosen], (*starts[chosen], chosen)
    earlier = None
    bounds = [*starts[-1], len(days)]
    for number, (first, end) in enumerate(zip(bounds, bounds[1:]), 1):
        level = float((s[end] - s[first]) / (n[end] - n[first]))
        yield number, int(days[first]), int(days[end - 1]), int(n[end] - n[first]), level, None if earlier is None else level - earlier
        earlier = level


def sentiment_change_points(scored: DataFrame) -> DataFrame:
    """Phases of lasting mood in each chat, with the mean score of each and its change from the one before.

    A phase has at least seven days with messages.  A new one has to explain
    the daily means better by a price that grows with the spread of the chat's
    scores and its number of days.
    """
    score = F.col("sentiment_score").cast("double")
    days = with_ts(scored).groupBy("chat_id", F.unix_date(F.to_date("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(score).alias("total"), F.sum(score * score).alias("squares"))
    found = by_chat(days, ["day", "n", "total", "squares"], find_phases,
                    "phase_no long, first long, last long, n_messages long, mean_score double, change double")
    date = lambda c: F.date_from_unix_date(F.col(c).cast("int"))
    return found.select("chat_id", F.col("phase_no").cast("int").alias("phase_no"), date("first").alias("first_day"),
                        date("last").alias("last_day"), "n_messages", "mean_score", "change")
