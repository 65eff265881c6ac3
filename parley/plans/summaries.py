"""Stored daily summaries of message lengths and waits, from which any span of days is answered.

A summary is a mergeable quantile sketch: spans are answered by merging their
days' sketches, without the messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators.conversations import with_preceding
from parley.operators.filters import dedupe_messages, exclude_system, with_ts

#: Size of a sketch.  Ranks are then within about a third of a percentage point.
SKETCH_SIZE = 1000

#: Percentiles that are reported.
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(messages: DataFrame) -> DataFrame:
    """One summary for each chat, measure and day: ``n_values`` and a sketch of the values.

    ``length`` is a message's number of characters and ``wait`` the minutes
    since the latest earlier message by someone else.  System messages and
    repeated ones are left out.
    """
    people = dedupe_messages(exclude_system(with_ts(messages)).where(F.col("author").isNotNull()))
    lengths = people.where(F.col("message").isNotNull()).select(
        "chat_id", F.lit("length").alias("measure"), F.to_date("ts").alias("day"), F.length("message").cast("double").alias("value"))
    waits = with_preceding(messages).where(F.col("heard").isNotNull()).select(
        "chat_id", F.lit("wait").alias("measure"), F.to_date("ts").alias("day"),
        (F.timestamp_diff("MICROSECOND", F.col("heard"), F.col("ts")) / 60e6).alias("value"))
    return lengths.unionByName(waits).groupBy("chat_id", "measure", "day").agg(
        F.count(F.lit(1)).alias("n_values"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def merged(summaries: DataFrame, *by: str) -> DataFrame:
    """Percentiles of the summaries put together for each chat, measure and ``by``."""
    rows = summaries.groupBy("chat_id", "measure", *by).agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return rows.select("chat_id", "measure", *by, "n_values",
                       *[F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in PERCENTILES.items()])


def percentiles_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Percentiles of each chat and measure over the days from ``first`` to ``last``."""
    return merged(summaries.where(F.col("day").between(first, last)))


def activity_percentiles(summaries: DataFrame) -> DataFrame:
    """Percentiles of each chat and measure by calendar month, and over all time with a null month."""
    by_month = merged(summaries.withColumn("month", F.trunc("day", "month")), "month")
    overall = merged(summaries).withColumn("month", F.lit(None).cast("date"))
    return by_month.unionByName(overall).select("chat_id", "measure", "month", "n_values", *PERCENTILES)
