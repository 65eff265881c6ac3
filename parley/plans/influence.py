"""Influence in each chat's reply network: people answered by those who are much answered themselves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.plans.storage import run_folder

#: Share of influence that passes on along answers; the rest is dealt to everyone alike.
PASSED_ON = 0.85

#: How far each step goes towards what it finds.  People mostly answer back and forth, so full steps would swing.
STEP = 0.7

#: Steps between two stored rounds.
STEPS_STORED = 8


def influential_participants(replies: DataFrame, error: float = 0.001) -> DataFrame:
    """Each participant's share of their chat's influence, within ``error`` of its exact value.

    ``replies`` has ``percent`` of each ``author``'s answers that went to each
    ``answered_author``.  Influence flows from who answers to whom they answer;
    those who answer nobody share theirs among all.  All chats are worked out
    together, each step a join and a sum over pairs of participants.  Rounds of
    steps are stored, and a chat leaves them when what it still misses is
    provably small.
    """
    spark = replies.sparkSession
    folder = run_folder(spark, "influence")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = replies.select("chat_id", "author", "answered_author", (F.col("percent") / 100).alias("part"))
    people = links.select("chat_id", "author").union(links.select("chat_id", "answered_author")).distinct()
    # A link without a part leads from everyone to themselves, so that a step reads the weights once.
    links = stored(links.union(people.select("chat_id", "author", "author", F.lit(None).cast("double"))), "links")
    # Weights are relative: 1 for everyone, and what answers pass on.  They become shares at the end.
    weights = stored(links.where("part IS NULL").select("chat_id", "author", F.lit(1 / (1 - PASSED_ON)).alias("weight"), F.lit(1.0).alias("before")), "round-0")
    found = []
    while True:
        for _ in range(STEPS_STORED):
            weights = step(weights, links)
        number = len(found) + 1
        weights = stored(weights, f"round-{number}")
        missing = F.sum(F.abs(F.col("weight") - F.col("before"))) / STEP / (1 - PASSED_ON)
        chats = stored(weights.groupBy("chat_id").agg(F.sum("weight").alias("total"), (missing <= error / 2).alias("settled")), f"chats-{number}")
        found.append(weights.join(chats.where("settled"), "chat_id").select("chat_id", "author", (F.col("weight") / F.col("total")).alias("influence")))
        rest = chats.where("NOT settled").select("chat_id")
        if rest.isEmpty():
            return reduce(DataFrame.union, found)
        # Only chats that still change take part in further steps.
        links = stored(links.join(rest, "chat_id", "left_semi"), f"links-{number}")
        weights = weights.join(rest, "chat_id", "left_semi")


def step(weights: DataFrame, links: DataFrame) -> DataFrame:
    """Pass weight on once along all answers."""
    kept = F.col("part").isNull()
    return weights.join(links, ["chat_id", "author"]).select(
        "chat_id", F.col("answered_author").alias("author"),
        F.when(kept, F.col("weight") * (1 - STEP) + STEP).otherwise(F.col("weight") * F.col("part") * PASSED_ON * STEP).alias("weight"),
        F.when(kept, F.col("weight")).otherwise(0.0).alias("before"),
    ).groupBy("chat_id", "author").agg(F.sum("weight").alias("weight"), F.sum("before").alias("before"))
