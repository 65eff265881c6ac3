"""Groups of linked rows, found by joins however many rows a group has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.common import look_up, stored


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (``a, b``): the smallest id that links reach.

    Alternates two steps until nothing changes (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014): every id hands its larger
    neighbours to the smallest one it knows, then its smaller ones.  Rounds
    grow with the logarithm of a group's diameter.  Links that are repeated,
    reversed or from an id to itself do no harm; null ids are left out.
    Fails if groups still change after ``most_rounds`` rounds.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b AND isnotnull(b)").distinct(), "links")
    measure = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = edges.agg(*measure).first()
    for _ in range(most_rounds):
        if not before[0]:
            break
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = look_up(both, least, "a", "b").where("b > a AND b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = look_up(large, least, "a", "b").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(least).distinct(), "links")
        after = edges.agg(*measure).first()
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"groups still change after {most_rounds} rounds")
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b").distinct())
