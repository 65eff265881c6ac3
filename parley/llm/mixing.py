"""Mixing sources to target weights: exact block quotas split among output shards.

Each source's documents are dealt to blocks by a hash.  Its target says how many
blocks the mix takes, some of them in several passes.  These quotas are split
down a binary tree, where each half draws its blocks at random from what its
parent holds (a multivariate hypergeometric draw), until every leaf is a shard
with so many blocks of each source.  The shards then take disjoint stretches of
each source's permuted blocks and shuffle their documents.

Only tables with a row for a source, a block or a shard are ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.common import look_up, stored

WORD = r"[^\x20\x09-\x0D]+"

#: No document is taken more often.
MOST_PASSES = 3

#: Words and documents of a block, about, whichever comes first.
BLOCK_WORDS = 1 << 19
BLOCK_DOCS = 1 << 16

#: Blocks of a shard, about.
SHARD_BLOCKS = 32

#: Marks sources that are null; others start with "=".
NO_SOURCE = "-"


def source_key(source: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(NO_SOURCE))


def uniform(*columns: Column | str) -> Column:
    """A number from 0 to below 1 that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def repeating_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), source_col: str = "source") -> DataFrame:
    """The sources of ``docs`` by code point, null last, with the weights dealt to them in turn."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(number, F.lit(len(weights)))))


def source_targets(sizes: DataFrame, most: float = MOST_PASSES) -> DataFrame:
    """Share the sum of ``size`` among sources by ``weight``, each taking ``most`` times its size at most.

    The excess of a source is shared among the others by weight, until none
    has more than it may.  The sources that are full first are those with the
    least size for their weight, so one pass in that order finds them all.
    """
    order = Window.orderBy(F.col("size") / F.col("weight"), "key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("size").over(everything) - most * F.coalesce(F.sum("size").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = (sizes.where("weight > 0").withColumn("_level", left / weight_left).withColumn("_rank", F.row_number().over(order))
              .withColumn("_full", F.col("_level") * F.col("weight") >= most * F.col("size")))
    # All others stand at the level of the first that isn't full.
    level = F.min(F.when(~F.col("_full"), F.struct("_rank", "_level"))).over(everything)["_level"]
    target = F.when(F.col("_full"), most * F.col("size")).otherwise(level * F.col("weight")).cast("double")
    return ranked.withColumn("target", target).drop("_level", "_rank", "_full")


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split each source's quota of blocks among ``2 ** levels`` shards.

    ``quotas`` has one row for a source (``key``, ``draws``).  A node of the
    tree holds counts by source; its left child takes half of its blocks, each
    one drawn with the chance that still-to-draw has among still-to-come.
    Returns ``shard``, ``key`` and ``n``, and only rows with blocks.
    """
    nodes = quotas.where("draws > 0").agg(F.array_sort(F.collect_list(F.struct("key", F.col("draws").alias("n")))).alias("held")) \
        .select(F.lit(0).cast("long").alias("shard"), "held")
    for level in range(levels):
        drawn = F.expr(f"""
            aggregate(held,
                named_struct('wanted', total - total div 2, 'rest', total, 'left', slice(held, 1, 0)),
                (state, source) -> aggregate(sequence(1L, source.n),
                    named_struct('wanted', state.wanted, 'rest', state.rest, 'n', 0L),
                    (one, i) -> IF(shiftrightunsigned(xxhash64({seed}, {level}, shard, source.key, i), 11) / 9007199254740992D * one.rest < one.wanted,
                                   named_struct('wanted', one.wanted - 1, 'rest', one.rest - 1, 'n', one.n + 1),
                                   named_struct('wanted', one.wanted, 'rest', one.rest - 1, 'n', one.n)),
                    one -> named_struct('wanted', one.wanted, 'rest', one.rest,
                                        'left', array_append(state.left, named_struct('key', source.key, 'n', one.n)))),
                state -> state.left)""")
        nodes = (nodes.withColumn("total", F.aggregate("held", F.lit(0).cast("long"), lambda a, s: a + s["n"]))
                 .withColumn("drawn", drawn)
                 .withColumn("others", F.zip_with("held", "drawn", lambda a, b: F.struct(a["key"].alias("key"), (a["n"] - b["n"]).alias("n"))))
                 .select("shard", F.posexplode(F.array("drawn", "others")).alias("side", "held"))
                 .select((F.col("shard") * 2 + F.col("side")).alias("shard"), F.filter("held", lambda s: s["n"] > 0).alias("held")))
    return nodes.select("shard", F.inline("held"))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> Mix:
    """Mix ``docs`` so that each source's words come near its share by ``weights`` (``source``, ``weight``).

    A source whose share is more than three times its words is taken three
    times, and the others share the rest.  A null source is a source; one
    without a weight, or with weight 0, is left out.  Size counts words
    between ASCII white space, so null, empty and blank texts weigh nothing;
    they come with their block.  Repeated rows each count.  The same rows and
    ``seed`` give the same mix, in whatever order the rows lie.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), source_key(source_col).alias("key"),
                              F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                              uniform(F.lit(seed), F.col(id_col), F.col(text_col)).alias("place")), "mix-sizes")
    weighed = weights.select(source_key("source").alias("key"), F.col("weight").cast("double").alias("weight"))
    totals = rows.groupBy("key").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).join(weighed, "key")
    passes = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0).cast("long")
    targets = source_targets(totals).select(
        "key", F.col("size").alias("source_size"), "target", passes.alias("passes"), (F.col("target") - passes * F.col("size")).alias("part"),
        F.greatest(F.ceil(F.col("size") / block_words), F.ceil(F.col("docs") / BLOCK_DOCS), F.lit(1)).cast("long").alias("blocks"))
    dealt = stored(look_up(rows, stored(targets, "mix-targets"), "key", "place")
                   .withColumn("block", F.floor(F.col("place") * F.col("blocks")).cast("long")), "mix-blocks")

    # The last pass takes whole blocks as far as they fit, then documents of the next one.
    along = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("part") - F.coalesce(F.sum("words").over(along), F.lit(0))
    takes = F.when(F.col("room") <= 0, "none").when(F.col("words") <= F.col("room"), "all").otherwise("some")
    blocks = (dealt.where("target IS NOT NULL").groupBy("key", "block", "passes", "part").agg(F.sum("size").alias("words"))
              .withColumn("room", room).withColumn("takes", takes))
    by_chance = Window.partitionBy("key").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "pass", "block")
    draws = stored(blocks.withColumn("pass", F.explode(F.expr("filter(sequence(0L, passes), p -> p < passes OR takes <> 'none')")))
                   .select("key", "block", "pass", "room", ((F.col("pass") == F.col("passes")) & (F.col("takes") == "some")).alias("partly"),
                           F.row_number().over(by_chance).cast("long").alias("turn")), "mix-draws")

    levels = (draws.count() // SHARD_BLOCKS).bit_length()
    quotas = split_quotas(draws.groupBy("key").agg(F.count("*").alias("draws")), levels, seed)
    until = F.sum("n").over(Window.partitionBy("key").orderBy("shard"))
    turns = quotas.withColumn("until", until).select("key", "shard", F.explode(F.expr("sequence(until - n + 1, until)")).alias("turn"))
    return Mix(dealt, stored(draws.join(turns, ["key", "turn"]), "mix-shards"), seed)


class Mix:
    """A mix of sources: its documents in shards, and what it takes of each document."""

    def __init__(self, dealt: DataFrame, draws: DataFrame, seed: int):
        self.dealt, self.draws, self.seed = dealt, draws, seed

    def taken(self) -> DataFrame:
        """One row for each time that the mix takes a document: ``row``, ``id``, ``size``, ``place``, ``pass`` and ``shard``."""
        columns = ["row", "id", "size", "place", "pass", "shard"]
        found = self.dealt.join(self.draws, ["key", "block"])
        along = Window.partitionBy("key").orderBy("place", "id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum("size").over(along), F.lit(0))
        partly = found.where("partly").withColumn("before", before).where("before + size / 2 < room")
        return found.where("NOT partly").select(columns).unionByName(partly.select(columns))

    def shards(self) -> DataFrame:
        """The mix itself: ``shard``, ``position`` in it from 0, ``id`` and ``pass``."""
        shuffled = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(self.seed), "place", "pass"), "id", "pass", "row")
        return self.taken().select("shard", (F.row_number().over(shuffled) - 1).cast("long").alias("position"), "id", "pass")

    def shares(self) -> DataFrame:
        """One row for each row of the documents: ``id``, its ``size`` in words, ``source_size``, its source's ``target``, and the words ``taken`` of it."""
        taken = self.taken().groupBy("row").agg(F.sum("size").alias("taken"))
        return self.dealt.join(taken, "row", "left").select("id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
