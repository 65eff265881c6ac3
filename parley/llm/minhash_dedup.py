"""Near-duplicate texts by order min-hashing: sketches that keep text order, then banded alignment."""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.common import look_up, slices, stored
from parley.llm.components import connected_components
from parley.llm.texts import Texts, mix

#: Words of a shingle.
SHINGLE = 5

#: Sketches of a text, and the shingles that each keeps in text order.  Texts with four fifths of their shingles in
#: common share one of the sketches with probability 0.9998.
SKETCHES, KEPT = 12, 3

#: Bits that flag the texts of candidate pairs.
FLAGS = 1 << 26

#: Central texts of a bucket, with which all its texts are compared first.
PIVOTS = 4

#: Counters, by hash, of how many texts have a shingle.
COUNTERS = 1 << 22


def shingle_sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every text's shingles in order, as hashes that tell repeats of a shingle apart.

    Gives the hashes, the bounds of the texts in them, and the hashes and
    bounds of the words.  A text of fewer than ``SHINGLE`` words is one
    shingle.
    """
    words = Texts(texts).words()
    n = len(words.hashes)
    sizes = np.diff(words.bounds)
    ends = np.repeat(words.bounds[1:], sizes)
    joined = np.zeros(n, dtype=np.uint64)
    for j in range(SHINGLE):
        shifted = np.concatenate([words.hashes[j:], np.zeros(min(j, n), dtype=np.uint64)])
        joined = joined * np.uint64(0x100000001B3) + np.where(np.arange(n) + j < ends, shifted, 0).astype(np.uint64)
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), counts)
    found = mix(joined[np.arange(bounds[-1]) - bounds[text] + words.bounds[text]])
    # The second and later occurrences in a text get labels of their own.
    keyed = found ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keyed, kind="stable")
    first = np.ones(len(order), dtype=bool)
    first[1:] = keyed[order][1:] != keyed[order][:-1]
    run = np.flatnonzero(first)
    occurrence = np.zeros(len(order), dtype=np.uint64)
    occurrence[order] = np.arange(len(order)) - run[np.cumsum(first) - 1] if len(order) else 0
    return mix(found + occurrence * np.uint64(0x9E3779B97F4A7C15)), bounds, words.hashes, words.bounds


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """``SKETCHES`` hashes, each of the ``KEPT`` least shingles of a random order, taken as they stand in the text."""
    random = np.random.default_rng(5)
    salts, factors = random.integers(1, 1 << 63, (2, SKETCHES), dtype=np.uint64)
    ranks = (shingles[:, None] ^ salts) * (factors | np.uint64(1))
    if len(shingles) > KEPT:
        places = np.sort(np.argpartition(ranks, KEPT - 1, axis=0)[:KEPT], axis=0)
    else:
        places = np.repeat(np.arange(len(shingles))[:, None], SKETCHES, axis=1)
    out = np.arange(SKETCHES, dtype=np.uint64)
    for place in places:
        out = mix(out * np.uint64(0x100000001B3) + shingles[place])
    return out


def alignment_similarity(one: np.ndarray, other: np.ndarray, threshold: float) -> float:
    """Shingles that two texts share in the same order, as a share of all different ones.

    The alignment stays in a band around the diagonal: texts at ``threshold``
    or more have too few unshared shingles to move one farther than that, so
    the band costs no accepted pair.
    """
    n, m = len(one), len(other)
    if min(n, m) < threshold * max(n, m):
        return 0.0
    order = np.argsort(other)
    place = np.minimum(np.searchsorted(other, one, sorter=order), m - 1)
    to = order[place]
    band = int((1 - threshold) * (n + m)) + 1
    shared = (other[to] == one) & (np.abs(to - np.arange(n)) <= band)
    to = to[shared]
    if len(to) < threshold * (n + m - len(to)):
        return 0.0
    if (np.diff(to) > 0).all():
        longest = len(to)
    else:  # the longest increasing run of places, by patience sorting
        tails: list[int] = []
        for x in to.tolist():
            i = bisect_left(tails, x)
            tails[i:i + 1] = [x]
        longest = len(tails)
    return longest / (n + m - longest)


def sketch_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, content, sketches)``: a digest of the word sequence and the order sketches; both null without words."""
    def sketch(batches):
        import pyarrow as pa

        for batch in batches:
            contents, sketches = [], []
            for _, texts in slices(batch.column(1).to_pylist()):
                shingles, bounds, words, word_bounds = shingle_sequences(texts)
                for i in range(len(texts)):
                    own = words[word_bounds[i]:word_bounds[i + 1]]
                    contents.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                    sketches.append(order_sketches(shingles[bounds[i]:bounds[i + 1]]).view(np.int64) if len(own) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(contents, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
                                             ["id", "content", "sketches"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(sketch, f"id {kind}, content binary, sketches array<long>")


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``(bucket, id, centrality)`` for every sketch that a text (``id, sketches``) shares with another.

    The most central texts are those that share most buckets with most others.
    """
    members = texts.select("id", F.posexplode("sketches")).select("id", F.xxhash64("pos", "col").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    crowded = look_up(members, sizes, "bucket", "id").where("n IS NOT NULL")
    return crowded.withColumn("centrality", F.sum("n").over(Window.partitionBy("id"))).drop("n")


def central_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of each text of a bucket with the bucket's ``PIVOTS`` most central texts.

    These are all pairs of up to ``PIVOTS + 1`` texts, and in a large group of
    copies those with the text they come from.
    """
    # The rank limit is applied in every task before the rows of a bucket meet.
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("centrality"), "id"))
    central = buckets.withColumn("place", place).where(F.col("place") <= PIVOTS).groupBy("bucket").agg(F.collect_list("id").alias("central"))
    pairs = look_up(buckets, central, "bucket", "id").select("id", F.explode("central").alias("pivot")).where("id != pivot")
    return pairs.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()


def unsettled_texts(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """``(id, component)`` of the texts in buckets of more than ``PIVOTS + 1`` texts that are not all in one group."""
    members = buckets.select("bucket", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
             .where((F.col("n") > PIVOTS + 1) & (F.col("least") != F.col("most"))).select("bucket", F.lit(True).alias("mixed")))
    return look_up(members, mixed, "bucket", "id").where("mixed").select("id", "component").distinct()


def rare_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """The rarest shingles of texts (``id, component, shingles``), enough for similar texts to share one.

    Gives ``(shingle, id, component, n, rest)``: ``n`` shingles has the text,
    and ``rest`` of them, this one included, are as common or more so.  All
    texts follow one order of shingles, so texts at ``threshold`` share one
    that stands among the first ``1 - threshold`` of either.
    """
    shift = np.uint64(64 - COUNTERS.bit_length() + 1)

    def count(batches):
        import pyarrow as pa

        sums = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for part in batch.column(0):
                np.add.at(sums, (np.frombuffer(part.as_py(), dtype=np.uint64) >> shift).astype(np.int64), 1)
        slots = np.flatnonzero(sums)
        for i in range(0, len(slots), 1 << 16):
            some = slots[i:i + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(sums[some])], ["slot", "n"])

    found = texts.select("shingles").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    table = np.ones(COUNTERS, dtype=np.int64)
    table[found["slot"].to_numpy()] = found["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def choose(batches):
        import pyarrow as pa

        for batch in batches:
            chosen, sizes, rests = [], [], []
            for part in batch.column(2):
                own = np.frombuffer(part.as_py(), dtype=np.uint64)
                counts = shared.value[(own >> shift).astype(np.int64)]
                first = np.lexsort((own, counts))[:int((1 - threshold) * len(own) + 1e-6) + 1]
                place = np.flatnonzero(counts[first] > 1)  # no other text has the rest
                chosen.append(own[first[place]].view(np.int64))
                sizes.append(np.full(len(place), len(own), dtype=np.int32))
                rests.append((len(own) - place).astype(np.int32))
            row = pa.array(np.repeat(np.arange(len(chosen)), [len(x) for x in chosen]))
            if len(row):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(chosen)), batch.column(0).take(row), batch.column(1).take(row),
                                                  pa.array(np.concatenate(sizes)), pa.array(np.concatenate(rests))],
                                                 ["shingle", "id", "component", "n", "rest"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "component", "shingles").mapInArrow(choose, f"shingle long, id {kind}, component {kind}, n int, rest int")


def remaining_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """All pairs ``(a, b)`` of texts in different groups that can be at ``threshold``, and few others.

    Texts (``id, component, shingles``) at ``threshold`` have so many shingles
    in common that, from the first common one on, both have at least as many
    left.  Texts that only share a common passage or template fail that: the
    rarer shingles before it have used up what they may differ in.
    """
    rare = stored(rare_shingles(texts, threshold), "rare-shingles")
    # A text that shares ``rest`` shingles at most is similar to texts of up to ``reach`` shingles.
    rare = rare.withColumn("reach", F.col("rest") * ((1 + threshold) / threshold) - F.col("n") + 1e-6)
    spans = (rare.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                         F.min("n").alias("shortest"), F.max("reach").alias("farthest"))
             .where("least != most").drop("least", "most"))
    usable = look_up(rare, spans, "shingle", "id").where("reach >= shortest AND n <= farthest").select("shingle", "id", "component", "n", "reach")
    one, other = usable.alias("one"), usable.alias("other")
    similar = ((F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.id") < F.col("other.id")) & (F.col("one.component") != F.col("other.component"))
               & (F.col("one.reach") >= F.col("other.n")) & (F.col("other.reach") >= F.col("one.n")))
    return one.join(other, similar).select(F.col("one.id").alias("a"), F.col("other.id").alias("b")).distinct()


def flagged(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` (column ``id``) whose hashed id is also that of one in ``ids``, and few others.

    Drops most rows before they are moved for a join.  The flags are bitmaps
    of ``FLAGS`` bits in all, at most 8 MB whatever the number of ids.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FLAGS)) + 1
    flags = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (rows.join(F.broadcast(flags), F.bitmap_bucket_number(slot) == F.col("part"))
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns))


def shingle_texts(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, shingles)`` of the texts in ``pairs``."""
    kind = docs.schema[id_col].dataType.simpleString()
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # An inner join: Spark would move a semi join before the flags.
    texts = flagged(rows, wanted).join(wanted, "id").dropDuplicates(["id"])

    def shingle(batches):
        import pyarrow as pa

        for batch in batches:
            for first, run in slices(batch.column(1).to_pylist()):
                found, bounds, *_ = shingle_sequences(run)
                parts = [found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(run)), pa.array(parts, pa.binary())], ["id", "shingles"])

    return texts.mapInArrow(shingle, f"id {kind}, shingles binary")


def verify_pairs(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose texts (``id, shingles``) align to ``threshold`` or more, with their similarity."""
    def align(batches):
        import pyarrow as pa

        for batch in batches:
            one, other = ([np.frombuffer(x, dtype=np.uint64) for x in batch.column(i).to_pylist()] for i in (2, 3))
            found = np.array([alignment_similarity(x, y, threshold) for x, y in zip(one, other)], dtype=np.float64)
            close = pa.array(found >= threshold)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(close), batch.column(1).filter(close), pa.array(found).filter(close)],
                                             ["a", "b", "similarity"])

    kind = pairs.schema["a"].dataType.simpleString()
    both = (pairs.join(shingles.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a")
            .join(shingles.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b").select("a", "b", "one", "other"))
    return both.mapInArrow(align, f"a {kind}, b {kind}, similarity double")


def group_near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that share ``threshold`` or more of their five-word shingles in the same order.

    One row for each row of ``docs``: id, ``group_id`` (the smallest id of its
    group), ``class_id`` (the smallest id with the same words in the same
    order) and ``kept`` (whether it is the group's smallest).  Case,
    punctuation and spacing don't count.  A text without words, null included,
    and a row with a null id are groups of their own; repeated rows are alike.
    """
    sketched = stored(docs.select(id_col, text_col).transform(sketch_texts, id_col, text_col), "text-sketches")
    worded = sketched.where("content IS NOT NULL AND id IS NOT NULL")
    classes = stored(worded.groupBy("content").agg(F.min("id").alias("class_id"), F.count("*").alias("n"), F.any_value("sketches").alias("sketches")),
                     "text-classes")
    buckets = stored(shared_buckets(classes.select(F.col("class_id").alias("id"), "sketches")), "near-duplicate-buckets")
    pairs = stored(central_pairs(buckets), "near-duplicate-pairs")
    shingles = stored(shingle_texts(pairs, docs, id_col, text_col), "shingles")
    groups = connected_components(verify_pairs(pairs, shingles, threshold))
    # The central texts have merged most copies; what is left of crowded buckets is compared completely.
    unsettled = stored(unsettled_texts(buckets, groups), "unsettled-texts")
    if not unsettled.isEmpty():
        others = stored(remaining_pairs(unsettled.join(shingles, "id"), threshold), "remaining-pairs")
        links = verify_pairs(others, shingles, threshold).select("a", "b")
        groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links))
    groups = groups.withColumnsRenamed({"id": "class_id", "component": "group_id"})
    # Only texts with copies or links need a look-up; all others are groups of their own.
    known = classes.drop("sketches").join(groups, "class_id", "left").where("n > 1 OR group_id IS NOT NULL").drop("n")
    rows = look_up(sketched.select("id", "content"), stored(known, "near-duplicate-classes"), "content", "id")
    class_id = F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id"))
    group_id = F.when(F.col("id").isNotNull(), F.coalesce("group_id", "class_id", "id"))
    return rows.select(F.col("id").alias(id_col), group_id.alias("group_id"), class_id.alias("class_id"), group_id.eqNullSafe(F.col("id")).alias("kept"))
