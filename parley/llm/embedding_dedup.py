"""Near-duplicate vectors by p-stable hashing: shared buckets of random projections, then exact cosines."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.common import look_up, stored
from parley.llm.components import connected_components

#: Width of a projection's steps.  Two unit vectors at cosine 0.9 share a step with probability 0.82, unrelated ones with 0.49.
WIDTH = 2.0

#: Unrelated vectors that a vector meets in a bucket, on average: tables grow, comparisons for each vector hardly do.
UNRELATED = 0.1

#: Chance that two vectors exactly at the threshold never meet.
MISSED = 0.04

#: Vectors compared at once; larger buckets are cut into blocks and every two blocks are compared.
BLOCK = 512

#: Groups of so many vectors or fewer are looked through together before any is compared completely.
SMALL = 32


def shared_step(cosine: float) -> float:
    """Probability that two unit vectors fall into one step of a random projection (Datar et al., 2004)."""
    steps = WIDTH / math.sqrt(max(2 - 2 * cosine, 1e-12))
    return math.erf(steps / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * steps) * (1 - math.exp(-steps * steps / 2))


def plan_tables(rows: int, threshold: float) -> tuple[int, int]:
    """How many projections make a bucket, and in how many tables each vector lies, for so many different vectors.

    Projections grow with the logarithm of the rows, and tables with about
    the fourth root of them at a threshold of 0.9.
    """
    projections = max(4, round(math.log(max(rows, 1) / UNRELATED) / -math.log(shared_step(0))))
    return projections, math.ceil(math.log(MISSED) / math.log1p(-min(shared_step(threshold) ** projections, 1 - 1e-9)))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows in double precision and unit length."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # else tiny or huge components would lose their squares
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def buckets(units: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """The bucket of each unit vector in each table, as 32-bit codes."""
    out = np.empty((len(units), tables), dtype=np.int32)
    for table in range(tables):
        random = np.random.default_rng(table)
        directions = random.standard_normal((units.shape[1], projections))
        steps = np.floor((units @ directions + random.uniform(0, WIDTH, projections)) / WIDTH).astype(np.int64)
        out[:, table] = steps @ (random.integers(1, 1 << 62, projections) | 1) >> 31
    return out


def roots(links: np.ndarray) -> np.ndarray:
    """The smallest row number that each row reaches by a symmetric matrix of links."""
    root = np.full(len(links), -1)
    for start in range(len(links)):
        if root[start] < 0:
            reached = np.zeros(len(links), dtype=bool)
            reached[start] = True
            edge = reached
            while edge.any():
                edge = links[edge].any(0) & ~reached
                reached = reached | edge
            root[reached] = start
    return root


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components only, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column) -> np.ndarray:
    """An Arrow column of lists of one length as rows."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def groups_with_new_links(group: np.ndarray, units: np.ndarray, codes: np.ndarray, number: np.ndarray, threshold: float) -> np.ndarray:
    """The groups, of rows sorted by ``group``, in which two rows link that share no bucket of an earlier table."""
    found = []
    for shift in range(1, SMALL):
        a = np.flatnonzero(group[shift:] == group[:-shift])
        if not len(a):
            break
        a = a[np.einsum("ij,ij->i", units[a], units[a + shift]) >= threshold - 1e-9]
        earlier = np.arange(codes.shape[1]) < number[a, None]
        found.append(group[a[~((codes[a] == codes[a + shift]) & earlier).any(1)]])
    return np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)


def compare_buckets(pairs: DataFrame, threshold: float) -> DataFrame:
    """``(node, root, n)``: links of each vector to others in its buckets, each counted in the first table where the two meet."""
    def links_of(group, units, codes, copies):
        import pyarrow as pa

        links = units @ units.T >= threshold
        np.fill_diagonal(links, False)
        side = group["own"].to_numpy()
        if group["low"][0] != group["high"][0]:
            links &= side[:, None] != side  # both blocks are compared with themselves elsewhere
        root = roots(links)
        number = group["number"][0].as_py()
        a, b = np.nonzero(links)
        for i in range(0, len(a), 1 << 16):
            some = slice(i, i + (1 << 16))
            met = (codes[a[some], :number] == codes[b[some], :number]).any(1)
            links[a[some][met], b[some][met]] = False
        n = links @ copies
        kept = np.flatnonzero((n > 0) | (root != np.arange(len(root))))
        node = group["node"].to_numpy()
        return pa.table([node[kept], node[root[kept]], n[kept]], names=["node", "root", "n"])

    def links_in(table):
        """Links within each group of a sorted table that holds whole groups."""
        keys = [table[c].to_numpy() for c in ("bucket", "low", "high")]
        edges = np.concatenate([[0], np.flatnonzero(np.any([np.diff(k) != 0 for k in keys], axis=0)) + 1, [len(table)]])
        lengths, length = np.diff(edges), table["size"].to_numpy()
        group = np.repeat(np.arange(len(lengths)), lengths)
        for size in np.unique(length):
            rows = np.flatnonzero(length == size)
            same = table if len(rows) == len(table) else table.take(rows)
            units, codes, copies, own = unit_vectors(matrix(same["vector"])), matrix(same["codes"]), same["copies"].to_numpy(), group[rows]
            small = lengths[own] <= SMALL
            new = groups_with_new_links(own[small], units[small], codes[small], same["number"].to_numpy()[small], threshold)
            for g in np.concatenate([new, np.unique(own[~small])]):
                a, b = np.searchsorted(own, [g, g + 1])
                yield from links_of(same.slice(a, b - a), units[a:b], codes[a:b], copies[a:b]).to_batches()

    def compare(batches):
        import pyarrow as pa

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            last = np.all([table[c].to_numpy() == table[c][-1].as_py() for c in ("bucket", "low", "high")], axis=0)
            whole = int(np.argmax(last))
            found = list(links_in(table.slice(0, whole))) if whole else []
            rest = table.slice(whole)
            if found:
                yield from pa.Table.from_batches(found).combine_chunks().to_batches()
        if rest is not None:
            yield from links_in(rest)

    keys = ["bucket", "low", "high"]
    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "node long, root long, n long")


def find_near_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more, whatever their length.

    One row for each row: id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that links reach) and ``kept`` (whether
    that is its own).  Each pair that shares a bucket is checked exactly, so
    no link is below the threshold; equal vectors are compared as one.
    Vectors that are null, empty, zero or hold null or non-finite components,
    vectors of different lengths and rows with a null id link with nothing.
    Each row is a vector of its own, so rows that repeat an id link like any
    others, each by its own vector.
    """
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>" if single else "array<double>").alias("vector"))
    classes = stored(rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).groupBy("vector")
                     .agg(F.min("id").alias("least"), F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    projections, tables = plan_tables(classes.count(), threshold)

    def hash_all(batches):
        import pyarrow as pa

        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):
                same = pa.Table.from_batches([batch]).take(np.flatnonzero(sizes == size))
                codes = buckets(unit_vectors(matrix(same["vector"])), projections, tables)
                yield pa.RecordBatch.from_arrays([same["node"].combine_chunks(), pa.array(np.full(len(same), size, dtype=np.int32)),
                                                  pa.array(list(codes), pa.list_(pa.int32()))], ["node", "size", "codes"])

    hashed = stored(classes.select("node", "vector").mapInArrow(hash_all, "node long, size int, codes array<int>"), "vector-buckets")
    members = (hashed.select("node", F.posexplode("codes").alias("number", "code"), "size")
               .select("node", "number", F.xxhash64("number", "code", "size").alias("bucket")))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    # A bucket of n vectors has n / BLOCK blocks, and a group of rows for every two of them.
    own = F.pmod(F.xxhash64("node", "bucket"), F.col("blocks")).cast("int")
    dealt = (look_up(members, crowded, "bucket", "node").where("n IS NOT NULL").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "bucket", "number", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    found = stored(compare_buckets(dealt.join(hashed, "node").join(classes.drop("least"), "node"), threshold), "vector-links")

    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "node")
    members = stored(groups.join(classes.select("node", "least"), "node"), "vector-groups")
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = look_up(members.select("node", "component"), least, "component", "node").select("node", "component_id")
    # Only vectors with copies or links need a look-up; all others are groups of their own.
    known = (classes.join(counts, "node", "left").join(groups, "node", "left").where("copies > 1 OR n > 0")
             .select("vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component_id", "least").alias("component_id")))
    result = look_up(rows, stored(known, "linked-vectors"), "vector", "id")
    own_id = F.col("id").isNull()
    component = F.when(own_id, F.col("id")).otherwise(F.coalesce("component_id", "id"))
    return result.select(F.col("id").alias(id_col), F.when(own_id, 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
