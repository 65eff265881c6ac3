"""Helpers shared by operators: scoping, size-checked broadcasts, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest side, in rows, that a join may broadcast after counting it.
BROADCAST_MAX_ROWS = 1_000_000


def keys(by: Sequence[str]) -> list[str]:
    """The scope keys as a list (``by=()`` pools the whole corpus)."""
    return list(by)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when counting it proves it small.

    Above the bound the plain DataFrame is returned and the join shuffles
    both sides instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int | None,
          rank_col: str = "rank") -> DataFrame:
    """Number rows 1.. per scope in ``order`` and keep ranks up to ``k``.

    Applied to aggregated rows only.  A filtered ``row_number`` lets Spark
    plan a per-partition group limit before the window's shuffle.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = df.withColumn(rank_col, F.row_number().over(w))
        return ranked.where(F.col(rank_col) <= k) if k is not None else ranked
    limited = df.orderBy(*order)
    if k is not None:
        limited = limited.limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def zero_filled(counts: DataFrame, by: Sequence[str], key: str, domain: Sequence,
                value: str = "n_messages") -> DataFrame:
    """Expand per-scope counts to one row per ``domain`` value, 0 where absent.

    ``counts`` holds one row per (scope, key) that occurred.  Each scope's
    counts are folded into a map of at most ``len(domain)`` entries, which
    is then read back in domain order: no cross join, and no group larger
    than the domain.
    """
    by = keys(by)
    per_scope = counts.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(value)))).alias("_m")
    )
    dom = F.array(*[F.lit(v) for v in domain])
    return per_scope.select(
        *by,
        F.inline(F.transform(dom, lambda d: F.struct(
            d.alias(key), F.coalesce(F.try_element_at(F.col("_m"), d), F.lit(0)).cast("long").alias(value)
        ))),
    )
