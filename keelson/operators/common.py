"""Small plan-shaping helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest row count that a bounded side (a top-n result, a parameter list) may
# have before the helpers stop hinting a broadcast and let Spark plan a
# shuffle join instead.
BROADCAST_ROW_LIMIT = 100_000


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one merge
    of at most ``n`` rows per partition, so no global sort or single-partition
    window over the input is needed. The rank is numbered on those n rows.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_key(df: DataFrame, key: str | list[str], n: int, order: list[Column],
                  rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every key under ``order``, ranked 1..n.

    ``row_number`` filtered by ``<= n`` is planned with a partial group limit
    before the shuffle, so a hot key sends at most n rows per map task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def bounded_lookup(small: DataFrame, n_bound: int, big: DataFrame, small_key: str,
                   big_key: str) -> DataFrame:
    """Rows of ``big`` whose ``big_key`` occurs in ``small`` (a result known to
    hold at most ``n_bound`` rows). The small side is broadcast only under the
    row limit, so the big side is filtered in place without a shuffle."""
    keys = small.select(F.col(small_key).alias("_lookup_key")).distinct()
    if n_bound <= BROADCAST_ROW_LIMIT:
        keys = F.broadcast(keys)
    return big.join(keys, big[big_key] == keys["_lookup_key"], "left_semi")


def empty_array_if_null(c: Column, element_type: str) -> Column:
    """A missing nested section becomes an empty array, never NULL."""
    return F.coalesce(c, F.array().cast(f"array<{element_type}>"))
