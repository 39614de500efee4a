"""Keyed counts and top-N rankings.

Ranks always order by count descending, then key ascending with null first, so ties
are settled the same way on every run. A top-N over a whole table is a
``TakeOrderedAndProject`` (each partition keeps its own N before a single small
merge); a top-N per group is a ``row_number`` window that Spark turns into a
``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per distinct key tuple; null is a key of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def rank_order(key: str, measure: str = "count", tiebreak: str | None = None) -> list[Column]:
    order = [F.col(measure).desc(), F.col(key).asc_nulls_first()]
    if tiebreak:
        order.append(F.col(tiebreak).asc_nulls_first())
    return order


def top_n(
    df: DataFrame, key: str, n: int, measure: str = "count", rank_col: str = "rank", tiebreak: str | None = None
) -> DataFrame:
    """The N rows with the largest ``measure`` over the whole input, ranked 1..N;
    ``tiebreak`` orders rows that tie on both measure and key."""
    order = rank_order(key, measure, tiebreak)
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, group: str | list[str], key: str, n: int, measure: str = "count", rank_col: str = "rank"
) -> DataFrame:
    """Within each group, the N rows with the largest ``measure``, ranked 1..N."""
    groups = [group] if isinstance(group, str) else list(group)
    window = Window.partitionBy(*groups).orderBy(*rank_order(key, measure))
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.where(F.col(rank_col) <= n)


def sum_counts_by_key(df: DataFrame, key: str) -> DataFrame:
    """Stored counts added up per key, every stored row counting."""
    return df.groupBy(key).agg(F.sum("count").cast("long").alias("count"))


def sum_counts_total(df: DataFrame) -> DataFrame:
    """One row: the sum of all stored counts, null when there are none."""
    return df.agg(F.sum("count").cast("long").alias("count"))
