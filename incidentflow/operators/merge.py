"""Additive upsert of keyed counts and repair of duplicated totals rows.

Parquet tables have no ``MERGE``, so an upsert is a null-safe full outer join of the
old totals with the delta, written as a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_add_counts(totals: DataFrame, delta: DataFrame, key: str, time_rule: str = "delta") -> DataFrame:
    """Upsert ``delta`` into ``totals``, both ``(key, count, time)``.

    A key in both gets the summed count; a key only in the delta is inserted; a key
    only in the totals is unchanged. Keys match exactly and null matches null. The
    merged time is the delta's (``time_rule="delta"``) or the later of the two
    (``"latest"``, for deltas that may carry late rows of earlier batches).
    """
    t = totals.select(F.col(key).alias("_tk"), F.col("count").alias("_tc"), F.col("time").alias("_tt"))
    d = delta.select(F.col(key).alias("_dk"), F.col("count").alias("_dc"), F.col("time").alias("_dt"))
    joined = t.join(d, t["_tk"].eqNullSafe(d["_dk"]), "full_outer")
    if time_rule == "delta":
        time = F.coalesce("_dt", "_tt")
    elif time_rule == "latest":
        time = F.greatest("_dt", "_tt")
    else:
        raise ValueError(f"unknown time rule {time_rule!r}")
    in_delta = F.col("_dk").isNotNull() | F.col("_dc").isNotNull()
    return joined.select(
        F.when(in_delta, F.col("_dk")).otherwise(F.col("_tk")).alias(key),
        (F.coalesce("_tc", F.lit(0)) + F.coalesce("_dc", F.lit(0))).cast("long").alias("count"),
        time.alias("time"),
    )


def collapse_duplicate_totals(totals: DataFrame, key: str) -> DataFrame:
    """One row per stored key: exact copies count once, and of rows that still differ
    the one with the greatest count, then the greatest time text, is kept."""
    best = F.max(F.struct(F.col("count"), F.col("time"))).alias("_best")
    return totals.groupBy(key).agg(best).select(key, "_best.count", "_best.time")
