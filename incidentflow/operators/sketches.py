"""Bounded-memory estimates: distinct counts, heavy hitters and batch-size quantiles.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``), which Spark combines
map-side, so a hot key costs one sketch per partition rather than a shuffle of its
rows. In their list and set modes the sketches count small cardinalities exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch buckets: 2^14 buckets give ~0.8% relative standard error,
# 2^16 give ~0.4%.
PER_GROUP_LG_K = 14
SINGLE_LG_K = 16


def approx_distinct_by(df: DataFrame, group: str, value: str, out: str, lg_k: int = PER_GROUP_LG_K) -> DataFrame:
    """Per group value, the estimated number of distinct non-null ``value``s."""
    # The sketch leaves empty text out, so it gets a hash instead.
    sketch = F.hll_sketch_agg(F.when(F.col(value).isNotNull(), F.xxhash64(value)), lg_k)
    return df.groupBy(group).agg(F.hll_sketch_estimate(sketch).cast("long").alias(out))


def approx_distinct(df: DataFrame, value: str, out: str, lg_k: int = SINGLE_LG_K) -> DataFrame:
    sketch = F.hll_sketch_agg(F.col(value), lg_k)
    return df.agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias(out))


def heavy_hitters(df: DataFrame, key: str, share: float, tracked: int = 10_000) -> DataFrame:
    """Key values held by at least ``share`` of all rows, with their estimated counts.

    One aggregate over one scan: a sketch of frequent items in each task, then merged. It tracks
    up to ``tracked`` values, which bounds its memory, and counts to within ``3.5 / tracked`` of
    all rows. So no value with ``share`` is missed, and none with under half of it is listed.
    """
    # The sketch leaves null out, so values get a mark before them.
    marked = F.coalesce(F.concat(F.lit("="), F.col(key)), F.lit(""))
    most = min(tracked, int(4 / share))
    top = df.select(marked.alias("value")).agg(F.expr(f"approx_top_k(value, {most}, {tracked})").alias("top"), F.count("*").alias("rows"))
    found = top.select("rows", F.inline("top")).where(F.col("count") >= F.col("rows") * F.lit(0.75 * share))
    return found.select(F.when(F.col("item") != "", F.substring("item", 2, 1 << 30)).alias(key), "count")


def approx_quantiles(df: DataFrame, value: str, quantiles: list[float], out: str, accuracy: int = 10_000) -> DataFrame:
    """One row per quantile: a value of ``df`` whose rank is within 1/accuracy of it."""
    est = df.agg(F.percentile_approx(F.col(value), quantiles, accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("_q").alias(out))
    return est.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.quantile").alias("quantile"), F.col(f"_p.{out}").cast("long").alias(out)
    )
