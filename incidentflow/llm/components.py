"""Connected components of links between rows, for any number and shape of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentflow.llm.common import stored


def within(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items in memory the smallest that the links ``a``-``b`` lead to."""
    least = np.arange(n)
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        np.minimum.at(least, before, least)
        least = least[least]
        if (least == before).all():
            return least


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), where the root is the smallest node
    that can be reached. Every node's neighbours are linked to the smallest of them in turns,
    first the larger and then the smaller ones, until nothing changes; so distances halve and no
    node gathers its neighbours."""
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        edges = stored(small.select("x.*").where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == state or not now[0]:
            break
        state = now
    return edges.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root").unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
