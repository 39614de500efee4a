"""Dealing input out anew before CPU-heavy per-row work, where the user asks for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Session setting with the number of partitions to decode the stored feed in.
FEED_PARTITIONS = "incidentflow.feed.partitions"


def dealt(df: DataFrame, partitions: int | None) -> DataFrame:
    """``df`` dealt out over ``partitions``, or as it comes where that is None.

    Worth its shuffle for input in few splits only, such as one file with one row group
    or a queue topic with few partitions, so it is the caller's choice.
    """
    return df if partitions is None else df.repartition(partitions)


def feed_partitions(spark: SparkSession) -> int | None:
    value = spark.conf.get(FEED_PARTITIONS, None)
    return int(value) if value else None
