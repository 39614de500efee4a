"""Tables that are replaced as a whole: each version has a folder of its own, and readers take the
newest that is complete. A write that stops midway leaves the version before it as it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from incidentflow.sinks.paths import child_names, path_exists

VERSION = "version="


class VersionedTable:
    """Versions 0, 1, 2 ... of a table of one schema under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def folder(self, version: int) -> str:
        return f"{self.root}/{VERSION}{version:010d}"

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        named = (int(name.removeprefix(VERSION)) for name in child_names(self.spark, self.root) if name.startswith(VERSION))
        return sorted(v for v in named if path_exists(self.spark, f"{self.folder(v)}/_SUCCESS"))

    def read(self, version: int | None = None) -> DataFrame:
        """A version's rows; the newest by default, and none before the first."""
        if version is None:
            version = max(self.versions(), default=None)
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder(version))

    def read_all(self) -> DataFrame:
        """The rows of all complete versions, with their ``version``."""
        schema = T.StructType([*self.schema, T.StructField("version", T.LongType())])
        folders = [self.folder(version) for version in self.versions()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*folders)

    def write(self, rows: DataFrame) -> int:
        """Stores ``rows`` as the next version. What an unfinished write left there is replaced."""
        version = max(self.versions(), default=-1) + 1
        rows.select(self.schema.fieldNames()).write.mode("overwrite").parquet(self.folder(version))
        return version

