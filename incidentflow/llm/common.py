"""What the text jobs share: reading tables, writing intermediate ones, bounded batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from incidentflow.workspace import new_job_dir

#: Text that one step inside a task holds at a time, in bytes; a longer single text is a step of its own.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def stored(df: DataFrame, job: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps start from files that
    outlive any executor.

    Parquet files are written and read many rows at a time, however large these are. So rows of
    megabytes take ``rows_per_file``, the most that a task then holds at once.
    """
    path = new_job_dir(df.sparkSession, job)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` (text or binary) holds at most ``most`` bytes,
    or one row."""
    for batch in batches:
        ends = np.cumsum([0, *byte_lengths(batch.column(column))])
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def compressed(data: bytes) -> bytes:
    """``data`` for a shuffle. Level 3 takes an eighth less than the default for text, for little more time."""
    return pa.Codec("zstd", compression_level=3).compress(data, asbytes=True)


def byte_lengths(column: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; null has none."""
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
