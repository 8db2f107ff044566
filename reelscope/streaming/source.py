"""File stream source over a landed record set.

A record set is a folder of Parquet files that grows as pages land; a
single-file record set is watched through its folder with a name filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelscope.session import is_directory


#: New files taken into one micro-batch, by their total size: enough to keep a
#: cluster busy however small the files are.
BATCH_BYTES = 64 * 2**30


def stream_reader(spark: SparkSession, schema: T.StructType, source: str,
                  batch_bytes: int = BATCH_BYTES) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if is_directory(spark, source):
        return reader.parquet(source)
    folder, _, name = source.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")
