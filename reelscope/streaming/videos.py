"""Latest counters per video from a stream of video items.

The keyed state is a streaming aggregation: per video, the row of its
greatest run (``max_by`` over ``run_id``), so an older run arriving late
never replaces a newer one and a copy changes nothing. Each micro-batch's
updated keys are upserted into the state table as a change set keyed by
batch id (a retried batch overwrites its own folder); reading the table
resolves the greatest run per video across change sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope import schemas
from reelscope.session import path_exists
from reelscope.streaming.source import BATCH_BYTES, stream_reader
from reelscope.sources import normalize

STATE_FIELDS = ["views", "likes", "comments_count", "engagement_rate", "vvi"]
STATE_SCHEMA = ("video_id string, latest struct<run_id: bigint, views: bigint, likes: bigint, "
                "comments_count: int, engagement_rate: decimal(10,4), vvi: decimal(10,2)>, batch int")


def video_item_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return stream_reader(spark, schemas.VIDEO_ITEMS, source, batch_bytes)


def latest_video_state(items: DataFrame) -> DataFrame:
    rows = normalize.normalize_videos(items, drop_copies=False)
    return (rows.groupBy("video_id")
            .agg(F.max_by(F.struct("run_id", *STATE_FIELDS), "run_id").alias("latest")))


def start_video_state(spark: SparkSession, source: str, table: str, checkpoint: str,
                      once: bool = True):
    """Upsert each video's latest counters into ``table`` as items arrive."""
    def upsert_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = (latest_video_state(video_item_stream(spark, source))
              .writeStream.outputMode("update").foreachBatch(upsert_changes)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def read_video_state(spark: SparkSession, table: str) -> DataFrame:
    """One row per video: its greatest run and that run's counters; none before the first batch."""
    changes = (spark.read.schema(STATE_SCHEMA).parquet(table) if path_exists(spark, table)
               else spark.createDataFrame([], STATE_SCHEMA))
    return (changes.groupBy("video_id")
            .agg(F.max_by("latest", "latest.run_id").alias("latest"))
            .select("video_id", F.col("latest.run_id").alias("run_id"),
                    *[F.col(f"latest.{f}").alias(f) for f in STATE_FIELDS]))
