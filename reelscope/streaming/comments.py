"""Comment pages as a stream: landing, label counts and hourly volume.

Pages may arrive in any order, twice, or days late, and a query may be
stopped and restarted at any point. Each job therefore keeps its progress in
a checkpoint folder and writes through a sink that is exactly-once:

* the landing job appends to a Parquet sink (Spark's file sink commits each
  micro-batch once), with streaming de-duplication on (comment, run);
* the per-comment jobs keep each comment's earliest-run values in streaming
  aggregation state. Each micro-batch writes its updated comments to a state
  log, and writes count changes to a count log: +1 for a comment's new
  (video, label or hour) and -1 for the one it replaces when an older run
  arrives late. The earlier values are looked up in the state log,
  partitioned by a hash bucket of the comment id so the lookup reads only
  the buckets the batch touches. Both logs are keyed by batch id, so a
  retried batch overwrites its own folders. Current counts are the sum of
  the count log.

No watermark is set: pages of an old run may arrive after newer ones, and
dropping them as late would lose rows. State is keyed by comment and lives
in the RocksDB state store, so it scales with executors' local disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope import schemas
from reelscope.streaming.source import BATCH_BYTES, stream_reader
from reelscope.functions import labels
from reelscope.session import path_exists
from reelscope.sources import normalize

LANDED_COLUMNS = ["comment_id", "video_id", "run_id", "comment_text", "comment_likes",
                  "published_at", "updated_at"]


def comment_item_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Landed comment pages read as a stream with the declared schema."""
    return stream_reader(spark, schemas.COMMENT_ITEMS, source, batch_bytes)


def _run(query_builder, checkpoint: str, once: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- landing

def keyed_comment_rows(items: DataFrame) -> DataFrame:
    """Delivered comment items that carry a comment id."""
    return normalize.comment_rows(items).filter(F.col("comment_id").isNotNull())


def land_comments(items: DataFrame) -> DataFrame:
    """Delivered comments, one row per (comment, run), no per-video cap.

    Items without a comment id cannot be keyed and are not landed.
    """
    return (keyed_comment_rows(items)
            .select(*LANDED_COLUMNS)
            .dropDuplicates(["comment_id", "run_id"]))


def start_comment_landing(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          once: bool = True):
    """Append landed comments to ``sink`` as pages arrive."""
    stream = land_comments(comment_item_stream(spark, source))
    return _run(stream.writeStream.format("parquet").option("path", sink).outputMode("append"),
                checkpoint, once)


LANDED_SCHEMA = ("comment_id string, video_id string, run_id bigint, comment_text string, "
                 "comment_likes int, published_at timestamp, updated_at timestamp")


def read_landed_comments(spark: SparkSession, sink: str) -> DataFrame:
    """The comments landed so far (files committed by the stream's sink log)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(sink).select(*LANDED_COLUMNS)


# ---------------------------------------------------------------- earliest values per comment

STATE_BUCKETS = 64


def _bucket(comment_id: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(comment_id), F.lit(STATE_BUCKETS)).cast("int")


def _counted_writer(state_dir: str, counts_dir: str, keys_of):
    """foreachBatch sink: log updated comments and the count changes they cause."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.withColumn("bucket", _bucket(F.col("comment_id"))).persist()
        try:
            state_schema = new.schema.add("batch", T.IntegerType())
            if path_exists(spark, state_dir):
                earlier = (spark.read.schema(state_schema).parquet(state_dir)
                           .filter(F.col("batch") < batch_id)
                           .join(new.select("bucket", "comment_id"), ["bucket", "comment_id"], "left_semi")
                           .groupBy("comment_id").agg(F.min("first").alias("prev")))
            else:
                earlier = spark.createDataFrame([], new.select("comment_id", F.col("first").alias("prev")).schema)
            moved = new.join(earlier, "comment_id", "left").filter(
                F.col("prev").isNull() | (F.col("first") < F.col("prev")))
            gained = moved.select(*keys_of(F.col("first")), F.lit(1).alias("delta"))
            lost = moved.filter(F.col("prev").isNotNull()).select(*keys_of(F.col("prev")), F.lit(-1).alias("delta"))
            key_names = [c for c in gained.columns if c != "delta"]
            deltas = (gained.unionByName(lost).groupBy(*key_names)
                      .agg(F.sum("delta").cast("bigint").alias("delta")).filter(F.col("delta") != 0))
            deltas.write.mode("overwrite").parquet(f"{counts_dir}/batch={batch_id}")
            new.write.mode("overwrite").partitionBy("bucket").parquet(f"{state_dir}/batch={batch_id}")
        finally:
            new.unpersist()
    return write


def start_earliest_counts(stream: DataFrame, fields: list[str], keys_of, state_dir: str,
                          counts_dir: str, checkpoint: str, once: bool = True):
    """Keep, per comment, ``fields`` of its earliest run and count comments by ``keys_of``."""
    earliest = (stream.groupBy("comment_id")
                .agg(F.min(F.struct("run_id", *fields)).alias("first")))
    sink = _counted_writer(state_dir, counts_dir, keys_of)
    return _run(earliest.writeStream.outputMode("update").foreachBatch(sink), checkpoint, once)


def read_counts(spark: SparkSession, counts_dir: str, key_schema: str, count_name: str = "comments") -> DataFrame:
    """Current counts: the count log summed per key, keys with no comment left out.

    ``key_schema`` declares the key columns (for example
    ``"video_id string, sentiment_label string"``), so an empty log reads as
    an empty table.
    """
    schema = f"{key_schema}, delta bigint, batch int"
    if path_exists(spark, counts_dir):
        log = spark.read.schema(schema).parquet(counts_dir).drop("batch")
    else:
        log = spark.createDataFrame([], schema).drop("batch")
    keys = [c for c in log.columns if c != "delta"]
    return (log.groupBy(*keys).agg(F.sum("delta").cast("bigint").alias(count_name))
            .filter(F.col(count_name) > 0))


def read_earliest_per_comment(spark: SparkSession, state_dir: str, fields: list[str]) -> DataFrame:
    """Current earliest-run values per comment, resolved from the state log."""
    log = spark.read.parquet(state_dir).filter(F.col("first").isNotNull())
    return (log.groupBy("comment_id").agg(F.min("first").alias("first"))
            .select("comment_id", F.col("first.run_id").alias("run_id"),
                    *[F.col(f"first.{f}").alias(f) for f in fields]))


def scored_comment_stream(items: DataFrame, comment_scores: DataFrame) -> DataFrame:
    """Delivered comments that have a stored score, with the score's label.

    The score table is a fixed lookup joined to each micro-batch.
    """
    rows = keyed_comment_rows(items).select("comment_id", "video_id", "run_id")
    scores = comment_scores.select(
        "comment_id", labels.sentiment_label(F.col("sentiment_compound")).alias("sentiment_label"))
    return rows.join(scores, "comment_id")


LABEL_FIELDS = ["video_id", "sentiment_label"]
HOUR_FIELDS = ["video_id", "published_at"]


LABEL_KEY_SCHEMA = "video_id string, sentiment_label string"
HOUR_KEY_SCHEMA = "video_id string, hour_start timestamp"


def label_keys(first: F.Column) -> list[F.Column]:
    return [first["video_id"].alias("video_id"), first["sentiment_label"].alias("sentiment_label")]


def hour_keys(first: F.Column) -> list[F.Column]:
    return [first["video_id"].alias("video_id"),
            F.date_trunc("hour", first["published_at"]).alias("hour_start")]
