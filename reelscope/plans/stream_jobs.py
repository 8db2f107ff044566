"""Streaming jobs run to completion over what has landed (``availableNow``).

Each call starts a new query with fresh sink and checkpoint folders under
the session's checkpoint root; to resume a stopped query instead, call the
``start_*`` functions of :mod:`reelscope.streaming` with the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.plans.common import landing
from reelscope.session import fresh_dir
from reelscope.sources.landing import table_path
from reelscope.streaming import comments as comment_streams
from reelscope.streaming import videos as video_streams


def stream_comment_landing(spark: SparkSession, root: str) -> DataFrame:
    landing(spark, root)
    base = fresh_dir(spark, "comment-landing")
    comment_streams.start_comment_landing(spark, table_path(root, "comment_items"),
                                          f"{base}/table", f"{base}/checkpoint")
    return comment_streams.read_landed_comments(spark, f"{base}/table")


def stream_video_state(spark: SparkSession, root: str) -> DataFrame:
    landing(spark, root)
    base = fresh_dir(spark, "video-state")
    video_streams.start_video_state(spark, table_path(root, "video_items"),
                                    f"{base}/table", f"{base}/checkpoint")
    return video_streams.read_video_state(spark, f"{base}/table")


def _counted(spark: SparkSession, root: str, fields: list[str], keys_of, key_schema: str,
             scored_only: bool) -> DataFrame:
    lnd = landing(spark, root)
    base = fresh_dir(spark, "comment-counts")
    items = comment_streams.comment_item_stream(spark, table_path(root, "comment_items"))
    if scored_only:
        stream = comment_streams.scored_comment_stream(items, lnd.comment_scores)
    else:
        stream = comment_streams.keyed_comment_rows(items)
    comment_streams.start_earliest_counts(stream, fields, keys_of, f"{base}/state", f"{base}/counts",
                                          f"{base}/checkpoint")
    return comment_streams.read_counts(spark, f"{base}/counts", key_schema)


def stream_label_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = _counted(spark, root, comment_streams.LABEL_FIELDS, comment_streams.label_keys,
                      comment_streams.LABEL_KEY_SCHEMA, scored_only=True)
    return counts.select("video_id", "sentiment_label", "comments")


def stream_hourly_comment_volume(spark: SparkSession, root: str) -> DataFrame:
    counts = _counted(spark, root, comment_streams.HOUR_FIELDS, comment_streams.hour_keys,
                      comment_streams.HOUR_KEY_SCHEMA, scored_only=False)
    return counts.filter(F.col("hour_start").isNotNull()).select("video_id", "hour_start", "comments")
