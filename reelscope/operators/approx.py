"""Approximate summaries for tables too large for exact medians and distinct counts.

Both sketches merge partially before the shuffle, so one slot or channel
holding a large share of the rows costs no more than the others:
``percentile_approx`` keeps a bounded quantile summary per group and
HyperLogLog sketches are merged with ``hll_union_agg``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions import times

# percentile_approx accuracy: rank error at most 1/ACCURACY of the group size.
ACCURACY = 10_000
# HyperLogLog sketch size: 2^14 registers, relative standard error about 0.8%,
# so estimates stay well within 5% of the exact count.
SKETCH_LG_K = 14


def publishing_windows_approx(videos: DataFrame, min_videos: int = 2) -> DataFrame:
    """Approximate median engagement per weekday x hour slot."""
    ts = F.col("published_at")
    return (videos.groupBy(times.weekday_index(ts).alias("_dow"), F.hour(ts).cast("int").alias("hour_of_day"))
            .agg(F.count("*").alias("videos"),
                 F.percentile_approx(F.col("engagement_rate").cast("double"), 0.5, ACCURACY)
                 .alias("approx_median_engagement_rate"),
                 F.first(times.weekday_name(ts)).alias("day_of_week"))
            .filter(F.col("videos") >= min_videos)
            .select("day_of_week", "hour_of_day", "videos", "approx_median_engagement_rate"))


def channel_view_percentiles_approx(videos: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of views per channel."""
    qs = F.percentile_approx("views", [0.5, 0.9, 0.99], ACCURACY)
    return (videos.groupBy("channel_id")
            .agg(F.count("*").alias("videos"), qs.alias("_q"))
            .select("channel_id", "videos",
                    F.col("_q")[0].cast("bigint").alias("p50_views"),
                    F.col("_q")[1].cast("bigint").alias("p90_views"),
                    F.col("_q")[2].cast("bigint").alias("p99_views")))


def distinct_commenters_approx(comment_rows: DataFrame, videos: DataFrame) -> DataFrame:
    """Approximate distinct commenter names and exact comments per channel.

    ``comment_rows`` are delivered comment items with ``author``. Authors are
    summarised per video into HyperLogLog sketches before any join, so the
    join to channels carries one small sketch per video and map task instead
    of every comment row; the sketches are then unioned per channel. Comment
    ids are counted exactly from distinct (video, comment) pairs.
    """
    sketches = (comment_rows.filter(F.col("author").isNotNull())
                .groupBy("video_id")
                .agg(F.hll_sketch_agg("author", SKETCH_LG_K).alias("_sketch")))
    per_video_channel = videos.select("video_id", "channel_id")
    commenters = (sketches.join(per_video_channel, "video_id")
                  .groupBy("channel_id")
                  .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("commenters")))
    comments = (comment_rows.filter(F.col("comment_id").isNotNull())
                .select("video_id", "comment_id").distinct()
                .join(per_video_channel, "video_id")
                .groupBy("channel_id").agg(F.count_distinct("comment_id").alias("comments")))
    return (comments.join(commenters, "channel_id", "left")
            .select("channel_id", "comments",
                    F.coalesce("commenters", F.lit(0)).cast("bigint").alias("commenters")))
