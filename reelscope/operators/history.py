"""Changes between consecutive runs that fetched the same item.

Each item is fetched once per run, so the ``lag`` windows below are
partitioned by item and hold one row per run: no partition grows with the
data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions import numeric, times


def view_changes(video_runs: DataFrame) -> DataFrame:
    """Each fetch of a video with the views gained since the one before; NULL for its first."""
    w = Window.partitionBy("video_id").orderBy("run_id")
    prev = {"prev_run_id": F.lag("run_id").over(w), "_prev_views": F.lag("views").over(w),
            "_prev_fetched": F.lag("fetched_at").over(w)}
    days = times.days_between_double(F.col("_prev_fetched"), F.col("fetched_at"))
    delta = F.col("views") - F.col("_prev_views")
    return (video_runs.withColumns(prev)
            .select("channel_id", "video_id", "run_id", "prev_run_id",
                    delta.cast("bigint").alias("views_delta"),
                    days.alias("days"),
                    F.try_divide(delta.cast("double"), days).alias("views_per_day")))


def video_view_growth(video_runs: DataFrame) -> DataFrame:
    """Views gained per day between consecutive fetches of each video."""
    return view_changes(video_runs).filter(F.col("prev_run_id").isNotNull()).drop("channel_id")


def unusual_videos(changes: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Fetches whose daily gain lies over ``deviations`` from their channel's mean of that run.

    ``changes`` is :func:`view_changes` output; ``kind`` is ``spike`` or
    ``drop``. Where all gains are alike, or there is only one, none is unusual.
    """
    usual = (changes.groupBy("channel_id", "run_id")
             .agg(F.avg("views_per_day").alias("mean_per_day"), F.stddev_samp("views_per_day").alias("_spread"))
             .filter(F.col("_spread") > 0))
    distance = F.col("views_per_day") - F.col("mean_per_day")
    kind = (F.when(distance > deviations * F.col("_spread"), "spike")
            .when(distance < -deviations * F.col("_spread"), "drop"))
    return (changes.join(usual, ["channel_id", "run_id"]).withColumn("kind", kind)
            .filter(F.col("kind").isNotNull())
            .select("channel_id", "run_id", "video_id", "kind", "views_delta", "views_per_day", "mean_per_day"))


def monthly_digest(changes: DataFrame, unusual: DataFrame, channel_runs: DataFrame) -> DataFrame:
    """Per channel and run: new videos, views gained, the biggest gainer and unusual gains.

    ``unusual`` is :func:`unusual_videos` output for the same ``changes``. Of
    equal gainers the smallest id is named.
    """
    key = ["channel_id", "run_id"]
    gain = F.when(F.col("views_delta").isNotNull(), F.struct(-F.col("views_delta"), F.col("video_id").alias("video_id")))
    digest = changes.groupBy(*key).agg(
        F.count_if(F.col("prev_run_id").isNull()).alias("new_videos"),
        F.coalesce(F.sum("views_delta"), F.lit(0)).alias("views_gained"),
        F.min(gain)["video_id"].alias("top_video_id"))
    flagged = unusual.groupBy(*key).agg(F.count_if(F.col("kind") == "spike").alias("_spikes"),
                                        F.count_if(F.col("kind") == "drop").alias("_drops"))
    return (digest.join(channel_runs.select(*key, "channel_name"), key, "left").join(flagged, key, "left")
            .select(*key, "channel_name", "new_videos", "views_gained", "top_video_id",
                    F.coalesce("_spikes", F.lit(0)).cast("bigint").alias("spikes"),
                    F.coalesce("_drops", F.lit(0)).cast("bigint").alias("drops")))


def channel_subscriber_growth(channel_runs: DataFrame) -> DataFrame:
    """Subscriber and view change between consecutive fetches of each channel.

    ``channel_runs`` carries ``subscribers_shown``; a hidden count on either
    side makes the subscriber change unknown.
    """
    w = Window.partitionBy("channel_id").orderBy("run_id")
    shown_both = F.col("subscribers_shown") & F.lag("subscribers_shown").over(w)
    return (channel_runs
            .withColumn("prev_run_id", F.lag("run_id").over(w))
            .withColumn("subscribers_delta",
                        F.when(shown_both, F.col("subscribers") - F.lag("subscribers").over(w)))
            .withColumn("total_views_delta", F.col("total_views") - F.lag("total_views").over(w))
            .filter(F.col("prev_run_id").isNotNull())
            .select("channel_id", "run_id", "prev_run_id",
                    F.col("subscribers_delta").cast("bigint"), F.col("total_views_delta").cast("bigint")))


def channel_renames(channel_runs: DataFrame) -> DataFrame:
    """Channels whose title differs from their previous fetch (exact comparison)."""
    w = Window.partitionBy("channel_id").orderBy("run_id")
    return (channel_runs
            .withColumn("_has_prev", F.lag("run_id").over(w).isNotNull())
            .withColumn("old_name", F.lag("channel_name").over(w))
            .filter(F.col("_has_prev") & ~F.col("old_name").eqNullSafe(F.col("channel_name")))
            .select("channel_id", "run_id", "old_name", F.col("channel_name").alias("new_name")))


def channel_run_trend(run_channels: DataFrame, run_videos: DataFrame) -> DataFrame:
    """Per channel and extraction run: audience, uploads fetched and their engagement.

    ``run_channels`` and ``run_videos`` are the per-run extract (requested
    channels, capped uploads). Means are exact decimals rounded half away
    from zero; a run with no videos for the channel shows 0 videos and NULL
    means.
    """
    d = T.DecimalType
    per_run = (run_videos.groupBy("channel_id", "run_id")
               .agg(F.count("*").alias("videos"),
                    F.sum("views").alias("total_views"),
                    numeric.mean_half_up("engagement_rate", 4, d(14, 4)).alias("avg_engagement_rate"),
                    numeric.mean_half_up("vvi", 2, d(14, 2)).alias("avg_vvi")))
    return (run_channels.select("channel_id", "run_id", "subscribers")
            .join(per_run, ["channel_id", "run_id"], "left")
            .select("channel_id", "run_id", "subscribers",
                    F.coalesce("videos", F.lit(0)).cast("bigint").alias("videos"),
                    F.coalesce("total_views", F.lit(0)).cast("bigint").alias("total_views"),
                    "avg_engagement_rate", "avg_vvi"))
