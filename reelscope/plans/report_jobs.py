"""Report jobs over the stored tables and the run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import approx, history, reports, suggestions, topics
from reelscope.plans.common import current, landing
from reelscope.session import fresh_dir
from reelscope.sources import normalize


def channel_benchmark(spark: SparkSession, root: str) -> DataFrame:
    s = current(spark, root)
    return reports.channel_benchmark(s.videos, s.channels)


def duration_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.duration_matrix(current(spark, root).videos)


def sentiment_quartiles(spark: SparkSession, root: str) -> DataFrame:
    s = current(spark, root)
    return reports.sentiment_quartiles(s.videos, s.channels)


def publishing_windows(spark: SparkSession, root: str) -> DataFrame:
    s = current(spark, root)
    return reports.publishing_windows(s.videos, s.channels)


def content_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    s = current(spark, root)
    return reports.content_lifecycle(s.videos, s.channels)


def channel_scorecard(spark: SparkSession, root: str) -> DataFrame:
    s = current(spark, root)
    return reports.channel_scorecard(s.channels, s.videos, s.comments)


def tag_performance(spark: SparkSession, root: str) -> DataFrame:
    s = current(spark, root)
    return reports.tag_performance(s.video_tags, s.videos)


def channel_upload_cadence(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_upload_cadence(current(spark, root).videos)


def comment_coverage(spark: SparkSession, root: str) -> DataFrame:
    s = current(spark, root)
    return reports.comment_coverage(s.videos, s.comments)


def video_view_growth(spark: SparkSession, root: str) -> DataFrame:
    return history.video_view_growth(normalize.normalize_videos(landing(spark, root).video_items))


def channel_subscriber_growth(spark: SparkSession, root: str) -> DataFrame:
    return history.channel_subscriber_growth(normalize.channel_rows(landing(spark, root).channel_items))


def channel_renames(spark: SparkSession, root: str) -> DataFrame:
    return history.channel_renames(normalize.normalize_channels(landing(spark, root).channel_items))


def monthly_digest(spark: SparkSession, root: str, unusual_out: str | None = None) -> DataFrame:
    """Digest per channel and run; the unusual videos behind it are written to ``unusual_out``."""
    lnd = landing(spark, root)
    changes = history.view_changes(normalize.normalize_videos(lnd.video_items))
    path = unusual_out or fresh_dir(spark, "unusual-videos")
    history.unusual_videos(changes).write.parquet(path)
    return history.monthly_digest(changes, spark.read.parquet(path), normalize.normalize_channels(lnd.channel_items))


def competitor_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return reports.competitor_benchmark(current(spark, root).videos)


def next_video_suggestions(spark: SparkSession, root: str) -> DataFrame:
    s = current(spark, root)
    return suggestions.next_video_suggestions(s.videos, s.video_tags)


def comment_response_curve(spark: SparkSession, root: str) -> DataFrame:
    lnd = landing(spark, root)
    return reports.comment_response_curve(normalize.comment_rows(lnd.comment_items),
                                          normalize.normalize_videos(lnd.video_items))


def channel_run_trend(spark: SparkSession, root: str) -> DataFrame:
    runs = current(spark, root).runs
    return history.channel_run_trend(runs.channels, runs.videos)


def publishing_windows_approx(spark: SparkSession, root: str) -> DataFrame:
    return approx.publishing_windows_approx(current(spark, root).videos)


def channel_view_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return approx.channel_view_percentiles_approx(current(spark, root).videos)


def distinct_commenters_approx(spark: SparkSession, root: str) -> DataFrame:
    lnd = landing(spark, root)
    videos = current(spark, root).videos
    return approx.distinct_commenters_approx(normalize.comment_rows(lnd.comment_items), videos)


def content_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Ten topics of the stored videos, by their tags."""
    return topics.content_clusters(current(spark, root).video_tags)
