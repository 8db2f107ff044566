"""Dashboard datasets under the dashboard's opening selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import dashboard
from reelscope.operators.dashboard import DEFAULT_SLICE, Slice, apply_slice
from reelscope.plans.common import current


def _stored(spark: SparkSession, root: str):
    return current(spark, root).tables()


def apply_slice_counts(spark: SparkSession, root: str, s: Slice = DEFAULT_SLICE) -> DataFrame:
    return dashboard.slice_counts(apply_slice(_stored(spark, root), s))


def kpi_cards(spark: SparkSession, root: str, s: Slice = DEFAULT_SLICE) -> DataFrame:
    return dashboard.kpi_cards(apply_slice(_stored(spark, root), s).videos)


def sentiment_ratio(spark: SparkSession, root: str, s: Slice = DEFAULT_SLICE) -> DataFrame:
    return dashboard.sentiment_ratio(apply_slice(_stored(spark, root), s.without("labels")).comments)


def rolling_view_velocity(spark: SparkSession, root: str, s: Slice = DEFAULT_SLICE) -> DataFrame:
    return dashboard.rolling_view_velocity(apply_slice(_stored(spark, root), s).videos)


def top_channel(spark: SparkSession, root: str, s: Slice = DEFAULT_SLICE) -> DataFrame:
    stored = _stored(spark, root)
    return dashboard.top_channel(apply_slice(stored, s.without("channel_names")).videos, stored.channels)


def duration_chart(spark: SparkSession, root: str, s: Slice = DEFAULT_SLICE) -> DataFrame:
    return dashboard.duration_chart(apply_slice(_stored(spark, root), s).videos)


def upload_heatmap(spark: SparkSession, root: str, s: Slice = DEFAULT_SLICE) -> DataFrame:
    return dashboard.upload_heatmap(apply_slice(_stored(spark, root), s).videos)


def video_detail(spark: SparkSession, root: str, s: Slice = DEFAULT_SLICE) -> DataFrame:
    sliced = apply_slice(_stored(spark, root), s)
    return dashboard.video_detail(sliced.videos, sliced.channels)


def top_tags(spark: SparkSession, root: str, s: Slice = DEFAULT_SLICE) -> DataFrame:
    return dashboard.top_tags(apply_slice(_stored(spark, root), s).video_tags)


def strategy_recommendation(spark: SparkSession, root: str, s: Slice = DEFAULT_SLICE) -> DataFrame:
    stored = _stored(spark, root)
    return dashboard.strategy_recommendation(
        apply_slice(stored, s.without("buckets")).videos, stored.videos, apply_slice(stored, s).videos)


def slicer_measures(spark: SparkSession, root: str, s: Slice = Slice()) -> DataFrame:
    """Headline measures of every slicer choice within ``s`` (default: everything)."""
    stored = _stored(spark, root)
    sliced = apply_slice(stored, s)
    return dashboard.slicer_measures(sliced.videos, stored.channels, sliced.comments)
