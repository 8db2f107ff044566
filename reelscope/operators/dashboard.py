"""Datasets behind the engagement dashboard, under a slicer selection.

A :class:`Slice` is the dashboard's selection: channel names, duration
buckets, a published-date range and sentiment labels. Filters flow from
parent to child (channels -> videos -> comments and tags), so a label
narrows comments only. Measures that ignore a slicer take the slice with
that field removed (:meth:`Slice.without`).

Single-row measures combine scalar subqueries (``DataFrame.scalar``): Spark
runs each small aggregate first and uses its value as a constant, so no
cross join or single-partition window over the videos is needed.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions import durations, numeric, times
from reelscope.operators.stored import StoredTables

D = T.DecimalType


@dataclass(frozen=True)
class Slice:
    """Slicer selection; ``None`` means no filter on that field."""

    channel_names: tuple[str, ...] | None = None
    buckets: tuple[str, ...] | None = None
    date_from: dt.date | None = None
    date_to: dt.date | None = None
    labels: tuple[str, ...] | None = None

    def without(self, *fields: str) -> "Slice":
        return dataclasses.replace(self, **{f: None for f in fields})


# The selection the dashboard opens with.
DEFAULT_SLICE = Slice(
    channel_names=None,
    buckets=("Short", "Medium", "Long"),
    date_from=dt.date(2026, 1, 1),
    date_to=dt.date(2026, 12, 31),
    labels=("Positive", "Neutral"),
)


def apply_slice(tables: StoredTables, s: Slice) -> StoredTables:
    """The stored tables narrowed by ``s``, parent to child."""
    channels = tables.channels
    videos = tables.videos
    if s.channel_names is not None:
        channels = channels.filter(F.col("channel_name").isin(list(s.channel_names)))
        videos = videos.join(channels.select("channel_id"), "channel_id", "left_semi")
    if s.buckets is not None:
        videos = videos.filter(F.col("duration_bucket").isin(list(s.buckets)))
    day = F.to_date("published_at")
    if s.date_from is not None:
        videos = videos.filter(day >= F.lit(s.date_from))
    if s.date_to is not None:
        videos = videos.filter(day <= F.lit(s.date_to))
    kept_ids = videos.select("video_id")
    comments = tables.comments.join(kept_ids, "video_id", "left_semi")
    if s.labels is not None:
        comments = comments.filter(F.col("sentiment_label").isin(list(s.labels)))
    tags = tables.video_tags.join(kept_ids, "video_id", "left_semi")
    return StoredTables(channels, videos, comments, tags)


def slice_counts(sliced: StoredTables) -> DataFrame:
    """Rows kept per table."""
    out = None
    for name, df in sliced.by_name().items():
        part = df.agg(F.count("*").alias("rows_kept")).select(F.lit(name).alias("table_name"), "rows_kept")
        out = part if out is None else out.unionByName(part)
    return out


def kpi_cards(videos: DataFrame) -> DataFrame:
    """The eight headline measures over the sliced videos (one row)."""
    views = F.col("views")
    vii_exact = F.when(views > 0, F.try_divide(
        (F.col("likes").cast(numeric.WIDE_INT) + F.col("comments_count").cast("bigint") * 3) * 100,
        views.cast(numeric.WIDE_INT)))
    return videos.agg(
        F.sum("views").cast("bigint").alias("total_views"),
        F.count("*").alias("total_videos"),
        numeric.mean_half_up("engagement_rate", 2, D(14, 2)).alias("avg_engagement_rate"),
        numeric.mean_half_up("vvi", 2, D(14, 2)).alias("avg_vvi"),
        numeric.mean_half_up("idr", 2, D(14, 2)).alias("avg_idr"),
        numeric.mean_half_up("avg_sentiment", 4, D(10, 4)).alias("avg_sentiment_score"),
        F.coalesce(F.try_divide(F.sum("views").cast("double"), F.count("*").cast("double")),
                   F.lit(0.0)).alias("views_per_video"),
        F.round(F.coalesce(F.sum(vii_exact), F.lit(0)), 2).try_cast(D(20, 2)).alias("total_virality_index"))


def _pct_text(part: Column, whole: Column) -> Column:
    pct = numeric.ratio_half_up(part * 100, whole, 1, D(5, 1))
    return F.when(whole > 0, F.concat(pct.cast("string"), F.lit("%")))


def sentiment_ratio(comments: DataFrame) -> DataFrame:
    """Positive share and per-label percentage text over the sliced comments."""
    label = F.col("sentiment_label")
    counts = comments.agg(F.count(label).alias("labelled"),
                          F.count_if(label == "Positive").alias("_pos"),
                          F.count_if(label == "Neutral").alias("_neu"),
                          F.count_if(label == "Negative").alias("_neg"))
    labelled = F.col("labelled")
    return counts.select(
        "labelled",
        F.coalesce(F.try_divide(F.col("_pos").cast("double"), labelled.cast("double")),
                   F.lit(0.0)).alias("sentiment_ratio"),
        _pct_text(F.col("_pos"), labelled).alias("positive_pct"),
        _pct_text(F.col("_neu"), labelled).alias("neutral_pct"),
        _pct_text(F.col("_neg"), labelled).alias("negative_pct"))


SLICERS = {"channel": "channel_name", "bucket": "duration_bucket", "month": "month_start"}


def slicer_measures(videos: DataFrame, channels: DataFrame, comments: DataFrame) -> DataFrame:
    """The headline measures for every choice of channel name, duration bucket and month.

    ``slicers`` names the slicers that are set; the others' columns are NULL.
    Videos are summed up once per finest choice, and only these sums are
    combined into the wider ones.
    """
    label = F.col("sentiment_label")
    per_video = (comments.filter(label.isNotNull()).groupBy("video_id")
                 .agg(F.count("*").alias("labelled"), F.count_if(label == "Positive").alias("positive")))
    means = {"engagement_rate": ("avg_engagement_rate", 2, D(14, 2)), "vvi": ("avg_vvi", 2, D(14, 2)),
             "idr": ("avg_idr", 2, D(14, 2)), "avg_sentiment": ("avg_sentiment_score", 4, D(10, 4))}
    sums = ["views", *means, "labelled", "positive"]
    finest = (videos.join(channels.select("channel_id", "channel_name"), "channel_id")
              .join(per_video, "video_id", "left")
              .withColumn("month_start", F.trunc(F.to_date("published_at"), "month"))
              .groupBy(*SLICERS.values())
              .agg(F.count("*").alias("videos"), *[F.sum(c).alias(c) for c in sums],
                   *[F.count(c).alias(f"{c}_n") for c in means]))
    chosen = [F.when(F.grouping(column) == 0, name) for name, column in SLICERS.items()]
    totals = (finest.cube(*SLICERS.values())
              .agg(F.concat_ws(",", *chosen).alias("slicers"),
                   *[F.sum(c).alias(c) for c in ["videos", *sums, *[f"{c}_n" for c in means]]])
              .filter(F.col("videos") > 0))
    return totals.select(
        "slicers", *SLICERS.values(), F.col("videos").alias("total_videos"), F.col("views").alias("total_views"),
        *[numeric.ratio_half_up(F.col(c), F.col(f"{c}_n"), scale, out).alias(name)
          for c, (name, scale, out) in means.items()],
        F.coalesce("labelled", F.lit(0)).cast("bigint").alias("labelled_comments"),
        F.coalesce(F.try_divide(F.col("positive").cast("double"), F.col("labelled").cast("double")),
                   F.lit(0.0)).alias("sentiment_ratio"))


def rolling_view_velocity(videos: DataFrame, days: int = 7) -> DataFrame:
    """Mean vvi of videos published within ``days`` up to the latest publication."""
    latest = videos.agg(F.max("published_at")).scalar()
    start = latest - F.expr(f"INTERVAL {int(days)} DAYS")
    window = videos.filter((F.col("published_at") >= start) & (F.col("published_at") <= latest))
    return window.agg(F.count("*").alias("videos_in_window"),
                      F.avg(F.col("vvi").cast("double")).alias("rolling_vvi")).select(
        latest.alias("latest_published_at"), "videos_in_window", "rolling_vvi")


def _unique_best(per_group: DataFrame, key: str, value: str, none: Column) -> Column:
    """Scalar: key of the single group holding the highest value, else ``none``."""
    best = per_group.agg(F.max(value)).scalar()
    holders = per_group.filter(F.col(value) == best)
    return holders.agg(F.when(F.count("*") == 1, F.first(key)).otherwise(none)).scalar()


def top_channel(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Channel with the highest 2-dp mean engagement; NULL on a tie."""
    per_channel = (videos.groupBy("channel_id")
                   .agg(numeric.mean_half_up("engagement_rate", 2, D(14, 2)).alias("m"))
                   .join(channels.select("channel_id", "channel_name"), "channel_id"))
    best = per_channel.agg(F.max("m")).scalar()
    return (per_channel.filter(F.col("m") == best)
            .agg(F.when(F.count("*") == 1, F.first("channel_name")).alias("top_channel"),
                 F.max("m").cast(D(14, 2)).alias("top_avg_engagement_rate")))


def duration_chart(videos: DataFrame) -> DataFrame:
    """Mean views and 2-dp mean engagement per bucket, Short to Extended."""
    return (videos.groupBy("duration_bucket")
            .agg(F.count("*").alias("videos"),
                 F.avg(F.col("views").cast("double")).alias("avg_views"),
                 numeric.mean_half_up("engagement_rate", 2, D(14, 2)).alias("avg_engagement_rate"))
            .withColumn("bucket_order", durations.bucket_order(F.col("duration_bucket")))
            .select("duration_bucket", "bucket_order", "videos", "avg_views", "avg_engagement_rate")
            .orderBy("bucket_order"))


def upload_heatmap(videos: DataFrame) -> DataFrame:
    """Weekday x hour cells with 2-dp mean engagement, Monday first."""
    ts = F.col("published_at")
    return (videos.groupBy(times.monday_first_order(ts).alias("day_order"), F.hour(ts).cast("int").alias("hour_of_day"))
            .agg(F.count("*").alias("videos"),
                 numeric.mean_half_up("engagement_rate", 2, D(14, 2)).alias("avg_engagement_rate"),
                 F.first(times.weekday_name(ts)).alias("day_of_week"))
            .select("day_of_week", "day_order", "hour_of_day", "videos", "avg_engagement_rate")
            .orderBy("day_order", "hour_of_day"))


def video_detail(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Per-video rows for the ranking table and scatter plot, with display flags."""
    channel_mean = videos.groupBy("channel_id").agg(numeric.exact_mean("vvi").alias("_mean_vvi"))
    return (videos.join(channels.select("channel_id", "channel_name"), "channel_id")
            .join(channel_mean, "channel_id")
            .select("video_id", "channel_name", "title",
                    F.substring("title", 1, 40).alias("short_title"),
                    "views", "engagement_rate", "vvi", "idr", "vii", "avg_sentiment",
                    "duration_bucket", "published_at",
                    (F.col("vvi") > F.col("_mean_vvi")).alias("vvi_above_channel"),
                    (F.col("idr") > 10).alias("idr_above_10"),
                    F.when(F.col("views") > 0, F.log10(F.col("views").cast("double"))).alias("log_views"))
            .orderBy(F.col("engagement_rate").desc(), "video_id"))


def top_tags(tags: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` tags on the most videos; ties by tag."""
    counts = tags.groupBy("tag").agg(F.count("*").alias("videos"))
    top = counts.orderBy(F.col("videos").desc(), "tag").limit(k)
    return (top.withColumn("rank_no", F.row_number().over(
        Window.orderBy(F.col("videos").desc(), "tag")).cast("int"))
        .select("rank_no", "tag", "videos").orderBy("rank_no"))


# Audience mood from the mean sentiment score: lower bound, wording.
MOODS = (("0.3", "highly positive"), ("0.05", "moderately positive"))
LOW_MOOD = "mixed or negative"


def strategy_recommendation(sliced_any_bucket: DataFrame, all_videos: DataFrame,
                            sliced_videos: DataFrame) -> DataFrame:
    """One sentence naming the best bucket, best weekday and audience mood."""
    per_bucket = (sliced_any_bucket.filter(F.col("duration_bucket").isNotNull())
                  .groupBy("duration_bucket").agg(numeric.exact_mean("engagement_rate").alias("m")))
    best_bucket = _unique_best(per_bucket, "duration_bucket", "m", F.lit(""))
    per_day = (all_videos.groupBy(times.weekday_name(F.col("published_at")).alias("day"))
               .agg(numeric.exact_mean("engagement_rate").alias("m")))
    best_day = _unique_best(per_day, "day", "m", F.lit(""))
    score = F.col("avg_sentiment_score")
    mood = F.when(score >= F.lit(MOODS[0][0]).cast(D(3, 2)), MOODS[0][1])
    for bound, words in MOODS[1:]:
        mood = mood.when(score >= F.lit(bound).cast(D(3, 2)), words)
    mood = mood.otherwise(LOW_MOOD)
    score_text = F.coalesce(F.round(score, 2).cast(D(10, 2)).cast("string"), F.lit(""))
    return (kpi_cards(sliced_videos)
            .select(F.coalesce(best_bucket, F.lit("")).alias("best_bucket"),
                    F.coalesce(best_day, F.lit("")).alias("best_day"),
                    mood.alias("mood"), score_text.alias("_score"))
            .select("best_bucket", "best_day", "mood",
                    F.concat(F.lit("Optimal format: "), F.col("best_bucket"),
                             F.lit(" videos. Best upload day: "), F.col("best_day"),
                             F.lit(". Audience sentiment is "), F.col("mood"),
                             F.lit(" (score: "), F.col("_score"), F.lit(").")).alias("recommendation")))
