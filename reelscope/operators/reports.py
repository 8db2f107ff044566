"""Analytic reports over the stored tables.

Every report is a ``DataFrame -> DataFrame`` function over the stored
tables (:class:`reelscope.operators.stored.StoredTables`). Means are exact
decimal ``sum / count`` rounded half away from zero; per-channel windows are
bounded by the per-run upload cap, and the one global ordering (sentiment
quartiles) is assembled from counts instead of a single-partition window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions import numeric, tiles, times
from reelscope.functions.text import word_token, words

D = T.DecimalType

# Quartile tier names, best first.
PERFORMANCE_TIERS = ("Top Performer", "Above Average", "Below Average", "Underperformer")
SENTIMENT_TIERS = ("Q1 — Most Positive", "Q2 — Positive", "Q3 — Neutral/Mixed", "Q4 — Most Negative")

# Report labels of the duration buckets, padded to line up.
BUCKET_LABELS = {
    "Short": "1. Short    (<3 min)",
    "Medium": "2. Medium   (3-10 min)",
    "Long": "3. Long     (10-20 min)",
    "Extended": "4. Extended (>20 min)",
}

LIFECYCLE_AS_OF = dt.date(2027, 1, 1)


def _pick(values, index_col):
    """``values[index_col - 1]`` for a 1-based integer column."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index_col)


# ---------------------------------------------------------------- rankings

def channel_benchmark(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Rank each video in its channel by engagement and velocity; quartile tier."""
    by_er = Window.partitionBy("channel_id").orderBy(F.col("engagement_rate").desc())
    by_vvi = Window.partitionBy("channel_id").orderBy(F.col("vvi").desc())
    by_er_id = Window.partitionBy("channel_id").orderBy(F.col("engagement_rate").desc(), "video_id")
    joined = videos.join(channels.select("channel_id", "channel_name"), "channel_id")
    return joined.select(
        "video_id", "channel_name", "title",
        F.to_date("published_at").alias("published_date"),
        "duration_bucket", "views", "engagement_rate", "vvi",
        F.col("avg_sentiment").alias("sentiment"),
        F.rank().over(by_er).cast("int").alias("er_rank"),
        F.rank().over(by_vvi).cast("int").alias("vvi_rank"),
        _pick(PERFORMANCE_TIERS, F.ntile(4).over(by_er_id)).alias("performance_tier"))


def duration_matrix(videos: DataFrame) -> DataFrame:
    """Mean indicators and engagement spread per duration bucket, ranked."""
    per_bucket = (videos.filter(F.col("duration_bucket").isNotNull())
                  .groupBy("duration_bucket")
                  .agg(F.count("*").alias("video_count"),
                       numeric.int_mean_half_up("views", 0, D(20, 0)).alias("avg_views"),
                       numeric.mean_half_up("engagement_rate", 4, D(14, 4)).alias("avg_engagement_rate"),
                       numeric.mean_half_up("idr", 4, D(14, 4)).alias("avg_idr"),
                       numeric.mean_half_up("vii", 4, D(14, 4)).alias("avg_vii"),
                       numeric.mean_half_up("vvi", 2, D(14, 2)).alias("avg_vvi"),
                       numeric.mean_half_up("avg_sentiment", 4, D(10, 4)).alias("avg_sentiment"),
                       numeric.sample_stddev("engagement_rate", 4, D(14, 4)).alias("er_stddev")))
    # At most four rows: the unpartitioned windows rank a tiny aggregate.
    labels = F.create_map(*[F.lit(x) for kv in BUCKET_LABELS.items() for x in kv])
    return per_bucket.select(
        labels[F.col("duration_bucket")].alias("duration_bucket"),
        "video_count", "avg_views", "avg_engagement_rate", "avg_idr", "avg_vii", "avg_vvi",
        "avg_sentiment", "er_stddev",
        F.rank().over(Window.orderBy(F.col("avg_engagement_rate").desc())).cast("int").alias("engagement_rank"),
        F.rank().over(Window.orderBy(F.col("avg_views").desc())).cast("int").alias("views_rank"))


def sentiment_quartiles(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Indicator summary per global quartile of video sentiment."""
    scored = (videos.join(channels.select("channel_id"), "channel_id", "left_semi")
              .filter(F.col("avg_sentiment").isNotNull()))
    tiled = tiles.ntile_by_key_desc(scored, 4, "avg_sentiment", "video_id", out="quartile")
    return (tiled.groupBy("quartile")
            .agg(F.count("*").alias("video_count"),
                 F.min("avg_sentiment").alias("min_sentiment"),
                 F.max("avg_sentiment").alias("max_sentiment"),
                 numeric.mean_half_up("avg_sentiment", 4, D(10, 4)).alias("avg_sentiment"),
                 numeric.mean_half_up("vii", 4, D(14, 4)).alias("avg_vii"),
                 numeric.mean_half_up("engagement_rate", 4, D(14, 4)).alias("avg_engagement_rate"),
                 numeric.int_mean_half_up("views", 0, D(20, 0)).alias("avg_views"),
                 numeric.mean_half_up("idr", 4, D(14, 4)).alias("avg_idr"))
            .select(_pick(SENTIMENT_TIERS, F.col("quartile")).alias("sentiment_tier"),
                    "video_count", "min_sentiment", "max_sentiment", "avg_sentiment", "avg_vii",
                    "avg_engagement_rate", "avg_views", "avg_idr"))


def _slots(videos: DataFrame) -> DataFrame:
    ts = F.col("published_at")
    return videos.withColumns({"_dow": times.weekday_index(ts), "hour_of_day": F.hour(ts).cast("int")})


def publishing_windows(videos: DataFrame, channels: DataFrame, top: int = 20,
                       peak_share: float = 0.20, min_videos: int = 2) -> DataFrame:
    """Best weekday x hour slots by median engagement, with peak windows flagged."""
    pooled = _slots(videos.join(channels.select("channel_id"), "channel_id", "left_semi"))
    # Videos are counted per slot and rate, and the median is read off the running
    # counts: a slot's window holds its distinct rates, not its videos.
    slot, rate = ["_dow", "hour_of_day"], F.col("engagement_rate")
    counts = (pooled.groupBy(*slot, "engagement_rate")
              .agg(F.count("*").alias("_n"), F.count(rate).alias("_rated"), F.sum("views").alias("_views"),
                   F.sum("vvi").alias("_vvi"), F.count("vvi").alias("_vvi_n"))
              .withColumns({"_up_to": F.sum("_rated").over(Window.partitionBy(*slot).orderBy("engagement_rate")),
                            "_all": F.sum("_rated").over(Window.partitionBy(*slot))}))
    middle = [F.min(F.when((F.col("_rated") > 0) & reached, rate))
              for reached in (F.col("_up_to") * 2 >= F.col("_all"), F.col("_up_to") * 2 > F.col("_all"))]
    slots = (counts.groupBy(*slot)
             .agg(F.sum("_n").alias("videos_uploaded"),
                  F.round((middle[0] + middle[1]) / 2, 4).cast(D(14, 4)).alias("median_engagement_rate"),
                  numeric.ratio_half_up(F.sum(rate * F.col("_rated")), F.sum("_rated"), 4, D(14, 4))
                  .alias("avg_engagement_rate"),
                  numeric.ratio_half_up(F.sum("_views"), F.sum("_n"), 0, D(20, 0)).alias("avg_views"),
                  numeric.ratio_half_up(F.sum("_vvi"), F.sum("_vvi_n"), 2, D(14, 2)).alias("avg_vvi"))
             .filter(F.col("videos_uploaded") >= min_videos))
    # At most 168 slots: ranking them in one window is bounded by the calendar.
    by_median = Window.orderBy(F.col("median_engagement_rate").desc())
    ranked = slots.withColumn(
        "window_type",
        F.when(F.percent_rank().over(by_median) <= peak_share, "Peak Window").otherwise("Standard"))
    return (ranked.orderBy(F.col("median_engagement_rate").desc(), "_dow", "hour_of_day")
            .limit(top)
            .select(_pick(times.WEEKDAYS, F.col("_dow") + 1).alias("day_of_week"), "hour_of_day",
                    F.concat(F.lpad(F.col("hour_of_day").cast("string"), 2, "0"), F.lit(":00")).alias("time_slot"),
                    "videos_uploaded", "median_engagement_rate", "avg_engagement_rate",
                    "avg_views", "avg_vvi", "window_type"))


def content_lifecycle(videos: DataFrame, channels: DataFrame,
                      as_of: dt.date = LIFECYCLE_AS_OF) -> DataFrame:
    """Life stage of each video from its velocity against its channel's baseline."""
    baseline = (videos.groupBy("channel_id")
                .agg(numeric.mean_half_up("vvi", 2, D(12, 2)).alias("channel_avg_vvi"),
                     numeric.sample_stddev("vvi", 2, D(12, 2)).alias("_std")))
    vvi, avg, std = F.col("vvi"), F.col("channel_avg_vvi"), F.col("_std")
    days_old = F.datediff(F.lit(as_of), F.to_date("published_at")).cast("int")
    lifecycle = (F.when((F.col("days_old") >= 30) & (vvi >= avg), "Evergreen")
                 .when((F.col("days_old") < 30) & (vvi > avg * F.lit(1.5).cast(D(2, 1))), "Viral Spike")
                 .when((F.col("days_old") >= 30) & (vvi < avg * F.lit(0.5).cast(D(2, 1))), "Decaying")
                 .when(F.col("days_old") < 30, "Recent Upload")
                 .otherwise("Stable"))
    zscore = F.when(std.isNull() | (std == 0), F.lit(0)).otherwise(
        F.round(F.try_divide(vvi - avg, std), 2))
    out = (videos.join(channels.select("channel_id", "channel_name"), "channel_id")
           .join(baseline, "channel_id")
           .withColumn("days_old", days_old)
           .select("video_id", "channel_name", "title",
                   F.to_date("published_at").alias("published_date"), "days_old",
                   "duration_bucket", "views", "vvi", "channel_avg_vvi",
                   (vvi - avg).cast(D(12, 2)).alias("vvi_vs_baseline"),
                   zscore.cast(D(12, 2)).alias("vvi_zscore"),
                   "avg_sentiment", lifecycle.alias("content_lifecycle")))
    first = (F.when(F.col("content_lifecycle") == "Evergreen", 1)
             .when(F.col("content_lifecycle") == "Viral Spike", 2).otherwise(3))
    return out.orderBy(first, F.col("vvi_vs_baseline").desc(), "video_id")


# ---------------------------------------------------------------- channels and tags

def channel_scorecard(channels: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Audience, output, engagement, sentiment and positive share per channel."""
    per_video = (comments.filter(F.col("sentiment_label").isNotNull())
                 .groupBy("video_id")
                 .agg(F.count("*").alias("_labelled"),
                      F.count_if(F.col("sentiment_label") == "Positive").alias("_positive")))
    per_channel = (videos.join(per_video, "video_id", "left")
                   .groupBy("channel_id")
                   .agg(F.count("*").alias("videos"),
                        F.sum("views").alias("total_views"),
                        numeric.mean_half_up("engagement_rate", 4, D(14, 4)).alias("avg_engagement_rate"),
                        numeric.mean_half_up("avg_sentiment", 4, D(10, 4)).alias("avg_sentiment"),
                        F.coalesce(F.sum("_labelled"), F.lit(0)).alias("labelled_comments"),
                        F.coalesce(F.sum("_positive"), F.lit(0)).alias("_positive")))
    return (channels.select("channel_id", "channel_name", "subscribers")
            .join(per_channel, "channel_id", "left")
            .select("channel_id", "channel_name", "subscribers",
                    F.coalesce("videos", F.lit(0)).cast("bigint").alias("videos"),
                    F.coalesce("total_views", F.lit(0)).cast("bigint").alias("total_views"),
                    "avg_engagement_rate", "avg_sentiment",
                    F.coalesce("labelled_comments", F.lit(0)).cast("bigint").alias("labelled_comments"),
                    numeric.ratio_half_up(F.col("_positive"), F.col("labelled_comments"), 4, D(6, 4))
                    .alias("positive_share")))


def competitor_benchmark(videos: DataFrame) -> DataFrame:
    """Each channel against all others in each duration bucket.

    Rivals' means weigh every video alike: they are the bucket's totals less
    the channel's own. Ranks come from how many channels have each mean, so no
    task sorts all channels of a bucket.
    """
    own = (videos.groupBy("channel_id", "duration_bucket")
           .agg(F.count("*").alias("videos"),
                *[F.sum(c).alias(f"_{c}") for c in ("engagement_rate", "vvi")],
                *[F.count(c).alias(f"_{c}_n") for c in ("engagement_rate", "vvi")],
                numeric.mean_half_up("engagement_rate", 4, D(14, 4)).alias("avg_engagement_rate"),
                numeric.mean_half_up("vvi", 2, D(14, 2)).alias("avg_vvi")))
    parts = ["_engagement_rate", "_vvi", "_engagement_rate_n", "_vvi_n"]
    bucket = own.groupBy("duration_bucket").agg(F.count("*").alias("_channels"),
                                                *[F.sum(c).alias(f"_all{c}") for c in parts])
    better = (Window.partitionBy("duration_bucket").orderBy(F.col("avg_engagement_rate").desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (own.groupBy("duration_bucket", "avg_engagement_rate").agg(F.count("*").alias("_n"))
             .select("duration_bucket", F.col("avg_engagement_rate").alias("_mean"),
                     (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).cast("int").alias("engagement_rank")))

    def rivals(c: str, scale: int) -> Column:
        return numeric.ratio_half_up(F.coalesce(f"_all_{c}", F.lit(0)) - F.coalesce(f"_{c}", F.lit(0)),
                                     F.col(f"_all_{c}_n") - F.col(f"_{c}_n"), scale, D(14, scale))

    return (own.join(bucket, "duration_bucket")
            .join(ranks.withColumnRenamed("duration_bucket", "_bucket"),
                  (F.col("duration_bucket") == F.col("_bucket")) & F.col("avg_engagement_rate").eqNullSafe(F.col("_mean")))
            .withColumns({"rivals_engagement_rate": rivals("engagement_rate", 4), "rivals_vvi": rivals("vvi", 2)})
            .select("channel_id", "duration_bucket", "videos", "avg_engagement_rate", "avg_vvi",
                    (F.col("_channels") - 1).alias("rivals"), "rivals_engagement_rate", "rivals_vvi",
                    (F.col("avg_engagement_rate") - F.col("rivals_engagement_rate")).cast(D(14, 4))
                    .alias("engagement_gap"), "engagement_rank"))


def tag_performance(tags: DataFrame, videos: DataFrame, min_videos: int = 2) -> DataFrame:
    """Reach and engagement of the videos carrying each tag."""
    return (tags.join(videos.select("video_id", "views", "engagement_rate", "vvi"), "video_id")
            .groupBy("tag")
            .agg(F.count("*").alias("videos"),
                 F.sum("views").alias("total_views"),
                 numeric.mean_half_up("engagement_rate", 4, D(14, 4)).alias("avg_engagement_rate"),
                 numeric.mean_half_up("vvi", 2, D(14, 2)).alias("avg_vvi"))
            .filter(F.col("videos") >= min_videos))


def channel_upload_cadence(videos: DataFrame) -> DataFrame:
    """Uploads, views and mean engagement per channel and calendar month."""
    return (videos.withColumn("month_start", F.trunc(F.to_date("published_at"), "month"))
            .groupBy("channel_id", "month_start")
            .agg(F.count("*").alias("uploads"),
                 F.sum("views").alias("total_views"),
                 numeric.mean_half_up("engagement_rate", 4, D(14, 4)).alias("avg_engagement_rate")))


def comment_coverage(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Share of each video's comment counter held in stored comments."""
    stored = comments.groupBy("video_id").agg(F.count("*").alias("stored_comments"))
    return (videos.select("video_id", "comments_count").join(stored, "video_id", "left")
            .select("video_id", "comments_count",
                    F.coalesce("stored_comments", F.lit(0)).cast("bigint").alias("stored_comments"),
                    numeric.ratio_half_up(F.coalesce("stored_comments", F.lit(0)),
                                          F.col("comments_count"), 4, D(12, 4)).alias("coverage")))


def comment_response_curve(comments: DataFrame, video_runs: DataFrame) -> DataFrame:
    """Comments per day since publication of each video, with the share reached so far.

    ``comments`` are delivered comments of all runs (a comment counts once, at
    its earliest time) and ``video_runs`` the videos of all runs, whose latest
    publication time holds. Day 0 is the first 24 hours; comments from before
    the publication have negative days.
    """
    day = 86_400_000_000
    published = video_runs.groupBy("video_id").agg(F.max_by("published_at", "run_id").alias("_published"))
    posted = (comments.filter(F.col("comment_id").isNotNull() & F.col("published_at").isNotNull())
              .groupBy("video_id", "comment_id").agg(F.min("published_at").alias("_posted")))
    age = F.unix_micros("_posted") - F.unix_micros("_published")
    days = (posted.join(published, "video_id")
            .withColumn("day_no", ((age - F.pmod(age, F.lit(day))) / day).cast("int"))
            .groupBy("video_id", "day_no").agg(F.count("*").alias("comments")))
    video = Window.partitionBy("video_id")  # a row for each day
    so_far = F.sum("comments").over(video.orderBy("day_no").rowsBetween(Window.unboundedPreceding, 0))
    return (days.withColumns({"cumulative_comments": so_far, "_all": F.sum("comments").over(video)})
            .select("video_id", "day_no", "comments", "cumulative_comments",
                    numeric.ratio_half_up(F.col("cumulative_comments"), F.col("_all"), 4, D(5, 4))
                    .alias("cumulative_share")))


# ---------------------------------------------------------------- sentiment reports

def video_sentiment_report(comments: DataFrame) -> DataFrame:
    """Scored comment count and exact mean score per video with any score."""
    scored = comments.filter(F.col("sentiment_compound").isNotNull())
    return (scored.groupBy("video_id")
            .agg(F.count("*").alias("scored_comments"),
                 numeric.mean_half_up("sentiment_compound", 4, D(6, 4)).alias("avg_sentiment")))


def sentiment_distribution(comments: DataFrame) -> DataFrame:
    """Count and share of labelled comments per label, largest first."""
    per_label = (comments.filter(F.col("sentiment_label").isNotNull())
                 .groupBy("sentiment_label").agg(F.count("*").alias("comment_count")))
    # Three labels at most: the grand total is a window over a tiny aggregate.
    total = F.sum("comment_count").over(Window.partitionBy())
    return (per_label.withColumn("pct", numeric.ratio_half_up(F.col("comment_count") * 100, total, 2, D(5, 2)))
            .orderBy(F.col("comment_count").desc(), "sentiment_label"))


def top_positive_videos(videos: DataFrame, channels: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` videos with the highest mean comment sentiment."""
    top = (videos.filter(F.col("avg_sentiment").isNotNull())
           .orderBy(F.col("avg_sentiment").desc(), "video_id").limit(k))
    ranked = top.withColumn("rank_no", F.row_number().over(
        Window.orderBy(F.col("avg_sentiment").desc(), "video_id")).cast("int"))
    return (ranked.join(channels.select("channel_id", "channel_name"), "channel_id", "left")
            .select("rank_no", "video_id", "title", "channel_name", "avg_sentiment")
            .orderBy("rank_no"))


def dataset_summary(channels: DataFrame, videos: DataFrame, comments: DataFrame,
                    tags: DataFrame) -> DataFrame:
    """Row counts of the stored tables and the number of videos with a sentiment."""
    def count_of(df: DataFrame, metric: str, cond=None) -> DataFrame:
        agg = F.count("*") if cond is None else F.count_if(cond)
        return df.agg(agg.cast("bigint").alias("value")).select(F.lit(metric).alias("metric"), "value")
    return (count_of(channels, "channels")
            .unionByName(count_of(videos, "videos"))
            .unionByName(count_of(comments, "comments"))
            .unionByName(count_of(tags, "video_tags"))
            .unionByName(count_of(videos, "videos_with_sentiment", F.col("avg_sentiment").isNotNull())))


def pending_comments(comments: DataFrame, comment_scores: DataFrame) -> DataFrame:
    """Stored comments with no score whose text is neither NULL nor ''."""
    return (comments.filter(F.col("comment_text").isNotNull() & (F.col("comment_text") != ""))
            .join(comment_scores.select("comment_id"), "comment_id", "left_anti")
            .select("comment_id", "video_id", "comment_text"))


def refresh_report(videos: DataFrame, channels: DataFrame, comments: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per stored video: its comments by where their score comes from, and its mean sentiment.

    ``earlier`` holds the scores that were landed; all other scores are new.
    """
    marked = comments.join(earlier.select("comment_id", F.lit(True).alias("_earlier")), "comment_id", "left")
    known, scored = F.col("_earlier").isNotNull(), F.col("sentiment_compound").isNotNull()
    counts = {"stored_comments": F.count("*"), "earlier_scores": F.count_if(known),
              "new_scores": F.count_if(scored & ~known), "unscored": F.count_if(~scored)}
    per_video = marked.groupBy("video_id").agg(*[c.alias(name) for name, c in counts.items()])
    return (videos.join(channels.select("channel_id", "channel_name"), "channel_id", "left")
            .join(per_video, "video_id", "left")
            .select("video_id", "channel_name",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], "avg_sentiment"))


def stale_scores(comments_state: DataFrame) -> DataFrame:
    """Scored comments edited after they were scored."""
    return (comments_state
            .filter(F.col("scored_at").isNotNull() & (F.col("scored_at") < F.col("updated_at")))
            .select("comment_id", "video_id", "scored_at", "updated_at", "sentiment_compound"))


def scoring_backlog(comments: DataFrame, comment_scores: DataFrame) -> DataFrame:
    """Per video: comments waiting for a score, the oldest of them, and scored ones."""
    asked = comments.select("comment_id", "video_id", "published_at", "sentiment_compound",
                            (F.col("comment_text") != "").alias("_text"))  # no texts in the shuffle
    marked = asked.join(comment_scores.select("comment_id", F.lit(True).alias("_scored")), "comment_id", "left")
    pending = F.col("_scored").isNull() & F.col("_text")
    return (marked.groupBy("video_id")
            .agg(F.count_if(pending).alias("pending"),
                 F.min(F.when(pending, F.col("published_at"))).alias("oldest_pending_at"),
                 F.count_if(F.col("sentiment_compound").isNotNull()).alias("scored"))
            .filter(F.col("pending") > 0))


def daily_sentiment_trend(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Per channel and posting day: label counts and mean score of scored comments."""
    scored = comments.filter(F.col("sentiment_compound").isNotNull())
    label = F.col("sentiment_label")
    return (scored.join(videos.select("video_id", "channel_id"), "video_id")
            .withColumn("comment_date", F.to_date("published_at"))
            .groupBy("channel_id", "comment_date")
            .agg(F.count("*").alias("scored"),
                 F.count_if(label == "Positive").alias("positive"),
                 F.count_if(label == "Neutral").alias("neutral"),
                 F.count_if(label == "Negative").alias("negative"),
                 numeric.mean_half_up("sentiment_compound", 4, D(10, 4)).alias("mean_score")))


def lexicon_coverage(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """How many comments and words match each lexicon token.

    Words are exploded next to their comment (no shuffle), matched to the
    lexicon by a join Spark plans from the lexicon's size, and counted
    per token with partial aggregation before the shuffle.
    """
    tokens = (comments.select("comment_id", F.explode(words(F.col("comment_text"))).alias("w"))
              .select("comment_id", word_token(F.col("w")).alias("token"))
              .filter(F.col("token") != ""))
    hits = (tokens.join(lexicon.select("token"), "token")
            .groupBy("token")
            .agg(F.count_distinct("comment_id").alias("comments"), F.count("*").alias("occurrences")))
    return (lexicon.select("token").join(hits, "token", "left")
            .select("token", F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
                    F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences")))

