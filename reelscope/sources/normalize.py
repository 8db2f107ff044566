"""Flatten landed API items into typed, per-run rows.

Each function takes the landed DataFrame and returns one row per item and
run. Exact copies in the landing (retried or re-copied files) collapse on the
record set's key. Per-parent caps (100 uploads per channel, 200 comments per
video) are ``dense_rank <= n`` filters: Catalyst turns them into a partial
top-n before the shuffle, so a channel or video holding a large share of all
rows sends at most ``n`` rows per map task instead of all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions import durations, indicators, text, times

UPLOADS_PER_CHANNEL = 100
COMMENTS_PER_VIDEO = 200

DIGITS = r"^[0-9]+\z"
COUNTER_TYPES = ("bigint", "bigint", "int")  # of a video's views, likes and comments


def _counter(s: Column, dtype: str = "bigint") -> Column:
    """API counter string as an integer; NULL gives 0."""
    return F.coalesce(s.try_cast(dtype), F.lit(0).cast(dtype))


# ---------------------------------------------------------------- channels

def channel_rows(channel_items: DataFrame) -> DataFrame:
    """Normalised channel rows plus whether the subscriber count was shown."""
    st = F.col("statistics")
    return (channel_items
            .select(F.col("id").alias("channel_id"), "run_id",
                    F.col("snippet.title").alias("channel_name"),
                    _counter(st.subscriberCount).alias("subscribers"),
                    _counter(st.viewCount).alias("total_views"),
                    _counter(st.videoCount, "int").alias("video_count"),
                    F.col("contentDetails.relatedPlaylists.uploads").alias("uploads_playlist_id"),
                    "fetched_at",
                    st.subscriberCount.isNotNull().alias("subscribers_shown"))
            .dropDuplicates(["channel_id", "run_id"]))


def normalize_channels(channel_items: DataFrame) -> DataFrame:
    """One typed row per (channel, run); missing counters are 0."""
    return channel_rows(channel_items).drop("subscribers_shown")


# ---------------------------------------------------------------- uploads

def select_uploads(channel_items: DataFrame, playlist_items: DataFrame,
                   n: int = UPLOADS_PER_CHANNEL) -> DataFrame:
    """Each channel's first ``n`` uploads per run, in listing order."""
    order = Window.partitionBy("playlist_id", "run_id").orderBy("page_no", "item_no")
    listed = (playlist_items
              .select("playlist_id", "run_id", "page_no", "item_no",
                      F.col("contentDetails.videoId").alias("video_id"))
              .withColumn("position", F.dense_rank().over(order))
              .filter(F.col("position") <= n)
              .dropDuplicates(["playlist_id", "run_id", "page_no", "item_no"]))
    channels = (channel_items
                .select(F.col("id").alias("channel_id"), "run_id",
                        F.col("contentDetails.relatedPlaylists.uploads").alias("playlist_id"))
                .dropDuplicates(["channel_id", "run_id"]))
    return (channels.join(listed, ["playlist_id", "run_id"])
            .select("channel_id", "run_id", F.col("position").cast("int"), "video_id"))


# ---------------------------------------------------------------- videos

def _failure(no_snippet: Column, title: Column, published: Column, counters: list[Column]) -> Column:
    bad_counter = F.lit(False)
    for c, dtype in zip(counters, COUNTER_TYPES, strict=True):
        bad_counter = bad_counter | (c.isNotNull() & (~c.rlike(DIGITS) | c.try_cast(dtype).isNull()))
    return (F.when(no_snippet, "no_snippet")
            .when(title.isNull(), "no_title")
            .when(published.isNull(), "no_published_at")
            .when(~times.is_instant(published), "bad_published_at")
            .when(bad_counter, "bad_counter"))


def video_failure() -> Column:
    """First failed load check of a landed video item, NULL when it passes.

    A counter must be a string of digits and fit its stored type.
    """
    sn, st = F.col("snippet"), F.col("statistics")
    return _failure(sn.isNull(), sn.title, sn.publishedAt,
                    [st.viewCount, st.likeCount, st.commentCount])


def _indicators(df: DataFrame) -> DataFrame:
    """Add the duration bucket and the four engagement indicators (as of the fetch)."""
    views, likes, comments = F.col("views"), F.col("likes"), F.col("comments_count")
    return df.withColumns({
        "duration_bucket": durations.duration_bucket(F.col("duration_seconds")),
        "engagement_rate": indicators.engagement_rate(likes, comments, views),
        "idr": indicators.interaction_depth(comments, likes),
        "vii": indicators.virality_index(likes, comments, views),
        "vvi": indicators.view_velocity(views, F.col("published_at"), F.col("fetched_at")),
    })


VIDEO_COLUMNS = ["video_id", "channel_id", "run_id", "title", "published_at", "fetched_at",
                 "duration_seconds", "duration_bucket", "views", "likes", "comments_count",
                 "engagement_rate", "idr", "vii", "vvi", "tags"]


def normalize_videos(video_items: DataFrame, drop_copies: bool = True, exact: bool = False) -> DataFrame:
    """Typed video rows per (video, run) with duration and indicators.

    Items failing a load check (see :func:`video_failure`) are left out; they
    are reported by the quarantine job. ``drop_copies=False`` keeps landed
    copies, for consumers that collapse rows by key themselves (streams). An
    indicator too large for its stored type is NULL, or kept with ``exact``.
    """
    sn, st = F.col("snippet"), F.col("statistics")
    # Copies are identical, so they are removed on the raw fields this job
    # uses (no descriptions in the shuffle); checks and parsing run after the
    # shuffle, spread over all its partitions.
    raw = video_items.select(
        F.col("id").alias("video_id"), "channel_id", "run_id", "fetched_at",
        sn.isNull().alias("_no_snippet"), sn.title.alias("title"), sn.publishedAt.alias("_published"),
        sn.tags.alias("tags"), F.col("contentDetails.duration").alias("_duration"),
        st.viewCount.alias("_views"), st.likeCount.alias("_likes"), st.commentCount.alias("_comments"))
    if drop_copies:
        raw = raw.dropDuplicates(["video_id", "run_id"])
    counters = [F.col("_views"), F.col("_likes"), F.col("_comments")]
    base = (raw
            .filter(_failure(F.col("_no_snippet"), F.col("title"), F.col("_published"), counters).isNull())
            .select("video_id", "channel_id", "run_id", "title",
                    times.parse_instant(F.col("_published")).alias("published_at"),
                    "fetched_at",
                    durations.duration_seconds(F.col("_duration")).alias("duration_seconds"),
                    _counter(F.col("_views")).alias("views"),
                    _counter(F.col("_likes")).alias("likes"),
                    _counter(F.col("_comments"), "int").alias("comments_count"),
                    "tags"))
    videos = _indicators(base).select(*VIDEO_COLUMNS)
    return videos if exact else indicators.fit_stored_types(videos)


# ---------------------------------------------------------------- comments

COMMENT_COLUMNS = ["comment_id", "video_id", "run_id", "comment_text", "comment_likes",
                   "published_at", "updated_at"]


def comment_rows(comment_items: DataFrame) -> DataFrame:
    """Every delivered comment item as a typed row, without the per-video cap.

    Failed pages carry no item and are dropped; copies are not removed here.
    """
    top = F.col("snippet.topLevelComment.snippet")
    return (comment_items
            .filter(F.col("error").isNull())
            .select(F.col("id").alias("comment_id"), "video_id", "run_id", "page_no", "item_no",
                    F.coalesce(top.textOriginal, F.lit("")).alias("comment_text"),
                    F.coalesce(top.likeCount.try_cast("int"), F.lit(0)).alias("comment_likes"),
                    times.parse_instant(top.publishedAt).alias("published_at"),
                    times.parse_instant(top.updatedAt).alias("updated_at"),
                    top.authorDisplayName.alias("author")))


def normalize_comments(comment_items: DataFrame, n: int = COMMENTS_PER_VIDEO) -> DataFrame:
    """Top-level comments: the first ``n`` per (video, run) in relevance order."""
    order = Window.partitionBy("video_id", "run_id").orderBy("page_no", "item_no")
    return (comment_rows(comment_items)
            .withColumn("place", F.dense_rank().over(order))
            .filter(F.col("place") <= n)
            .dropDuplicates(["video_id", "run_id", "page_no", "item_no"])
            .select(*COMMENT_COLUMNS))


# ---------------------------------------------------------------- tags

def explode_tags(videos: DataFrame) -> DataFrame:
    """One row per distinct (video, stripped lower-cased tag).

    ``videos`` is :func:`normalize_videos` output (any runs). A NULL tag list
    gives no rows; a tag that strips to nothing stays as ''.
    """
    return (videos
            .select("video_id", F.explode("tags").alias("tag"))
            .filter(F.col("tag").isNotNull())
            .select("video_id", text.normalize_tag(F.col("tag")).alias("tag"))
            .dropDuplicates(["video_id", "tag"]))
