"""The four stored tables as the state after loading every run in order.

Loading runs one after another with keyed upserts leaves, for every key, the
values of the latest run that loaded it, except for the parent reference
(a video's channel, a comment's video), which the first load fixes. That
state is computed here in one pass: one aggregation per table keyed on its
id, with ``min_by`` / ``max_by`` over ``run_id``, partially aggregated before
the shuffle (sort-based, since the latest values travel as one struct). The run-by-run, audit-gated loader that writes the
tables lives in :mod:`reelscope.operators.maintenance`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions import labels, numeric
from reelscope.functions.indicators import fit_stored_types
from reelscope.operators.extract import RunTables, extract_runs
from reelscope.schemas import SCORE, stored_columns
from reelscope.sources.landing import Landing


@dataclass(frozen=True)
class StoredTables:
    channels: DataFrame
    videos: DataFrame
    comments: DataFrame
    video_tags: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {"channels": self.channels, "videos": self.videos,
                "comments": self.comments, "video_tags": self.video_tags}


def _latest(df: DataFrame, key: str, first_cols: list[str], latest_cols: list[str]) -> DataFrame:
    """Per key: ``first_cols`` of the earliest run, ``latest_cols`` of the latest run."""
    aggs = [F.min_by(c, "run_id").alias(c) for c in first_cols]
    aggs.append(F.max_by(F.struct(*latest_cols), "run_id").alias("_latest"))
    return (df.groupBy(key).agg(*aggs)
            .select(key, *first_cols, *[F.col(f"_latest.{c}").alias(c) for c in latest_cols]))


def current_channels(runs: RunTables) -> DataFrame:
    latest = _latest(runs.channels.withColumn("updated_at", F.col("fetched_at")), "channel_id", [],
                     ["channel_name", "subscribers", "total_views", "video_count", "updated_at"])
    return latest.select(*stored_columns("channels"))


def current_comments_state(runs: RunTables, comment_scores: DataFrame) -> DataFrame:
    """Stored comments plus ``updated_at`` and ``scored_at`` of the kept score.

    A comment item without an id cannot be keyed and is not loaded.
    """
    loaded = runs.comments.filter(F.col("comment_id").isNotNull())
    latest = _latest(loaded, "comment_id", ["video_id"],
                     ["comment_text", "comment_likes", "published_at", "updated_at"])
    scores = comment_scores.select("comment_id", "sentiment_compound", "scored_at")
    return (latest.join(scores, "comment_id", "left")
            .withColumn("sentiment_compound", F.col("sentiment_compound").cast(SCORE))
            .withColumn("sentiment_label", labels.sentiment_label(F.col("sentiment_compound"))))


def video_sentiment(comments: DataFrame) -> DataFrame:
    """Per video with a scored comment: count and exact mean score (4 dp, half up)."""
    scored = comments.filter(F.col("sentiment_compound").isNotNull())
    return (scored.groupBy("video_id")
            .agg(F.count("*").alias("scored_comments"),
                 numeric.mean_half_up("sentiment_compound", 4, SCORE).alias("avg_sentiment")))


def current_videos(runs: RunTables, comments: DataFrame) -> DataFrame:
    latest = _latest(runs.videos, "video_id", ["channel_id"],
                     ["title", "published_at", "duration_seconds", "duration_bucket", "views",
                      "likes", "comments_count", "engagement_rate", "idr", "vii", "vvi"])
    sentiment = video_sentiment(comments).select("video_id", "avg_sentiment")
    return latest.join(sentiment, "video_id", "left").select(*stored_columns("videos"))


def current_tags(runs: RunTables) -> DataFrame:
    return runs.video_tags.select("video_id", "tag").dropDuplicates(["video_id", "tag"])


@dataclass(frozen=True)
class CurrentState:
    """Stored tables plus the comment columns some reports need.

    ``runs`` holds the per-run extract the tables were built from, when asked for.
    """

    runs: RunTables | None
    stored: StoredTables
    comments_state: DataFrame


def build_current(landing: Landing) -> CurrentState:
    runs = extract_runs(landing)
    comments_state = current_comments_state(runs, landing.comment_scores)
    comments = comments_state.select(*stored_columns("comments"))
    stored = StoredTables(
        channels=current_channels(runs),
        videos=fit_stored_types(current_videos(runs, comments)),
        comments=comments,
        video_tags=current_tags(runs),
    )
    return CurrentState(runs, stored, comments_state)

