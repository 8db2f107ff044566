"""Per-run extraction: landed records -> the four tables of each run.

All runs are extracted in one plan, with ``run_id`` as a column, instead of a
driver loop over runs; asking for some runs filters ``run_id`` and the filter
reaches every Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions import text
from reelscope.sources import normalize
from reelscope.sources.landing import Landing

TABLES = ("channels", "videos", "comments", "video_tags")


@dataclass(frozen=True)
class RunTables:
    """The four extracted tables, each with a ``run_id`` column."""

    channels: DataFrame
    videos: DataFrame
    comments: DataFrame
    video_tags: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {"channels": self.channels, "videos": self.videos,
                "comments": self.comments, "video_tags": self.video_tags}


def requested_channels(roster: DataFrame) -> DataFrame:
    """Distinct active roster ids with edge whitespace removed."""
    return (roster.filter(F.col("active"))
            .select(text.strip_ws(F.col("channel_id")).alias("channel_id"))
            .distinct())


def _only_runs(df: DataFrame, run_ids) -> DataFrame:
    return df if run_ids is None else df.filter(F.col("run_id").isin(list(run_ids)))


def run_tags(videos: DataFrame) -> DataFrame:
    """Distinct (run, video, normalised tag) from each run's own tag lists."""
    return (videos
            .select("run_id", "video_id", F.explode("tags").alias("tag"))
            .filter(F.col("tag").isNotNull())
            .select("run_id", "video_id", text.normalize_tag(F.col("tag")).alias("tag"))
            .dropDuplicates(["run_id", "video_id", "tag"]))


def run_comments(comment_items: DataFrame, videos: DataFrame,
                 comments_per_video: int = normalize.COMMENTS_PER_VIDEO) -> DataFrame:
    """The first comments of each run's own videos."""
    return normalize.normalize_comments(comment_items, comments_per_video).join(
        videos.select("video_id", "run_id"), ["video_id", "run_id"], "left_semi")


def extract_runs(landing: Landing, run_ids=None,
                 uploads_per_channel: int = normalize.UPLOADS_PER_CHANNEL,
                 comments_per_video: int = normalize.COMMENTS_PER_VIDEO) -> RunTables:
    """Channel, video, comment and tag tables of each run for requested channels.

    Requested ids the source never returned simply find no rows. Videos carry
    their tag list, and indicators of any size for the audit to judge.
    """
    requested = requested_channels(landing.channel_roster)
    channel_items = _only_runs(landing.channel_items, run_ids).join(
        requested.withColumnRenamed("channel_id", "id"), "id", "left_semi")

    channels = normalize.normalize_channels(channel_items)
    uploads = normalize.select_uploads(
        channel_items, _only_runs(landing.playlist_items, run_ids), uploads_per_channel)
    # Videos already lie by video and run; a join by channel too would shuffle them again.
    listed = uploads.groupBy("video_id", "run_id").agg(F.collect_set("channel_id").alias("_channels"))
    videos = (normalize.normalize_videos(_only_runs(landing.video_items, run_ids), exact=True)
              .join(listed, ["video_id", "run_id"])
              .where(F.array_contains("_channels", F.col("channel_id"))).drop("_channels"))
    comments = run_comments(_only_runs(landing.comment_items, run_ids), videos, comments_per_video)
    return RunTables(channels, videos, comments, run_tags(videos))


def write_extract(landing: Landing, out_dir: str, run_ids=None,
                  uploads_per_channel: int = normalize.UPLOADS_PER_CHANNEL,
                  comments_per_video: int = normalize.COMMENTS_PER_VIDEO) -> RunTables:
    """Extract runs and write them in dependency order; returns the written tables.

    Videos are written first, without their tag list. The comments and tags of
    those videos are then found by the written keys, so the uploads selection
    and video normalisation run once. Tables are partitioned by run.
    """
    spark = landing.spark
    base = out_dir.rstrip("/")
    runs = extract_runs(landing, run_ids, uploads_per_channel, comments_per_video)

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").partitionBy("run_id").option("compression", "zstd").parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}").select(*df.columns)

    videos = write(runs.videos.drop("tags"), "videos")
    comments = run_comments(_only_runs(landing.comment_items, run_ids), videos, comments_per_video)
    tagged = (_only_runs(landing.video_items, run_ids)
              .select(F.col("id").alias("video_id"), "run_id", F.col("snippet.tags").alias("tags"))
              .join(videos.select("video_id", "run_id"), ["video_id", "run_id"], "left_semi"))
    return RunTables(write(runs.channels, "channels"), videos, write(comments, "comments"),
                     write(run_tags(tagged), "video_tags"))


def run_table_counts(runs: RunTables, all_runs: DataFrame) -> DataFrame:
    """(run_id, table_name, row_count) for every run in ``all_runs``, zeros included."""
    counts = None
    for name, df in runs.by_name().items():
        part = df.groupBy("run_id").count().withColumn("table_name", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    grid = all_runs.select("run_id", F.explode(F.array(*[F.lit(t) for t in TABLES])).alias("table_name"))
    return (grid.join(counts, ["run_id", "table_name"], "left")
            .select("run_id", "table_name",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("row_count")))
