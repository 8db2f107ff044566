"""Checks on the landed records before and while they load.

Copies in the landing are rows equal on the record set's key (the landing
guarantees such rows are identical), so distinct rows are counted on the
key columns only: the shuffle carries the key, not the comment texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions import times
from reelscope.operators.extract import requested_channels
from reelscope.sources import normalize
from reelscope.sources.landing import Landing

# Key columns of each landed record set; rows equal on them are copies.
LANDED_KEYS = {
    "channel_items": ["id", "run_id"],
    "playlist_items": ["playlist_id", "run_id", "page_no", "item_no"],
    "video_items": ["id", "run_id"],
    "comment_items": ["video_id", "run_id", "page_no", "item_no"],
}

LATE_AFTER_HOURS = 24


def quarantine_video_items(video_items: DataFrame) -> DataFrame:
    """Video items that cannot load, with the first failed check and copy count.

    The video normaliser applies the same checks, so every other item goes on
    to loading and the two sets together are the whole landing.
    """
    return (video_items
            .withColumn("reason", normalize.video_failure())
            .filter(F.col("reason").isNotNull())
            .groupBy(F.col("id").alias("video_id"), "run_id")
            .agg(F.first("fetched_at").alias("fetched_at"), F.first("reason").alias("reason"),
                 F.count("*").alias("copies")))


def comment_fetch_errors(comment_items: DataFrame) -> DataFrame:
    """Failed comment pages and how many comments the fetch delivered before them."""
    errors = (comment_items.filter(F.col("error").isNotNull())
              .select("video_id", "run_id", "page_no", "error")
              .dropDuplicates(["video_id", "run_id", "page_no"]))
    # Counted per page first, at each comment's first page, so that only these
    # counts of a much-discussed video meet its failed pages.
    per_page = (comment_items.filter(F.col("error").isNull() & F.col("id").isNotNull())
                .groupBy("video_id", "run_id", "id").agg(F.min("page_no").alias("_page"))
                .groupBy("video_id", "run_id", "_page").agg(F.count("*").alias("_comments")))
    before = (errors.join(per_page, ["video_id", "run_id"])
              .filter(F.col("_page") < F.col("page_no"))
              .groupBy("video_id", "run_id", "page_no")
              .agg(F.sum("_comments").alias("comments_before")))
    return (errors.join(before, ["video_id", "run_id", "page_no"], "left")
            .select("video_id", "run_id", "page_no", "error",
                    F.coalesce("comments_before", F.lit(0)).cast("bigint").alias("comments_before")))


def _per_table(landing: Landing, build) -> DataFrame:
    out = None
    for name in LANDED_KEYS:
        part = build(landing.table(name), name).withColumn("table_name", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out


def landing_duplicates(landing: Landing) -> DataFrame:
    """Total, distinct and copied rows per landed record set and run."""
    def build(df: DataFrame, name: str) -> DataFrame:
        keys = LANDED_KEYS[name]
        distinct = df.select(*keys).distinct().groupBy("run_id").agg(F.count("*").alias("distinct_rows"))
        total = df.groupBy("run_id").agg(F.count("*").alias("total_rows"))
        return total.join(distinct, "run_id")
    return (_per_table(landing, build)
            .select("table_name", "run_id", "total_rows", "distinct_rows",
                    (F.col("total_rows") - F.col("distinct_rows")).alias("copies")))


def late_landings(landing: Landing, after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Rows landing more than a day after their fetch, and the longest delay."""
    def build(df: DataFrame, name: str) -> DataFrame:
        delay = times.hours_between_double(F.col("fetched_at"), F.col("landed_at"))
        return (df.select(*LANDED_KEYS[name], "fetched_at", "landed_at")
                .dropDuplicates(LANDED_KEYS[name])
                .groupBy("run_id")
                .agg(F.count_if(delay > after_hours).alias("late_rows"),
                     F.max(delay).alias("max_delay_hours")))
    return _per_table(landing, build).select("table_name", "run_id", "late_rows", "max_delay_hours")


def roster_coverage(roster: DataFrame, channel_items: DataFrame) -> DataFrame:
    """Requested but never returned ('missing'), returned but not requested ('unrequested')."""
    requested = requested_channels(roster).withColumn("_req", F.lit(True))
    returned = channel_items.select(F.col("id").alias("channel_id")).distinct().withColumn("_ret", F.lit(True))
    both = requested.join(returned, "channel_id", "full_outer")
    return (both.filter(F.col("_req").isNull() | F.col("_ret").isNull())
            .select("channel_id",
                    F.when(F.col("_ret").isNull(), "missing").otherwise("unrequested").alias("status")))

