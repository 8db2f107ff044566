"""Reports over the replies below top-level comments.

A thread is a top-level comment that was fetched in a run that also fetched
replies; earlier runs say nothing about who answered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions import numeric, times


def _threads(comment_items: DataFrame, comment_replies: DataFrame) -> DataFrame:
    """Delivered comment items of the runs that fetched replies.

    There is one id for each run, so the ids go to every task; a join by run
    would bring all items of a run into one.
    """
    return (comment_items.filter(F.col("error").isNull() & F.col("id").isNotNull())
            .join(F.broadcast(comment_replies.select("run_id").distinct()), "run_id", "left_semi"))


def reply_coverage(comment_items: DataFrame, comment_replies: DataFrame) -> DataFrame:
    """Reported against landed replies per video and run, to see which threads to fetch again."""
    threads = (_threads(comment_items, comment_replies)
               .groupBy("id", "video_id", "run_id")
               .agg(F.coalesce(F.max("snippet.totalReplyCount"), F.lit(0)).alias("reported")))
    landed = (comment_replies.select(F.col("parent_id").alias("id"), "run_id", F.col("id").alias("reply_id"))
              .distinct().groupBy("id", "run_id").agg(F.count("*").alias("landed")))
    found = threads.join(landed, ["id", "run_id"], "left").withColumn("landed", F.coalesce("landed", F.lit(0)))
    return (found.groupBy("video_id", "run_id")
            .agg(F.count("*").alias("threads"), F.sum("reported").alias("reported_replies"),
                 F.sum("landed").alias("landed_replies"),
                 F.count_if(F.col("landed") < F.col("reported")).alias("short_threads")))


def creator_responses(video_items: DataFrame, comment_items: DataFrame, comment_replies: DataFrame) -> DataFrame:
    """How often, and after how many hours, each channel's owner answers comments.

    An owner is known by the channel id that replies carry, as anyone can take
    the channel's display name.
    """
    posted = F.col("snippet.topLevelComment.snippet.publishedAt")
    threads = (_threads(comment_items, comment_replies)
               .groupBy("id")
               .agg(F.min(F.struct("run_id", "video_id")).alias("_first"), F.min(times.parse_instant(posted)).alias("_posted"))
               .select("id", F.col("_first.video_id").alias("video_id"), "_posted"))
    channels = video_items.groupBy(F.col("id").alias("video_id")).agg(F.max_by("channel_id", "run_id").alias("channel_id"))
    answers = (comment_replies
               .groupBy(F.col("parent_id").alias("id"), F.col("snippet.authorChannelId.value").alias("channel_id"))
               .agg(F.min(times.parse_instant(F.col("snippet.publishedAt"))).alias("_answered"), F.lit(1).alias("_answer")))
    found = (threads.join(channels, "video_id").join(answers, ["id", "channel_id"], "left")
             .withColumn("_hours", times.hours_between_double(F.col("_posted"), F.col("_answered"))))
    # Threads are counted per channel and delay, and the median is read off the
    # running counts: a channel's window sorts its distinct delays, not its threads.
    counts = (found.groupBy("channel_id", "_hours")
              .agg(F.count("*").alias("_threads"), F.count("_answer").alias("_answered"), F.count("_hours").alias("_timed"))
              .withColumns({"_up_to": F.sum("_timed").over(Window.partitionBy("channel_id").orderBy("_hours")),
                            "_all": F.sum("_timed").over(Window.partitionBy("channel_id"))}))
    low, high = (F.min(F.when((F.col("_timed") > 0) & reached, F.col("_hours")))
                 for reached in (F.col("_up_to") * 2 >= F.col("_all"), F.col("_up_to") * 2 > F.col("_all")))
    return (counts.groupBy("channel_id")
            .agg(F.sum("_threads").alias("threads"), F.sum("_answered").alias("answered"),
                 numeric.ratio_half_up(F.sum("_answered"), F.sum("_threads"), 4, T.DecimalType(5, 4)).alias("answer_share"),
                 ((low + high) / 2).alias("median_hours")))
