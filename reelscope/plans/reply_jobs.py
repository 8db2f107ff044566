"""Jobs over the landed replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import replies
from reelscope.plans.common import landing


def reply_coverage(spark: SparkSession, root: str) -> DataFrame:
    lnd = landing(spark, root)
    return replies.reply_coverage(lnd.comment_items, lnd.comment_replies)


def creator_responses(spark: SparkSession, root: str) -> DataFrame:
    lnd = landing(spark, root)
    return replies.creator_responses(lnd.video_items, lnd.comment_items, lnd.comment_replies)
