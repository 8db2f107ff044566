"""Reply reports on small hand-made threads."""

from __future__ import annotations

import re
from decimal import Decimal

from reelscope import schemas
from reelscope.operators.replies import creator_responses, reply_coverage
from tests.builders import FETCHED, comment_item, comment_items, video_item, video_items


def reply(reply_id, parent_id, run_id=2, author="UCowner", published="2026-12-01T02:00:00Z"):
    return (reply_id, parent_id, "v1", run_id, FETCHED, FETCHED, ("Thanks", "Name", (author,) if author else None, 0, published))


def replies(spark, rows):
    return spark.createDataFrame(rows, schemas.COMMENT_REPLIES)


def thread(video_id, run_id, item_no, comment_id, reported, **more):
    row = comment_item(video_id, run_id, 1, item_no, comment_id, **more)
    return (*row[:-1], (*row[-1][:2], reported, True))


def test_coverage_counts_each_thread_and_reply_once(spark):
    items = comment_items(spark, [
        thread("v1", 2, 0, "a", 2), thread("v1", 2, 0, "a", 2), thread("v1", 2, 1, "b", None), thread("v1", 2, 2, "c", 3),
        thread("v1", 1, 0, "a", 9), comment_item("v2", 2, 1, 0, None, error="processingFailure")])
    landed = replies(spark, [reply("a1", "a"), reply("a1", "a"), reply("a2", "a"), reply("c1", "c", author=None), reply("x1", "gone")])
    assert [tuple(r) for r in reply_coverage(items, landed).collect()] == [("v1", 2, 3, 5, 3, 1)]
    assert reply_coverage(items, landed.limit(0)).count() == 0


def test_owners_are_known_by_their_channel_id(spark):
    videos = video_items(spark, [video_item("v1", "UCold", 1), video_item("v1", "UCowner", 2), video_item("v2", "UCquiet", 2)])
    items = comment_items(spark, [thread("v1", 2, k, name, 1) for k, name in enumerate("abcd")] +
                          [thread("v2", 2, 0, "e", 1), thread("unknown", 2, 0, "f", 1)])
    landed = replies(spark, [
        reply("a1", "a"), reply("a2", "a", published="2026-12-01T01:00:00Z"), reply("b1", "b", published="2026-12-01T04:00:00Z"),
        reply("c1", "c", author="UCold"), reply("d1", "d", author=None), reply("e1", "e"), reply("f1", "f")])
    got = {r.channel_id: tuple(r)[1:] for r in creator_responses(videos, items, landed).collect()}
    assert got == {"UCowner": (4, 2, Decimal("0.5000"), 2.5), "UCquiet": (1, 0, Decimal("0.0000"), None)}


def test_items_of_a_run_are_not_gathered(spark):
    """Run ids go to every task even where Spark is told to broadcast nothing by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = reply_coverage(comment_items(spark, [thread("v1", 2, 0, "a", 2)]), replies(spark, [reply("a1", "a")]))
        assert re.search(r"BroadcastHashJoin \[run_id#\d+L\], \[run_id#\d+L\], LeftSemi", plan._jdf.queryExecution().toString())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
