"""Reading raw response pages; every body here is made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from reelscope import schemas
from reelscope.functions.durations import duration_seconds
from reelscope.functions.times import parse_instant
from reelscope.sources import pages

T0 = dt.datetime(2026, 12, 13, 2)


def response_pages(spark, *rows):
    """Parsed pages; ``rows``: (page id, endpoint, request, page number, body)."""
    return pages.parsed_pages(spark.createDataFrame([(p, 1, e, r, n, T0 + dt.timedelta(minutes=k), T0, b) for k, (p, e, r, n, b) in enumerate(rows)],
                                                    schemas.RESPONSE_PAGES))


def test_only_whole_json_objects_are_pages(spark):
    item = '{"items": [{"id": "c"}]'
    bodies = [f" {item}}}\n", item, f"{item}}} x", f"{item}}}}}", f"{item}}}]", f"{item}}}, {{}}", "[1]", "3", '"text"', "", None, "<html>"]
    raw = response_pages(spark, *[(str(k), "channels", None, k + 1, b) for k, b in enumerate(bodies)])
    assert [r.page_id for r in pages.read_response_pages(raw).collect()] == ["0"]
    assert pages.landed_records(raw).broken_pages.count() == len(bodies) - 1


def test_odd_items_keep_their_place_and_lose_only_what_is_unreadable(spark):
    body = json.dumps({"items": [7, {"statistics": {"viewCount": "many"}, "snippet": {"title": " É\n"}, "id": "v", "new": 1},
                                 {"id": "w", "snippet": {"title": "t", "tags": "none"}, "statistics": {"viewCount": "12"}}]})
    raw = response_pages(spark, ("p", "videos", "UCa", 1, body), ("p", "videos", "UCa", 1, body))
    got = sorted((r.item_no, r.item_id, r.item_text, r.views) for r in pages.read_response_pages(raw).collect())
    assert got == [(0, None, None, None), (1, "v", " É\n", None), (2, "w", "t", 12)]
    landed = {r.id: r for r in pages.landed_records(raw).video_items.collect()}
    assert len(landed) == 3 and landed["w"].snippet.title == "t" and landed["w"].snippet.tags is None
    assert landed["v"].channel_id == "UCa" and landed["v"].statistics.viewCount == "many"


def test_the_latest_copy_of_an_item_is_landed_and_refusals_are_failed_pages(spark):
    def thread(text):
        return {"id": "c", "snippet": {"topLevelComment": {"snippet": {"textOriginal": text, "likeCount": 3}}}}
    listed = {"contentDetails": {"videoId": "v"}}
    raw = response_pages(
        spark, ("a", "commentThreads", "v", 1, json.dumps({"items": [thread("old")]})),
        ("b", "commentThreads", "v", 2, json.dumps({"items": [thread("older"), thread("new")]})),
        ("c", "commentThreads", "w", 1, '{"error": {"code": 403, "errors": [{"reason": "commentsDisabled"}]}}'),
        ("d", "playlistItems", "UUa", 1, json.dumps({"items": [listed, listed]})))
    records = pages.landed_records(raw)
    for name, df in vars(records).items():
        assert name == "broken_pages" or df.columns == schemas.LANDED[name].fieldNames()
    comments = sorted((r.video_id, r.page_no, r.item_no, r.id, r.error) for r in records.comment_items.collect())
    assert comments == [("v", 2, 1, "c", None), ("w", 1, 0, None, "commentsDisabled")]
    top = records.comment_items.where("id = 'c'").first().snippet.topLevelComment.snippet
    assert (top.textOriginal, top.likeCount) == ("new", 3)
    assert [r.item_no for r in records.playlist_items.orderBy("item_no").collect()] == [0, 1]


def test_each_way_a_fetch_can_end(spark):
    def page(items, more=None):
        return json.dumps({"items": [{}] * items, "nextPageToken": more})
    raw = response_pages(
        spark, ("1", "videos", "done", 1, page(2)), ("2", "videos", "cut", 1, page(2, "x")), ("3", "videos", "gap", 2, page(1)),
        ("4", "videos", "broken", 1, "{"), ("5", "videos", "refused", 1, '{"error": "no"}'),
        ("6", "playlistItems", "cap", 1, page(60, "x")), ("7", "playlistItems", "cap", 2, page(40, "y")),
        ("8", "channels", None, 1, '{"error": null}'))
    got = {r.request_id: r.status for r in pages.incomplete_fetches(raw).collect()}
    assert got == {"done": "complete", "cut": "cut_short", "gap": "missing_page", "broken": "broken", "refused": "refused",
                   "cap": "complete", None: "complete"}
    assert pages.requests_to_repeat(pages.incomplete_fetches(raw)).count() == 3


def test_a_line_feed_at_the_end_is_not_ignored(spark):
    row = spark.range(1).select(duration_seconds(F.lit("PT5M\n")).alias("seconds"),
                                parse_instant(F.lit("2026-01-01T00:00:00Z\n")).alias("instant")).first()
    assert (row.seconds, row.instant) == (0, None)
