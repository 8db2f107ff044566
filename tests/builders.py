"""Builders for small landed records with the declared nested schemas."""

from __future__ import annotations

import datetime as dt

from reelscope import schemas

FETCHED = dt.datetime(2026, 12, 6, 2, 0, 0)


def video_item(video_id, channel_id="UCchan", run_id=1, *, title="t", published="2026-12-01T00:00:00Z",
               views="1000", likes="40", comments="10", duration="PT1M", tags=None,
               snippet=True, fetched=FETCHED):
    snip = (title, "", published, tags, None) if snippet else None
    return (video_id, channel_id, run_id, fetched, fetched, snip,
            (views, likes, "0", comments), (duration, "hd"))


def video_items(spark, rows):
    return spark.createDataFrame(rows, schemas.VIDEO_ITEMS)


def comment_item(video_id, run_id, page_no, item_no, comment_id, *, text="nice", likes=1,
                 published="2026-12-01T00:00:00Z", updated=None, error=None, author="a"):
    if error is not None:
        return (video_id, run_id, page_no, 0, FETCHED, FETCHED, error, None, None)
    snip = (video_id, (comment_id, (text, author, likes, published, updated or published)), 0, True)
    return (video_id, run_id, page_no, item_no, FETCHED, FETCHED, None, comment_id, snip)


def comment_items(spark, rows):
    return spark.createDataFrame(rows, schemas.COMMENT_ITEMS)


def channel_item(channel_id, run_id, *, title="Channel", subscribers="10", views="100", videos="5",
                 uploads=None, fetched=FETCHED):
    return (channel_id, run_id, fetched, fetched, (title, "@c", "2020-01-01T00:00:00Z"),
            (views, subscribers, subscribers is None, videos), ((uploads or "UU" + channel_id[2:],),))


def channel_items(spark, rows):
    return spark.createDataFrame(rows, schemas.CHANNEL_ITEMS)
