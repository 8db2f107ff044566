"""Comparisons, digests and suggestions on small hand-made tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from reelscope import schemas
from reelscope.operators import dashboard, history, reports, suggestions
from reelscope.sources import normalize
from tests.builders import comment_item, comment_items, video_item, video_items

T0 = dt.datetime(2026, 6, 1, 12)


def _video(vid, channel, er="1", vvi="1", bucket="Short", published=T0, sentiment=None):
    return (vid, channel, "t", published, 60, bucket, 100, 1, 1, Decimal(er), Decimal("1"), Decimal("1"),
            Decimal(vvi), None if sentiment is None else Decimal(sentiment))


@pytest.fixture
def videos_of(spark):
    return lambda rows: spark.createDataFrame(rows, schemas.stored_schema("videos"))


def test_rivals_are_all_other_channels_videos(videos_of):
    rows = [_video("a1", "A", "4"), _video("a2", "A", "2"), _video("b1", "B", "3"), _video("c1", "C", "9"),
            _video("c2", "C", "0"), _video("c3", "C", "0"), _video("a3", "A", "5", bucket="Long")]
    got = {(r.channel_id, r.duration_bucket): r for r in reports.competitor_benchmark(videos_of(rows)).collect()}
    a = got["A", "Short"]
    assert (a.rivals, a.rivals_engagement_rate, a.engagement_gap) == (2, Decimal("3.0000"), Decimal("0.0000"))
    assert {k[0]: r.engagement_rank for k, r in got.items() if k[1] == "Short"} == {"A": 1, "B": 1, "C": 1}
    alone = got["A", "Long"]
    assert (alone.rivals, alone.rivals_engagement_rate, alone.rivals_vvi, alone.engagement_gap) == (0, None, None, None)


def test_ranks_leave_gaps_after_ties(videos_of):
    rows = [_video(f"v{c}", c, er) for c, er in [("A", "5"), ("B", "5"), ("C", "4"), ("D", "1")]]
    got = {r.channel_id: r.engagement_rank for r in reports.competitor_benchmark(videos_of(rows)).collect()}
    assert got == {"A": 1, "B": 1, "C": 3, "D": 4}


def test_suggestions_prefer_shared_tags_then_velocity_then_id(spark, videos_of):
    videos = videos_of([_video("v1", "A"), _video("v2", "A", vvi="5"), _video("v3", "A", vvi="9"),
                        _video("v4", "A", vvi="5"), _video("x", "B"), _video("lone", "A")])
    tags = spark.createDataFrame(
        [("v1", "a"), ("v1", "b"), ("v2", "a"), ("v2", "b"), ("v3", "a"), ("v4", "a"), ("v4", "b"), ("v4", ""),
         ("x", "a"), ("x", "b"), ("lone", "")], "video_id string, tag string")
    got = suggestions.next_video_suggestions(videos, tags, k=2).collect()
    assert [(r.rank_no, r.suggested_video_id, r.shared_tags) for r in sorted(got) if r.video_id == "v1"] == [
        (1, "v2", 2), (2, "v4", 2)]
    assert {r.video_id for r in got} == {"v1", "v2", "v3", "v4"}


def test_response_days_start_at_the_publication_time(spark):
    videos = video_items(spark, [video_item("v", run_id=1, published="2026-11-01T00:00:00Z"),
                                 video_item("v", run_id=2, published="2026-12-01T12:00:00Z")])
    at = {"before": "2026-12-01T11:59:59Z", "first": "2026-12-02T11:59:59Z", "second": "2026-12-02T12:00:00Z"}
    rows = [comment_item("v", 1, 1, i, name, published=when) for i, (name, when) in enumerate(at.items())]
    rows += [comment_item("v", 2, 1, 0, "first", published="2026-12-09T00:00:00Z"),  # a later copy does not count
             comment_item("gone", 1, 1, 0, "other"), comment_item("v", 2, 2, 0, None, error="processingFailure")]
    got = reports.comment_response_curve(normalize.comment_rows(comment_items(spark, rows)),
                                         normalize.normalize_videos(videos)).orderBy("day_no").collect()
    assert [tuple(r) for r in got] == [("v", -1, 1, 1, Decimal("0.3333")), ("v", 0, 1, 2, Decimal("0.6667")),
                                       ("v", 1, 1, 3, Decimal("1.0000"))]


def test_digest_counts_new_gains_and_unusual_videos(spark):
    first, second = dt.datetime(2026, 11, 1), dt.datetime(2026, 11, 11)
    rows = [video_item(f"v{i:02}", "A", 1, views="100", fetched=first) for i in range(20)]
    rows += [video_item(f"v{i:02}", "A", 2, views="110", fetched=second) for i in range(19)]
    rows += [video_item("v19", "A", 2, views="9100", fetched=second), video_item("new", "A", 2, fetched=second)]
    changes = history.view_changes(normalize.normalize_videos(video_items(spark, rows)))
    unusual = history.unusual_videos(changes)
    assert [(r.video_id, r.kind) for r in unusual.collect()] == [("v19", "spike")]
    names = spark.createDataFrame([("A", 2, "Name")], "channel_id string, run_id long, channel_name string")
    got = history.monthly_digest(changes, unusual, names).orderBy("run_id").collect()
    assert [tuple(r) for r in got] == [("A", 1, None, 20, 0, None, 0, 0), ("A", 2, "Name", 1, 9190, "v19", 1, 0)]


def test_equal_gains_are_not_unusual_and_the_smallest_id_leads(spark):
    rows = [video_item(v, "A", run, views=str(100 * run), fetched=dt.datetime(2026, run, 1))
            for v in ("b", "a", "c") for run in (1, 2)]
    changes = history.view_changes(normalize.normalize_videos(video_items(spark, rows)))
    unusual = history.unusual_videos(changes)
    assert unusual.count() == 0
    names = spark.createDataFrame([], "channel_id string, run_id long, channel_name string")
    assert history.monthly_digest(changes, unusual, names).filter("run_id = 2").first().top_video_id == "a"


def test_slicer_measures_of_one_choice_add_up(spark, videos_of):
    videos = videos_of([_video("v1", "c1", "1", sentiment="0.5"), _video("v2", "c2", "2", bucket="Long"),
                        _video("v3", "c3", "4", published=dt.datetime(2026, 7, 1))])
    channels = spark.createDataFrame([("c1", "Same", 1, 1, 1, T0), ("c2", "Same", 1, 1, 1, T0), ("c3", "C", 1, 1, 1, T0)],
                                     schemas.stored_schema("channels"))
    comments = spark.createDataFrame([("v1", "Positive"), ("v1", "Neutral"), ("v2", None)],
                                     "video_id string, sentiment_label string")
    got = {tuple(r)[:4]: r for r in dashboard.slicer_measures(videos, channels, comments).collect()}
    everything = got["", None, None, None]
    assert (everything.total_videos, everything.avg_engagement_rate, everything.avg_sentiment_score,
            everything.labelled_comments, everything.sentiment_ratio) == (3, Decimal("2.33"), Decimal("0.5000"), 2, 0.5)
    assert got["channel", "Same", None, None].total_videos == 2
    assert got["bucket,month", None, "Short", dt.date(2026, 7, 1)].sentiment_ratio == 0
    assert sum(r.total_videos for k, r in got.items() if k[0] == "month") == 3
