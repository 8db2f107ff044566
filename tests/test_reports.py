"""Ranks, tiles, peaks, lifecycle classes and dashboard measures on hand-made videos."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelscope import schemas
from reelscope.functions import tiles
from reelscope.operators import dashboard, reports
from reelscope.operators.stored import StoredTables

T0 = dt.datetime(2026, 6, 1, 12, 0, 0)


def _video(vid, channel="chA", er="1", vvi="1", published=T0, sentiment=None, views=100, bucket="Short"):
    return (vid, channel, f"title {vid}", published, 60, bucket, views, 1, 1, Decimal(er), Decimal("1"),
            Decimal("1"), Decimal(vvi), None if sentiment is None else Decimal(sentiment))


@pytest.fixture
def videos_of(spark):
    def build(rows):
        return spark.createDataFrame(rows, schemas.stored_schema("videos"))
    return build


@pytest.fixture
def channels(spark):
    return spark.createDataFrame([("chA", "A", 1, 1, 1, T0), ("chB", "B", 1, 1, 1, T0)],
                                 schemas.stored_schema("channels"))


def test_channel_benchmark_ranks_and_tiers(videos_of, channels):
    vids = videos_of([_video(f"v{i}", er=str(e)) for i, e in enumerate([9, 9, 7, 5, 3, 1])])
    got = {r.video_id: r for r in reports.channel_benchmark(vids, channels).collect()}
    assert [got[f"v{i}"].er_rank for i in range(6)] == [1, 1, 3, 4, 5, 6]
    tiers = [got[f"v{i}"].performance_tier for i in range(6)]
    assert tiers == ["Top Performer", "Top Performer", "Above Average", "Above Average",
                     "Below Average", "Underperformer"]


@pytest.mark.parametrize("n", [1, 3, 4, 6, 9, 1003])
def test_global_ntile_matches_builtin(spark, n):
    # Many ties on the key and ids spread over several leading characters.
    rows = [(f"{chr(65 + i % 7)}{i:05d}", Decimal(i % 5) / 10) for i in range(n)]
    df = spark.createDataFrame(rows, "id string, k decimal(6,4)")
    ours = {r.id: r.tile for r in tiles.ntile_by_key_desc(df, 4, "k", "id").collect()}
    builtin = {r.id: r.t for r in df.select("id", F.ntile(4).over(Window.orderBy(F.col("k").desc(), "id")).alias("t")).collect()}
    assert ours == builtin


def test_duration_matrix_single_video_has_no_spread(videos_of):
    vids = videos_of([_video("v1", bucket="Long"), _video("v2", er="3"), _video("v3", er="5")])
    got = {r.duration_bucket: r for r in reports.duration_matrix(vids).collect()}
    assert got["3. Long     (10-20 min)"].er_stddev is None
    assert got["1. Short    (<3 min)"].avg_engagement_rate == Decimal("4.0000")
    assert got["1. Short    (<3 min)"].engagement_rank == 1


def test_publishing_windows_minimum_and_peaks(videos_of, channels):
    rows = [_video("lonely", published=dt.datetime(2026, 6, 7, 3))]
    for slot in range(6):
        for j in range(2):
            rows.append(_video(f"s{slot}{j}", er=str(slot + 1), published=dt.datetime(2026, 6, 1 + slot, 10, j)))
    got = reports.publishing_windows(videos_of(rows), channels).collect()
    assert len(got) == 6
    assert [r.window_type for r in got] == ["Peak Window", "Peak Window"] + ["Standard"] * 4
    assert got[0].day_of_week == "Saturday" and got[0].time_slot == "10:00"


def test_content_lifecycle_classes(videos_of, channels):
    def published(age):
        return dt.datetime.combine(dt.date(2027, 1, 1) - dt.timedelta(days=age), dt.time(12))
    rows = [_video("e", vvi="100", published=published(30)), _video("v", vvi="150.01", published=published(29)),
            _video("r", vvi="150", published=published(29)), _video("d", vvi="49.99", published=published(30)),
            _video("s", vvi="50", published=published(30)), _video("solo", channel="chB", vvi="5")]
    got = {r.video_id: r for r in reports.content_lifecycle(videos_of(rows), channels).collect()}
    assert got["e"].channel_avg_vvi == Decimal("100.00")
    assert {k: got[k].content_lifecycle for k in "evrds"} == {
        "e": "Evergreen", "v": "Viral Spike", "r": "Recent Upload", "d": "Decaying", "s": "Stable"}
    assert got["solo"].vvi_zscore == 0


def test_rolling_window_includes_exactly_seven_days(videos_of):
    latest = dt.datetime(2026, 6, 30, 12)
    rows = [_video("last", vvi="10", published=latest),
            _video("edge", vvi="20", published=latest - dt.timedelta(days=7)),
            _video("out", vvi="90", published=latest - dt.timedelta(days=7, seconds=1))]
    r = dashboard.rolling_view_velocity(videos_of(rows)).first()
    assert (r.latest_published_at, r.videos_in_window, r.rolling_vvi) == (latest, 2, 15.0)
    empty = dashboard.rolling_view_velocity(videos_of([])).first()
    assert (empty.latest_published_at, empty.videos_in_window, empty.rolling_vvi) == (None, 0, None)


def test_top_channel_is_null_on_a_rounded_tie(videos_of, channels):
    tie = videos_of([_video("a", channel="chA", er="4.0010"), _video("b", channel="chB", er="4.0040")])
    r = dashboard.top_channel(tie, channels).first()
    assert (r.top_channel, r.top_avg_engagement_rate) == (None, Decimal("4.00"))
    clear = videos_of([_video("a", channel="chA", er="4.0010"), _video("b", channel="chB", er="4.0060")])
    assert dashboard.top_channel(clear, channels).first().top_channel == "B"


def test_slice_flows_parent_to_child(spark, videos_of, channels):
    vids = videos_of([_video("in"), _video("old", published=dt.datetime(2025, 12, 31, 23, 59)),
                      _video("long", bucket="Extended")])
    comments = spark.createDataFrame(
        [("c1", "in", "x", 0, Decimal("0.5"), "Positive", T0), ("c2", "in", "y", 0, Decimal("-0.5"), "Negative", T0),
         ("c3", "old", "z", 0, Decimal("0.5"), "Positive", T0)], schemas.stored_schema("comments"))
    tags = spark.createDataFrame([("in", "a"), ("old", "b")], schemas.stored_schema("video_tags"))
    sliced = dashboard.apply_slice(StoredTables(channels, vids, comments, tags), dashboard.DEFAULT_SLICE)
    assert [r.video_id for r in sliced.videos.collect()] == ["in"]
    assert [r.comment_id for r in sliced.comments.collect()] == ["c1"]
    assert [r.tag for r in sliced.video_tags.collect()] == ["a"]
    ratio = dashboard.sentiment_ratio(dashboard.apply_slice(
        StoredTables(channels, vids, comments, tags), dashboard.DEFAULT_SLICE.without("labels")).comments).first()
    assert (ratio.labelled, ratio.positive_pct, ratio.negative_pct, ratio.neutral_pct) == (2, "50.0%", "50.0%", "0.0%")


def test_channel_slicer_narrows_children_and_ties_give_blanks(spark, videos_of, channels):
    vids = videos_of([_video("a1", channel="chA", er="2", bucket="Short", published=dt.datetime(2026, 6, 1, 9)),
                      _video("a2", channel="chA", er="2", bucket="Long", published=dt.datetime(2026, 6, 2, 9)),
                      _video("b1", channel="chB", er="9", bucket="Medium", published=dt.datetime(2026, 6, 3, 9))])
    empty = spark.createDataFrame([], schemas.stored_schema("comments"))
    tags = spark.createDataFrame([("a1", "x"), ("b1", "y")], schemas.stored_schema("video_tags"))
    tables = StoredTables(channels, vids, empty, tags)
    only_a = dashboard.apply_slice(tables, dashboard.Slice(channel_names=("A",)))
    assert sorted(r.video_id for r in only_a.videos.collect()) == ["a1", "a2"]
    assert [r.tag for r in only_a.video_tags.collect()] == ["x"]
    rec = dashboard.strategy_recommendation(only_a.videos, vids, only_a.videos).first()
    assert rec.best_bucket == ""          # Short and Long tie at 2
    assert rec.best_day == "Wednesday"    # over every video, ignoring the slicer
    assert rec.mood == "mixed or negative"
    assert rec.recommendation == ("Optimal format:  videos. Best upload day: Wednesday. "
                                  "Audience sentiment is mixed or negative (score: ).")


def test_measures_over_an_empty_selection(spark, videos_of, channels):
    nothing = videos_of([])
    k = dashboard.kpi_cards(nothing).first()
    assert (k.total_videos, k.views_per_video, k.total_virality_index, k.avg_sentiment_score) == (0, 0.0, 0, None)
    empty_comments = spark.createDataFrame([], schemas.stored_schema("comments"))
    r = dashboard.sentiment_ratio(empty_comments).first()
    assert (r.labelled, r.sentiment_ratio, r.positive_pct) == (0, 0.0, None)
    t = dashboard.top_channel(nothing, channels).first()
    assert (t.top_channel, t.top_avg_engagement_rate) == (None, None)
    s = dashboard.strategy_recommendation(nothing, nothing, nothing).first()
    assert (s.best_bucket, s.best_day, s.mood) == ("", "", "mixed or negative")
    assert s.recommendation.endswith("(score: ).")
    assert dashboard.duration_chart(nothing).count() == 0 and dashboard.upload_heatmap(nothing).count() == 0


def test_kpi_cards_take_very_many_likes(spark):
    """More likes than a 64-bit number can hold a hundred times over."""
    row = (100, 10 ** 17, 1, None, None, None, None)
    videos = spark.createDataFrame([row], "views long, likes long, comments_count int, engagement_rate decimal(10,4), "
                                          "vvi decimal(10,2), idr decimal(10,4), avg_sentiment decimal(6,4)")
    assert int(dashboard.kpi_cards(videos).first().total_virality_index) == 10 ** 17 + 3
