"""Hand-computed edge cases of the column rules and the landing normalisers."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from reelscope import schemas
from reelscope.functions import durations, labels, text, times
from reelscope.operators import extract
from reelscope.operators.extract import extract_runs
from reelscope.operators.reports import scoring_backlog
from reelscope.sources import normalize, quality
from reelscope.sources.landing import Landing
from tests import builders


def test_iso_durations(spark):
    cases = [("PT12M34S", 754), ("PT1H", 3600), ("P1DT2H", 93600), ("P0D", 0), ("PT0S", 0),
             ("P1W", 604800), ("P2DT1H49M", 179340), ("junk", 0), ("", 0), (None, 0), ("PT", 0),
             ("P1DT", 0), ("P1Y", 0), ("PT1.5S", 0)]
    df = spark.createDataFrame(cases, "d string, want int")
    got = df.select("want", durations.duration_seconds(F.col("d")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_duration_buckets(spark):
    df = spark.createDataFrame([(s,) for s in (0, 179, 180, 599, 600, 1199, 1200)], "s int")
    got = [r[0] for r in df.select(durations.duration_bucket(F.col("s"))).collect()]
    assert got == ["Short", "Short", "Medium", "Medium", "Long", "Long", "Extended"]


def _normalized(spark, rows):
    return {r.video_id: r for r in normalize.normalize_videos(builders.video_items(spark, rows)).collect()}


def test_indicators(spark):
    rows = [builders.video_item("a", views="1000", likes="40", comments="10"),
            builders.video_item("b", views="0", likes="0", comments="3"),
            builders.video_item("c", views=None, likes=None, comments=None)]
    got = _normalized(spark, rows)
    assert (got["a"].engagement_rate, got["a"].idr, got["a"].vii) == (Decimal("5.0000"), Decimal("25.0000"), Decimal("7.0000"))
    assert (got["b"].engagement_rate, got["b"].idr, got["b"].vii) == (0, 0, 0)
    assert (got["c"].views, got["c"].likes, got["c"].comments_count) == (0, 0, 0)
    assert got["a"].vii >= got["a"].engagement_rate


def test_indicators_round_half_to_even(spark):
    # 100 * 1 / 80000 = 0.00125 exactly: a tie at the fifth place rounds to even.
    got = _normalized(spark, [builders.video_item("t", views="80000", likes="1", comments="0")])
    assert got["t"].engagement_rate == Decimal("0.0012")


def test_view_velocity_uses_whole_days(spark):
    fetched = builders.FETCHED
    def at(hours):
        return (fetched - dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = [builders.video_item(n, views="1000", published=at(h)) for n, h in
            (("h2", 2), ("h47", 47), ("h72", 72), ("future", -5))]
    got = _normalized(spark, rows)
    assert [got[n].vvi for n in ("h2", "h47", "h72", "future")] == [
        Decimal("1000.00"), Decimal("1000.00"), Decimal("333.33"), Decimal("1000.00")]


def test_instants(spark):
    df = spark.createDataFrame([("2024-03-06T23:20:47Z",), ("2024-03-06T23:20:47.000Z",),
                                ("2024-03-06 23:20:47",), ("2024-13-06T23:20:47Z",), (None,)], "s string")
    got = [r[0] for r in df.select(times.parse_instant(F.col("s"))).collect()]
    assert got[0] == got[1] == dt.datetime(2024, 3, 6, 23, 20, 47)
    assert got[2:] == [None, None, None]


def test_unloadable_items_are_left_out(spark):
    rows = [builders.video_item("ok"), builders.video_item("nosnip", snippet=False),
            builders.video_item("notitle", title=None), builders.video_item("nodate", published=None),
            builders.video_item("baddate", published="yesterday"),
            builders.video_item("badcount", views="12a")]
    items = builders.video_items(spark, rows)
    assert set(_normalized(spark, rows)) == {"ok"}
    reasons = {r.video_id: r.reason for r in quality.quarantine_video_items(items).collect()}
    assert reasons == {"nosnip": "no_snippet", "notitle": "no_title", "nodate": "no_published_at",
                       "baddate": "bad_published_at", "badcount": "bad_counter"}


def test_tags_are_stripped_lowercased_and_distinct(spark):
    rows = [builders.video_item("v", tags=[" SQL", "sql\t", "Data", " ", "", "two words", None]),
            builders.video_item("w", tags=None)]
    videos = normalize.normalize_videos(builders.video_items(spark, rows))
    got = sorted((r.video_id, r.tag) for r in normalize.explode_tags(videos).collect())
    assert got == [("v", ""), ("v", "data"), ("v", "sql"), ("v", "two words")]


def test_strip_handles_unicode_whitespace(spark):
    df = spark.createDataFrame([("  id\t\n",), ("a b",)], "s string")
    assert [r[0] for r in df.select(text.strip_ws(F.col("s"))).collect()] == ["id", "a b"]


def test_comment_cap_keeps_first_200_in_relevance_order(spark):
    rows = [builders.comment_item("v1", 1, page, item, f"c{page:02d}{item:03d}")
            for page in (3, 4, 5) for item in range(100)]
    rows += rows[:10]  # a page fragment landed twice
    rows += [builders.comment_item("v2", 1, 1, 0, None, error="commentsDisabled")]
    rows += [builders.comment_item("v3", 1, 1, i, f"d{i}") for i in range(5)]
    rows += [builders.comment_item("v3", 1, 2, 0, None, error="processingFailure")]
    got = normalize.normalize_comments(builders.comment_items(spark, rows))
    per_video = {r.video_id: r["count"] for r in got.groupBy("video_id").count().collect()}
    assert per_video == {"v1": 200, "v3": 5}
    kept = {r.comment_id for r in got.filter(F.col("video_id") == "v1").collect()}
    assert kept == {f"c{p:02d}{i:03d}" for p in (3, 4) for i in range(100)}


def test_comment_defaults(spark):
    rows = [builders.comment_item("v", 1, 1, 0, "x", text=None, likes=None)]
    r = normalize.normalize_comments(builders.comment_items(spark, rows)).first()
    assert (r.comment_text, r.comment_likes) == ("", 0)


def test_upload_cap(spark):
    chans = builders.channel_items(spark, [builders.channel_item("UCa", 1, uploads="UUa")])
    listing = spark.createDataFrame(
        [("UUa", 1, 1 + i // 50, i % 50, builders.FETCHED, builders.FETCHED, (f"v{i:03d}", None))
         for i in range(130)], schemas.PLAYLIST_ITEMS)
    got = normalize.select_uploads(chans, listing, n=100).orderBy("position").collect()
    assert len(got) == 100 and got[0].video_id == "v000" and got[-1].video_id == "v099"
    assert [r.position for r in got] == list(range(1, 101))


def test_requested_channels_trim_and_skip_paused(spark):
    roster = spark.createDataFrame([(" UCa ", None, True, builders.FETCHED), ("UCa", None, True, builders.FETCHED),
                                    ("UCb", None, False, builders.FETCHED)],
                                   "channel_id string, note string, active boolean, added_at timestamp")
    assert [r[0] for r in extract.requested_channels(roster).collect()] == ["UCa"]


def test_sentiment_labels(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ("0.05", "0.0499", "-0.0499", "-0.05")] + [(None,)],
                               "s decimal(6,4)")
    got = [r[0] for r in df.select(labels.sentiment_label(F.col("s"))).collect()]
    assert got == ["Positive", "Neutral", "Neutral", "Negative", None]


def test_scale_conf_sizes_partitions_from_input():
    from reelscope.session import scale_conf
    conf = scale_conf(100 * 2**40, 8000)  # a quarter of 100 TiB in pieces of 512 MiB
    assert int(conf["spark.sql.shuffle.partitions"]) == 25 * 2**40 // (512 * 2**20)
    assert int(scale_conf(10, 8)["spark.sql.shuffle.partitions"]) == 16


def test_durations_beyond_the_type_are_zero(spark):
    from pyspark.sql import functions as F

    from reelscope.functions.durations import duration_seconds
    rows = [("P9999999W",), ("P9000000000000000000W",), ("P99999999999999999999D",), ("PT1H2S",)]
    got = spark.createDataFrame(rows, "iso string").select(duration_seconds(F.col("iso"))).collect()
    assert [r[0] for r in got] == [0, 0, 0, 3602]


def test_counters_beyond_their_type_are_set_aside(spark):
    from tests.builders import video_item, video_items
    items = video_items(spark, [video_item("fits", comments="2147483647"), video_item("int", comments="2147483648"),
                                video_item("long", views="9" * 20), video_item("text", likes="1k")])
    assert [r.video_id for r in normalize.normalize_videos(items).collect()] == ["fits"]
    aside = {r.video_id: r.reason for r in quality.quarantine_video_items(items).collect()}
    assert aside == dict.fromkeys(["int", "long", "text"], "bad_counter")


def test_failed_pages_count_each_earlier_comment_once(spark):
    from tests.builders import comment_item, comment_items
    failed = "processingFailure"
    items = comment_items(spark, [
        comment_item("v", 1, 1, 0, "a"), comment_item("v", 1, 1, 0, "a"), comment_item("v", 1, 2, 0, "a"),
        comment_item("v", 1, 2, 1, "b"), comment_item("v", 1, 2, 2, None), comment_item("v", 1, 3, 0, None, error=failed),
        comment_item("v", 1, 3, 0, None, error=failed), comment_item("v", 1, 4, 0, "c"),
        comment_item("v", 1, 5, 0, None, error=failed), comment_item("v", 2, 1, 0, None, error="commentsDisabled")])
    got = quality.comment_fetch_errors(items).orderBy("run_id", "page_no").collect()
    assert [tuple(r) for r in got] == [("v", 1, 3, failed, 2), ("v", 1, 5, failed, 3), ("v", 2, 1, "commentsDisabled", 0)]


def test_channels_without_a_time_get_the_load_time(spark):
    from reelscope.operators.maintenance import conform
    given = spark.createDataFrame([("a", "A")], "channel_id string, channel_name string")
    assert conform(given, "channels").first().updated_at is not None


def test_slicers_reach_dashboard_jobs_from_the_command_line(monkeypatch):
    import datetime as dt

    import pytest

    from reelscope import __main__ as runner
    from reelscope.operators.dashboard import Slice
    seen = []

    def job(spark, root, s=Slice(labels=("Positive",))):
        seen.append(s)
        raise InterruptedError  # before anything is written
    monkeypatch.setattr(runner, "build_session", lambda **_: None)
    monkeypatch.setattr(runner, "JOBS", {"sliced": job, "plain": lambda spark, root: None})
    with pytest.raises(InterruptedError):
        runner.main(["sliced", "in", "out", "--bucket", "Short", "--bucket", "Long", "--from", "2026-02-01"])
    assert seen == [Slice(buckets=("Short", "Long"), date_from=dt.date(2026, 2, 1), labels=("Positive",))]
    with pytest.raises(SystemExit):
        runner.main(["plain", "in", "out", "--bucket", "Short"])


def test_extracted_videos_are_shuffled_once(spark, tiny_dir):
    """Videos stay where their copies were removed when the uploads are looked up."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = extract_runs(Landing(spark, tiny_dir)).videos._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(video_id" in plan
        assert not re.search(r"hashpartitioning\(video_id#\d+, run_id#\d+L, channel_id", plan)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_waiting_comments_are_counted_without_their_texts(spark):
    comments = spark.createDataFrame(
        [("a", "v", "text", None, None), ("b", "v", "", None, None), ("c", "v", None, None, None), ("d", "v", "text", None, 0.5)],
        "comment_id string, video_id string, comment_text string, published_at timestamp, sentiment_compound double")
    got = scoring_backlog(comments, spark.createDataFrame([("d",)], "comment_id string"))
    assert [tuple(r) for r in got.collect()] == [("v", 1, None, 1)]
    joined = got._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[1]
    assert "Project [comment_id" in joined and not re.search(r"Project \[[^\]]*, comment_text#\d+[,\]]", joined)
