"""Approximate summaries against brute force, and the shape of the physical plans."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from reelscope.functions import times
from reelscope.plans import common, landing_jobs, report_jobs
from reelscope.sources import normalize


def _rank_ok(values, v, target, tolerance):
    ordered = sorted(values)
    return any(x == v and abs((i + 1) - target) <= tolerance for i, x in enumerate(ordered))


def test_approx_median_per_slot(spark, small_dir):
    videos = common.current(spark, small_dir).videos
    ts = F.col("published_at")
    exact = defaultdict(list)
    for r in videos.select(times.weekday_name(ts).alias("d"), F.hour(ts).alias("h"), "engagement_rate").collect():
        exact[(r.d, r.h)].append(float(r.engagement_rate))
    got = report_jobs.publishing_windows_approx(spark, small_dir).collect()
    assert {(r.day_of_week, r.hour_of_day) for r in got} == {k for k, v in exact.items() if len(v) >= 2}
    for r in got:
        vals = exact[(r.day_of_week, r.hour_of_day)]
        assert r.videos == len(vals)
        assert _rank_ok(vals, r.approx_median_engagement_rate, len(vals) / 2, max(0.01 * len(vals), 1))


def test_approx_view_percentiles(spark, small_dir):
    videos = common.current(spark, small_dir).videos
    exact = defaultdict(list)
    for r in videos.select("channel_id", "views").collect():
        exact[r.channel_id].append(r.views)
    for r in report_jobs.channel_view_percentiles_approx(spark, small_dir).collect():
        vals = exact[r.channel_id]
        tol = max(0.01 * len(vals), 1)
        for q, v in ((0.5, r.p50_views), (0.9, r.p90_views), (0.99, r.p99_views)):
            assert _rank_ok(vals, v, math.ceil(q * len(vals)), tol)
        assert r.p50_views <= r.p90_views <= r.p99_views


def test_approx_distinct_commenters(spark, small_dir):
    lnd = common.landing(spark, small_dir)
    videos = common.current(spark, small_dir).videos
    rows = normalize.comment_rows(lnd.comment_items).join(videos.select("video_id", "channel_id"), "video_id")
    exact = {r.channel_id: (r.c, r.a) for r in rows.groupBy("channel_id").agg(
        F.count_distinct("comment_id").alias("c"), F.count_distinct("author").alias("a")).collect()}
    got = report_jobs.distinct_commenters_approx(spark, small_dir).collect()
    assert {r.channel_id for r in got} == set(exact)
    for r in got:
        assert r.comments == exact[r.channel_id][0]
        assert abs(r.commenters - exact[r.channel_id][1]) <= 0.05 * exact[r.channel_id][1]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_caps_take_a_partial_top_n_before_the_shuffle(spark, tiny_dir):
    plan = _plan(landing_jobs.normalize_comments(spark, tiny_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_and_columns_reach_the_scan(spark, tiny_dir):
    plan = landing_jobs.comment_fetch_errors(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(error)]" in plan
    assert "ReadSchema: struct<video_id:string,run_id:bigint,page_no:int,error:string>" in plan
