"""Upserts, the audit gate, cascade deletes and the run loader."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope import schemas
from reelscope.operators import maintenance
from reelscope.operators.extract import RunTables, write_extract
from reelscope.operators.store import KeyedStore, ingest
from reelscope.operators.stored import StoredTables, current_comments_state
from reelscope.plans import store_jobs
from reelscope.sources.landing import Landing
from tests import builders

T0 = dt.datetime(2026, 1, 1)


def _videos(spark, rows):
    return spark.createDataFrame(rows, schemas.stored_schema("videos"))


def _video(vid, channel, views, sentiment=None):
    return (vid, channel, "t", T0, 60, "Short", views, 1, 1, Decimal("1.0000"), Decimal("1.0000"),
            Decimal("1.0000"), Decimal("1.00"), sentiment)


def test_upsert_refreshes_only_update_columns(spark):
    target = _videos(spark, [_video("v1", "chA", 10, Decimal("0.5000")), _video("v3", "chA", 30)])
    batch = _videos(spark, [_video("v1", "chB", 20, None), _video("v2", "chB", 5)])
    cols = ["title", "published_at", "duration_seconds", "duration_bucket", "views", "likes",
            "comments_count", "engagement_rate", "idr", "vii", "vvi"]
    got = {r.video_id: r for r in maintenance.upsert(target, batch, ["video_id"], cols).collect()}
    assert set(got) == {"v1", "v2", "v3"}
    assert (got["v1"].views, got["v1"].channel_id, got["v1"].avg_sentiment) == (20, "chA", Decimal("0.5000"))
    assert (got["v2"].channel_id, got["v3"].views) == ("chB", 30)


def test_upsert_overwrites_with_null_and_ignores_empty_batch(spark):
    target = _videos(spark, [_video("v1", "chA", 10)])
    batch = _videos(spark, [_video("v1", "chA", None)])
    assert maintenance.upsert(target, batch, ["video_id"], ["views"]).first().views is None
    empty = _videos(spark, [])
    assert [tuple(r) for r in maintenance.upsert(target, empty, ["video_id"], ["views"]).collect()] == \
        [tuple(r) for r in target.collect()]


def test_edited_comment_keeps_its_stored_score(spark):
    comments = spark.createDataFrame(
        [("c1", "v1", 1, "great video", 1, T0, T0), ("c1", "v9", 2, "edited: meh", 3, T0, T0 + dt.timedelta(days=1))],
        "comment_id string, video_id string, run_id bigint, comment_text string, comment_likes int, "
        "published_at timestamp, updated_at timestamp")
    scores = spark.createDataFrame([("c1", Decimal("0.6249"), T0, "v1")], schemas.COMMENT_SCORES)
    r = current_comments_state(RunTables(None, None, comments, None), scores).first()
    assert (r.video_id, r.comment_text, r.comment_likes) == ("v1", "edited: meh", 3)
    assert (r.sentiment_compound, r.sentiment_label) == (Decimal("0.6249"), "Positive")
    assert r.scored_at < r.updated_at


def _nullable(table):
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schemas.stored_schema(table)])


def test_audit_counts_each_rule(spark):
    channels = spark.createDataFrame([("chA", "A", 1, 1, 1, T0), ("chA", None, 1, 1, 1, T0)],
                                     _nullable("channels"))
    videos = _videos(spark, [_video("v1", "chA", 1), _video("v2", "chZ", 1)])
    comments = spark.createDataFrame([("c1", "v1", "x", 0, None, "Happy", T0), ("c2", "v7", "y", 0, None, None, T0)],
                                     schemas.stored_schema("comments"))
    tags = spark.createDataFrame([("v1", "a" * 300), ("v1", "a" * 300)], schemas.stored_schema("video_tags"))
    got = {(r.table_name, r.rule): r.violations for r in
           maintenance.audit_constraints(StoredTables(channels, videos, comments, tags)).collect()}
    assert got[("channels", "key_unique")] == 1 and got[("channels", "not_null")] == 1
    assert got[("videos", "channel_ref")] == 1
    assert got[("comments", "label_domain")] == 1 and got[("comments", "video_ref")] == 1
    assert got[("video_tags", "key_unique")] == 1 and got[("video_tags", "length")] == 2
    assert got[("videos", "numeric_range")] == 0 and len(got) == 16


def test_cascade_delete_removes_children(spark):
    channels = spark.createDataFrame([("chA", "A", 1, 1, 1, T0), ("chB", "B", 1, 1, 1, T0)],
                                     schemas.stored_schema("channels"))
    videos = _videos(spark, [_video("v1", "chA", 1), _video("v2", "chB", 1)])
    comments = spark.createDataFrame([("c1", "v1", "x", 0, None, None, T0), ("c2", "v2", "y", 0, None, None, T0)],
                                     schemas.stored_schema("comments"))
    tags = spark.createDataFrame([("v1", "a"), ("v2", "b")], schemas.stored_schema("video_tags"))
    keep = spark.createDataFrame([("chA",)], "channel_id string")
    result = maintenance.cascade_delete(StoredTables(channels, videos, comments, tags), keep)
    report = {r.table_name: (r.rows_removed, r.rows_left) for r in result.report.collect()}
    assert report == {"channels": (1, 1), "videos": (1, 1), "comments": (1, 1), "video_tags": (1, 1)}
    assert [r.comment_id for r in result.kept.comments.collect()] == ["c1"]


def _tiny_landing(spark, root, bad_second_run: bool = False, likes=("40", "40")):
    """Two runs of one channel with one video and two comments (made-up records)."""
    fetched = {1: dt.datetime(2026, 11, 1, 2), 2: dt.datetime(2026, 12, 6, 2)}
    spark.createDataFrame([("UCa", "A", True, T0)], schemas.CHANNEL_ROSTER).write.parquet(f"{root}/channel_roster.parquet")
    chans = [builders.channel_item("UCa", 1, title="A", fetched=fetched[1]),
             builders.channel_item("UCa", 2, title=None if bad_second_run else "A2", fetched=fetched[2])]
    builders.channel_items(spark, chans).write.parquet(f"{root}/channel_items.parquet")
    spark.createDataFrame([("UUa", r, 1, 0, fetched[r], fetched[r], ("v1", None)) for r in (1, 2)],
                          schemas.PLAYLIST_ITEMS).write.parquet(f"{root}/playlist_items.parquet")
    vids = [builders.video_item("v1", "UCa", r, views=str(100 * r), likes=likes[r - 1], comments="10001" if likes[r - 1] == "1"
                                else "10", tags=[" New ", "new"], fetched=fetched[r]) for r in (1, 2)]
    builders.video_items(spark, vids).write.parquet(f"{root}/video_items.parquet")
    coms = [builders.comment_item("v1", r, 1, i, f"c{i}", text="good" if i else "bad") for r in (1, 2) for i in (0, 1)]
    builders.comment_items(spark, coms).write.parquet(f"{root}/comment_items.parquet")
    spark.createDataFrame([("c1", Decimal("0.4404"), T0, "v1")], schemas.COMMENT_SCORES).write.parquet(
        f"{root}/comment_scores.parquet")
    spark.createDataFrame([("good", Decimal("1.9"))], schemas.SENTIMENT_LEXICON).write.parquet(
        f"{root}/sentiment_lexicon.parquet")
    return Landing(spark, root)


def test_ingest_rejects_a_run_whole_and_reruns_change_nothing(spark, tmp_path):
    landing = _tiny_landing(spark, str(tmp_path / "landing"), bad_second_run=True)
    store = str(tmp_path / "store")
    first = ingest(landing, store)
    assert first.state.runs == {1: "loaded", 2: "rejected"}
    ch = first.tables().channels.first()
    assert (ch.channel_name, first.tables().videos.first().views) == ("A", 100)
    report = {r.table_name: (r.row_count, r.rejected_runs) for r in first.summary().collect()}
    assert report == {"channels": (1, 1), "videos": (1, 1), "comments": (2, 1), "video_tags": (1, 1)}
    again = ingest(landing, store)
    assert again.state == first.state


def test_ingest_loads_runs_in_order_with_sentiment(spark, tmp_path):
    landing = _tiny_landing(spark, str(tmp_path / "landing"), bad_second_run=False)
    result = ingest(landing, str(tmp_path / "store"))
    tables = result.tables()
    v = tables.videos.first()
    assert (v.views, v.avg_sentiment) == (200, Decimal("0.4404"))
    assert tables.channels.first().channel_name == "A2"
    labels = {r.comment_id: r.sentiment_label for r in tables.comments.collect()}
    assert labels == {"c0": None, "c1": "Positive"}
    assert result.state.runs == {1: "loaded", 2: "loaded"}


def test_upsert_is_idempotent(spark):
    target = _videos(spark, [_video("v1", "chA", 10), _video("v2", "chA", 20)])
    batch = _videos(spark, [_video("v2", "chB", 25), _video("v3", "chB", 5)])
    once = maintenance.upsert(target, batch, ["video_id"], ["views"])
    twice = maintenance.upsert(once, batch, ["video_id"], ["views"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_a_version_left_half_written_is_ignored_on_restart(spark, tmp_path):
    landing = _tiny_landing(spark, str(tmp_path / "landing"), bad_second_run=False)
    store = str(tmp_path / "store")
    ingest(landing, store, run_ids=[1])
    # A stop after writing the next version's tables but before its state.
    maintenance.write_tables(KeyedStore(spark, store).tables(), f"{store}/v000002")
    assert KeyedStore(spark, store).state.version == 1
    assert ingest(landing, store).state.runs == {1: "loaded", 2: "loaded"}
    assert KeyedStore(spark, store).tables().videos.first().views == 200
    assert KeyedStore(spark, store).state.version == 3


def test_stored_tables_do_not_depend_on_partitioning(spark, odd_dir):
    from reelscope.operators.stored import build_current
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            stored = build_current(Landing(spark, odd_dir)).stored
            results.append({name: sorted(map(tuple, df.collect()), key=str) for name, df in stored.by_name().items()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_an_oversized_indicator_rejects_its_run_and_no_other(spark, tmp_path):
    """One like and 10,001 comments give an interaction depth of 1,000,100."""
    late = ingest(_tiny_landing(spark, str(tmp_path / "late"), likes=("40", "1")), str(tmp_path / "s1"))
    assert late.state.runs == {1: "loaded", 2: "rejected"}
    assert late.tables().videos.first().views == 100
    early = ingest(_tiny_landing(spark, str(tmp_path / "early"), likes=("1", "40")), str(tmp_path / "s2"))
    assert early.state.runs == {1: "rejected", 2: "loaded"}
    assert early.tables().videos.first().views == 200


def test_audit_counts_an_oversized_indicator(spark, tmp_path):
    root = str(tmp_path / "landing")
    _tiny_landing(spark, root, likes=("40", "1"))
    found = {(r.table_name, r.rule): r.violations for r in store_jobs.audit_constraints(spark, root).collect()}
    assert found.pop(("videos", "numeric_range")) == 1
    assert not any(found.values())
    assert store_jobs.videos_current(spark, root).first().idr is None


def test_written_runs_keep_tags_apart_from_videos(spark, tmp_path):
    landing = _tiny_landing(spark, str(tmp_path / "landing"))
    write_extract(landing, str(tmp_path / "runs"))
    assert "tags" not in spark.read.parquet(str(tmp_path / "runs/videos")).columns
    tags = spark.read.parquet(str(tmp_path / "runs/video_tags")).select("run_id", "video_id", "tag")
    assert sorted(map(tuple, tags.collect())) == [(1, "v1", "new"), (2, "v1", "new")]


def test_a_file_rewritten_in_place_gives_new_stored_tables(spark, tmp_path):
    root = str(tmp_path / "landing")
    _tiny_landing(spark, root)
    assert store_jobs.channels_current(spark, root).first().channel_name == "A2"
    builders.channel_items(spark, [builders.channel_item("UCa", 2, title="B2")]).write.mode("overwrite").parquet(
        f"{root}/channel_items.parquet")
    assert store_jobs.channels_current(spark, root).first().channel_name == "B2"
