"""CSV round trips and streaming restarts.

All comment texts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from reelscope import schemas
from reelscope.sources import normalize
from reelscope.sources.landing import Landing
from reelscope.streaming import comments as comment_streams
from reelscope.streaming import videos as video_streams
from tests import builders

T0 = dt.datetime(2026, 3, 1, 8, 30, 15, 123456)


def _write_pages(spark, rows, path):
    builders.comment_items(spark, rows).write.mode("append").parquet(path)


def test_comment_landing_survives_restart_repeats_and_late_pages(spark, tmp_path):
    source, sink, ckpt = str(tmp_path / "pages"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    first = [builders.comment_item("v1", 2, 1, i, f"c{i}") for i in range(3)]
    _write_pages(spark, first, source)
    comment_streams.start_comment_landing(spark, source, sink, ckpt)
    assert comment_streams.read_landed_comments(spark, sink).count() == 3
    # A re-landed copy of the same page, an older run arriving late and a failed page.
    later = first + [builders.comment_item("v1", 1, 1, 0, "c0"), builders.comment_item("v1", 2, 2, 0, None, error="x")]
    _write_pages(spark, later, source)
    comment_streams.start_comment_landing(spark, source, sink, ckpt)
    comment_streams.start_comment_landing(spark, source, sink, ckpt)
    got = sorted((r.comment_id, r.run_id) for r in comment_streams.read_landed_comments(spark, sink).collect())
    assert got == [("c0", 1), ("c0", 2), ("c1", 2), ("c2", 2)]


def test_video_state_keeps_the_newest_run_even_when_it_arrives_first(spark, tmp_path):
    source, table, ckpt = str(tmp_path / "items"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    builders.video_items(spark, [builders.video_item("v1", run_id=3, views="300")]).write.parquet(source)
    video_streams.start_video_state(spark, source, table, ckpt)
    late = [builders.video_item("v1", run_id=1, views="100"), builders.video_item("v2", run_id=1, views="7")]
    builders.video_items(spark, late).write.mode("append").parquet(source)
    video_streams.start_video_state(spark, source, table, ckpt)
    got = {r.video_id: (r.run_id, r.views) for r in video_streams.read_video_state(spark, table).collect()}
    assert got == {"v1": (3, 300), "v2": (1, 7)}


def test_label_counts_follow_the_earliest_run(spark, tmp_path):
    source, base = str(tmp_path / "pages"), str(tmp_path / "job")
    _write_pages(spark, [builders.comment_item("vB", 2, 1, 0, "c1"), builders.comment_item("vB", 2, 1, 1, "c2")], source)
    scores = spark.createDataFrame([("c1", Decimal("0.5"), T0, "x"), ("c2", Decimal("-0.5"), T0, "x")],
                                   schemas.COMMENT_SCORES)

    def run():
        stream = comment_streams.scored_comment_stream(comment_streams.comment_item_stream(spark, source), scores)
        comment_streams.start_earliest_counts(stream, comment_streams.LABEL_FIELDS, comment_streams.label_keys,
                                              f"{base}/state", f"{base}/counts", f"{base}/ckpt")

    def counts():
        return sorted(tuple(r) for r in comment_streams.read_counts(spark, f"{base}/counts",
                                                                         comment_streams.LABEL_KEY_SCHEMA).collect())

    run()
    assert counts() == [("vB", "Negative", 1), ("vB", "Positive", 1)]
    # An older run arrives late and moves c1 to another video; a repeat changes nothing.
    _write_pages(spark, [builders.comment_item("vA", 1, 1, 0, "c1"), builders.comment_item("vB", 2, 1, 1, "c2")], source)
    run()
    run()
    assert counts() == [("vA", "Positive", 1), ("vB", "Negative", 1)]
    state = comment_streams.read_earliest_per_comment(spark, f"{base}/state", comment_streams.LABEL_FIELDS)
    assert sorted((r.comment_id, r.run_id, r.video_id) for r in state.collect()) == [("c1", 1, "vA"), ("c2", 2, "vB")]


def test_hourly_volume_moves_with_the_earliest_run(spark, tmp_path):
    source, base = str(tmp_path / "pages"), str(tmp_path / "job")
    _write_pages(spark, [builders.comment_item("v", 3, 1, 0, "c1", published="2026-05-01T10:15:00Z"),
                         builders.comment_item("v", 3, 1, 1, "c2", published="2026-05-01T10:45:00Z")], source)

    def run():
        stream = comment_streams.keyed_comment_rows(comment_streams.comment_item_stream(spark, source))
        comment_streams.start_earliest_counts(stream, comment_streams.HOUR_FIELDS, comment_streams.hour_keys,
                                              f"{base}/state", f"{base}/counts", f"{base}/ckpt")

    run()
    _write_pages(spark, [builders.comment_item("v", 1, 1, 0, "c1", published="2026-05-01T09:59:59Z")], source)
    run()
    got = sorted((r.hour_start.hour, r.comments) for r in comment_streams.read_counts(
        spark, f"{base}/counts", comment_streams.HOUR_KEY_SCHEMA).collect())
    assert got == [(9, 1), (10, 1)]


def test_json_landing_reads_like_parquet(spark, odd_dir, tmp_path):
    parquet = Landing(spark, odd_dir)
    for name in ("video_items", "comment_items"):
        parquet.table(name).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(
            str(tmp_path / f"{name}.json"))
    as_json = Landing(spark, str(tmp_path), fmt="json")
    for build, name in ((normalize.normalize_videos, "video_items"), (normalize.normalize_comments, "comment_items")):
        a = sorted(map(tuple, build(parquet.table(name)).drop("tags").collect()), key=str)
        b = sorted(map(tuple, build(as_json.table(name)).drop("tags").collect()), key=str)
        assert a == b


def test_a_stream_without_a_batch_reads_as_no_videos(spark, tmp_path):
    assert video_streams.read_video_state(spark, str(tmp_path / "none")).count() == 0


def test_many_small_batches_and_restarts_give_the_same_state(spark, tmp_path):
    source, table, ckpt = str(tmp_path / "items"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    for run in (2, 4, 1, 3):
        builders.video_items(spark, [builders.video_item(f"v{run % 2}", run_id=run, views=str(run))]).write.mode(
            "append").parquet(source)
        video_streams.start_video_state(spark, source, table, ckpt)
    got = {r.video_id: (r.run_id, r.views) for r in video_streams.read_video_state(spark, table).collect()}
    assert got == {"v0": (4, 4), "v1": (3, 3)}
