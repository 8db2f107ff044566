"""The keyed store: small updates give the same tables as loading everything at once."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from reelscope import schemas
from reelscope.operators import store as store_ops
from reelscope.operators.store import TABLES, KeyedStore
from reelscope.operators.stored import build_current
from reelscope.plans import store_jobs
from reelscope.sources import pages
from reelscope.plans.common import current
from reelscope.sources.landing import Landing
from tests.conftest import assert_same_rows

#: Columns that don't count as an update.
QUIET = {"updated_at", "avg_sentiment"}


def by_key(tables):
    """Every table's rows by key."""
    return {name: {tuple(r[k] for k in schemas.STORED_KEYS[name]): r.asDict() for r in df.collect()}
            for name, df in tables.by_name().items()}


@pytest.fixture(scope="module")
def topped_up(spark, tiny_dir, tmp_path_factory):
    """The store after all top-ups, and its report."""
    root = str(tmp_path_factory.mktemp("topups") / "store")
    return KeyedStore, root, store_jobs.load_topups(spark, tiny_dir, root).collect()


def test_topups_give_the_tables_of_one_landing_with_all_runs(spark, tiny_dir, topped_up, tmp_path):
    landing = Landing(spark, tiny_dir)
    records = pages.landed_records(pages.parsed_pages(landing.response_pages))
    for name in ("channel_items", "playlist_items", "video_items", "comment_items"):
        landing.table(name).unionByName(getattr(records, name)).write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("channel_roster", "comment_scores"):
        landing.table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    whole = by_key(build_current(Landing(spark, str(tmp_path))).stored)
    store, root, report = topped_up
    assert by_key(store(spark, root).tables()) == whole

    before, runs = by_key(store_jobs.current(spark, tiny_dir).tables()), sorted({r.run_id for r in report})
    assert len(report) == 4 * len(runs) > 0
    for name in TABLES:
        rows = [r for r in sorted(report) if r.table_name == name]
        assert rows[-1].row_count == len(whole[name])
        assert sum(r.inserted for r in rows) == len(whole[name]) - len(before[name])
        changed = sum(any(before[name][k][c] != row[c] for c in row if c not in QUIET)
                      for k, row in whole[name].items() if k in before[name])
        assert changed <= sum(r.updated for r in rows)


def test_loading_topups_again_writes_nothing(spark, tiny_dir, topped_up):
    store, root, report = topped_up
    files = sorted(p for p in Path(root).rglob("*"))
    assert store_jobs.load_topups(spark, tiny_dir, root).collect() == report
    assert sorted(p for p in Path(root).rglob("*")) == files


def test_new_scores_touch_only_the_buckets_of_their_comments_and_videos(spark, tiny_dir, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "store"), buckets=32)
    store.create(store_jobs.current(spark, tiny_dir).tables())
    first = by_key(store.tables())
    key, comment = next((k, c) for k, c in sorted(first["comments"].items()) if c["sentiment_compound"] is None)
    scores = spark.createDataFrame([(*key, Decimal("0.5")), ("unknown", Decimal("1"))],
                                   "comment_id string, sentiment_compound decimal(6,4)")
    files = dict(store.state.files)
    assert store.apply_scores(scores) == 1 and store.apply_scores(scores) == 0
    moved = [table for (table, bucket), version in KeyedStore(spark, store.root).state.files.items()
             if files[table, bucket] != version]
    assert sorted(moved) == ["comments", "videos"]
    after = by_key(store.tables())
    assert after["comments"][key]["sentiment_label"] == "Positive"
    given = [c["sentiment_compound"] for c in after["comments"].values()
             if c["video_id"] == comment["video_id"] and c["sentiment_compound"] is not None]
    video = after["videos"][comment["video_id"],]
    assert abs(video["avg_sentiment"] - sum(given) / len(given)) <= Decimal("0.00005")
    assert {k: v for k, v in after["videos"].items() if v != video} == {
        k: v for k, v in first["videos"].items() if v["video_id"] != video["video_id"]}


def test_a_new_store_has_more_buckets_for_more_comments(spark, tiny_dir, monkeypatch):
    landing = Landing(spark, tiny_dir)
    assert store_ops.enough_buckets(landing) == 8
    monkeypatch.setattr(store_ops, "BUCKET_ITEMS", 20)
    assert store_ops.enough_buckets(landing) == -(-landing.comment_items.count() // 20) > 8


@pytest.mark.parametrize("few", [0, 10**9])
def test_runs_load_alike_whether_or_not_their_keys_go_to_every_task(spark, tiny_dir, monkeypatch, tmp_path, few):
    monkeypatch.setattr(store_ops, "FEW_ROWS", few)
    loaded = store_ops.ingest(Landing(spark, tiny_dir), str(tmp_path / "store")).tables()
    expected = current(spark, tiny_dir)
    for name in ("videos", "comments"):
        columns = [c for c in getattr(expected, name).columns if c != "updated_at"]
        assert_same_rows(getattr(loaded, name).select(*columns), columns,
                         [tuple(r) for r in getattr(expected, name).select(*columns).collect()])
