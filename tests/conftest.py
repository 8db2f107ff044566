"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from pathlib import Path

import pytest

from reelscope.session import build_session

LANDED = ["channel_roster", "channel_items", "playlist_items", "video_items", "comment_items", "comment_replies",
          "comment_scores", "response_pages", "sentiment_lexicon"]


def data_dir() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return Path(root)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[4]", app_name="reelscope-tests", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(checkpoints),
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = data_dir() / "odd"
    if not path.exists():
        pytest.skip("no odd tables next to the scale folders")
    return str(path)


def duckdb_rows(root: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if v != v else round(v, 9)
    return v


def sorted_rows(rows):
    normed = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(normed, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(df, columns, rows):
    assert df.columns == list(columns), (df.columns, columns)
    got = sorted_rows([tuple(r) for r in df.collect()])
    want = sorted_rows(rows)
    if got != want:
        only_got = [r for r in got if r not in want][:5]
        only_want = [r for r in want if r not in got][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only Spark: {only_got}; only SQL: {only_want}")
