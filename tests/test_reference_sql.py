"""Every job with a SQL statement returns exactly what the statement returns.

The statements are evaluated by DuckDB over the same landed Parquet files;
the jobs run on Spark. Both are run on the small scale and on the odd
tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from reelscope.operators import reference_sql
from reelscope.plans.catalog import JOBS as CATALOG
from tests.conftest import assert_same_rows, duckdb_rows

JOBS = {name: job for name, job in CATALOG.items() if hasattr(reference_sql, name.upper() + "_SQL")}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    columns, rows = duckdb_rows(odd_dir, getattr(reference_sql, name.upper() + "_SQL"))
    assert_same_rows(JOBS[name](spark, odd_dir), columns, rows)


@pytest.mark.parametrize("name", ["channels_current", "videos_current", "comments_current",
                                  "video_tags_current", "channel_benchmark", "sentiment_quartiles",
                                  "publishing_windows", "content_lifecycle", "kpi_cards",
                                  "strategy_recommendation", "csv_export_round_trip"])
def test_matches_sql_on_small_scale(spark, small_dir, name):
    columns, rows = duckdb_rows(small_dir, getattr(reference_sql, name.upper() + "_SQL"))
    assert_same_rows(JOBS[name](spark, small_dir), columns, rows)
