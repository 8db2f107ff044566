"""Jobs over the landed records: normalisation, extraction and landing checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import extract as extract_ops
from reelscope.plans.common import landing
from reelscope.session import fresh_dir
from reelscope.sources import normalize, pages, quality


def normalize_channels(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_channels(landing(spark, root).channel_items)


def select_uploads(spark: SparkSession, root: str) -> DataFrame:
    lnd = landing(spark, root)
    return normalize.select_uploads(lnd.channel_items, lnd.playlist_items)


def normalize_videos(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_videos(landing(spark, root).video_items)


def normalize_comments(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_comments(landing(spark, root).comment_items)


def explode_tags(spark: SparkSession, root: str) -> DataFrame:
    return normalize.explode_tags(normalize.normalize_videos(landing(spark, root).video_items))


def extract_runs(spark: SparkSession, root: str, run_ids=None) -> DataFrame:
    """Extract each run, write its four tables, and count the written rows."""
    lnd = landing(spark, root)
    written = extract_ops.write_extract(lnd, fresh_dir(spark, "runs"), run_ids)
    all_runs = lnd.channel_items.select("run_id").distinct()
    if run_ids is not None:
        all_runs = all_runs.filter(F.col("run_id").isin(list(run_ids)))
    return extract_ops.run_table_counts(written, all_runs)


def quarantine_video_items(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantined items with their reason and return them."""
    out = fresh_dir(spark, "quarantine")
    quality.quarantine_video_items(landing(spark, root).video_items).write.parquet(out)
    return spark.read.parquet(out)


def comment_fetch_errors(spark: SparkSession, root: str) -> DataFrame:
    return quality.comment_fetch_errors(landing(spark, root).comment_items)


def landing_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.landing_duplicates(landing(spark, root))


def roster_coverage(spark: SparkSession, root: str) -> DataFrame:
    lnd = landing(spark, root)
    return quality.roster_coverage(lnd.channel_roster, lnd.channel_items)


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_landings(landing(spark, root))


def read_response_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per item of the raw response pages.

    The items in the layout of the landed record sets, and the broken pages with
    their bodies, are written to ``out`` (a new folder unless given).
    """
    path = fresh_dir(spark, "parsed-pages")
    pages.parsed_pages(landing(spark, root).response_pages).write.parquet(path)
    parsed = spark.read.parquet(path)
    pages.landed_records(parsed).write(out or fresh_dir(spark, "pages"))
    return pages.read_response_pages(parsed)


def incomplete_fetches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How each request for response pages ended; those to repeat are written to ``out``."""
    found = pages.incomplete_fetches(pages.parsed_pages(landing(spark, root).response_pages))
    pages.requests_to_repeat(found).write.parquet(out or fresh_dir(spark, "repeat"))
    return found
