"""Jobs producing, checking and exporting the four stored tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import maintenance
from reelscope.operators.store import KeyedStore, enough_buckets, ingest
from reelscope.plans.common import current, landing
from reelscope.session import fresh_dir
from reelscope.sources import csv_export, pages


def channels_current(spark: SparkSession, root: str) -> DataFrame:
    return current(spark, root).channels


def videos_current(spark: SparkSession, root: str) -> DataFrame:
    return current(spark, root).videos


def comments_current(spark: SparkSession, root: str) -> DataFrame:
    return current(spark, root).comments


def video_tags_current(spark: SparkSession, root: str) -> DataFrame:
    return current(spark, root).video_tags


def ingest_runs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load all pending runs into a store (a new one unless given) and report."""
    lnd = landing(spark, root)
    return ingest(lnd, store or fresh_dir(spark, "store"), buckets=enough_buckets(lnd)).summary()


def load_topups(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the runs of the raw response pages on top of the landed runs.

    A new store starts from the stored tables of all landed runs; one that has
    them already only takes the runs it doesn't know. Returns what each run
    inserted, updated and left unchanged.
    """
    lnd, folder = landing(spark, root), fresh_dir(spark, "pages")
    keyed = KeyedStore(spark, store or fresh_dir(spark, "store"), enough_buckets(lnd))
    if not keyed.state.version:
        keyed.create(current(spark, root).tables())
    parsed = f"{folder}/parsed"
    pages.parsed_pages(lnd.response_pages).write.parquet(parsed)
    pages.landed_records(spark.read.parquet(parsed)).write(folder)
    runs = [r[0] for r in lnd.response_pages.select("run_id").distinct().collect()]  # one value per run
    return ingest(pages.PageLanding(spark, root, items=folder), keyed.root, runs).load_report()


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    stored = current(spark, root)
    return maintenance.audit_constraints(replace(stored.tables(), videos=stored.exact_videos))


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Drop channels missing from the latest run, write the rest, report counts."""
    lnd = landing(spark, root)
    items = lnd.channel_items
    latest_run = items.agg(F.max("run_id")).scalar()
    keep = items.filter(F.col("run_id") == latest_run).select(F.col("id").alias("channel_id"))
    result = maintenance.cascade_delete(current(spark, root).tables(), keep)
    maintenance.write_tables(result.kept, fresh_dir(spark, "after-delete"))
    return result.report


def videos_export(spark: SparkSession, root: str) -> DataFrame:
    stored = current(spark, root)
    return csv_export.export_videos(stored.videos, stored.channels)


def csv_export_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export all four tables as CSV, check each as read back, and return the comments so read."""
    return csv_export.export_checked(current(spark, root).tables(), fresh_dir(spark, "csv"))["comments"]
