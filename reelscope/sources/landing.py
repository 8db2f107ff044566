"""Readers for the landed API records.

A landing folder holds one Parquet dataset per record set, named
``<folder>/<record set>.parquet``. Each is read with its declared nested
schema (:mod:`reelscope.schemas`), so Parquet prunes unread struct fields and
pushes filters on top-level columns into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelscope import schemas

FORMATS = ("parquet", "json")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_landed(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One landed record set with its declared schema.

    ``fmt="json"`` reads API responses landed as JSON lines (one record per
    line, API field names) with the same schema; a field the schema does
    not declare is ignored and a missing one reads as NULL.
    """
    if fmt not in FORMATS:
        raise ValueError(f"landing format must be one of {FORMATS}")
    reader = spark.read.schema(schemas.LANDED[name])
    path = table_path(root, name, fmt)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.parquet(path)


@dataclass(frozen=True)
class Landing:
    """Lazy handles on every landed record set under one folder."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name, self.fmt)

    @property
    def channel_roster(self) -> DataFrame:
        return self.table("channel_roster")

    @property
    def channel_items(self) -> DataFrame:
        return self.table("channel_items")

    @property
    def playlist_items(self) -> DataFrame:
        return self.table("playlist_items")

    @property
    def video_items(self) -> DataFrame:
        return self.table("video_items")

    @property
    def comment_items(self) -> DataFrame:
        return self.table("comment_items")

    @property
    def comment_replies(self) -> DataFrame:
        return self.table("comment_replies")

    @property
    def comment_scores(self) -> DataFrame:
        return self.table("comment_scores")

    @property
    def response_pages(self) -> DataFrame:
        return self.table("response_pages")

    @property
    def sentiment_lexicon(self) -> DataFrame:
        return self.table("sentiment_lexicon")
