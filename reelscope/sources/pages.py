"""Raw API response pages: their items in the landed layout, and what to fetch again.

A page's body is JSON text. It is parsed once into a variant, so that unknown
fields and any order of fields are fine, and a page that isn't one whole JSON
object is set aside without stopping the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope import schemas
from reelscope.functions import times
from reelscope.sources.landing import Landing, read_landed
from reelscope.sources.normalize import COMMENTS_PER_VIDEO, UPLOADS_PER_CHANNEL

#: Most items that a listing is asked for; it may stop there though more follow.
ITEM_CAPS = {"playlistItems": UPLOADS_PER_CHANNEL, "commentThreads": COMMENTS_PER_VIDEO}
#: What each endpoint's items are landed as, and what their requests ask for.
RECORD_SETS = {"channels": ("channel_items", None), "playlistItems": ("playlist_items", "playlist_id"),
               "videos": ("video_items", "channel_id"), "commentThreads": ("comment_items", "video_id")}


def _field(of: str, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(F.col(of), f"$.{path}", kind)


def parsed_pages(response_pages: DataFrame) -> DataFrame:
    """Each page once, with ``page``, its body as a variant; null if it isn't one JSON object.

    The parser stops after the first value, so the body is parsed as the only
    element of a list and as the value of a field: nothing can follow it in both.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"page":'), "body", F.lit("}")))
    whole = (F.col("body").rlike(r"^[ \t\r\n]*\{") & named.isNotNull()
             & F.try_variant_get(F.col("_listed"), "$[1]", "variant").isNull())
    return (response_pages.dropDuplicates(["page_id"]).withColumn("_listed", listed)
            .withColumn("page", F.when(whole, F.try_variant_get(F.col("_listed"), "$[0]", "variant"))).drop("_listed"))


def page_items(pages: DataFrame) -> DataFrame:
    """One row per item of the readable pages: ``item`` and its 0-based ``item_no``."""
    kept = ["page_id", "run_id", "endpoint", "request_id", "page_no", "fetched_at", "landed_at"]
    return pages.select(*kept, F.posexplode(_field("page", "items", "array<variant>")).alias("item_no", "item"))


def read_response_pages(pages: DataFrame) -> DataFrame:
    """Id, text, publication and views of every item of every readable page of :func:`parsed_pages`."""
    def by_endpoint(**paths: str) -> Column:
        found = F.lit(None).cast("string")
        for endpoint, path in paths.items():
            found = F.when(F.col("endpoint") == endpoint, _field("item", path)).otherwise(found)
        return found

    thread = "snippet.topLevelComment.snippet"
    playlist = F.col("endpoint") == "playlistItems"
    published = (F.when(playlist, _field("item", "contentDetails.videoPublishedAt"))
                 .when(F.col("endpoint") == "commentThreads", _field("item", f"{thread}.publishedAt"))
                 .otherwise(_field("item", "snippet.publishedAt")))
    return page_items(pages).select(
        "page_id", "item_no", "run_id", "endpoint", "request_id",
        F.when(playlist, _field("item", "contentDetails.videoId")).otherwise(_field("item", "id")).alias("item_id"),
        by_endpoint(channels="snippet.title", videos="snippet.title", commentThreads=f"{thread}.textOriginal")
        .alias("item_text"),
        times.parse_instant(published).alias("published_at"),
        _field("item", "statistics.viewCount").try_cast("bigint").alias("views"))


def incomplete_fetches(pages: DataFrame) -> DataFrame:
    """How every request ended: ``broken``, ``refused``, ``missing_page``, ``cut_short`` or ``complete``.

    ``pages`` comes from :func:`parsed_pages`.
    """
    error = _field("page", "error", "variant")
    page = pages.select(
        "run_id", "endpoint", "request_id", "page_no", F.col("page").isNull().alias("broken"),
        (error.isNotNull() & ~F.is_variant_null(error)).alias("refused"),
        (F.coalesce(_field("page", "nextPageToken"), F.lit("")) != "").alias("more"),
        F.coalesce(F.size(_field("page", "items", "array<variant>")), F.lit(0)).alias("items"))
    found = page.groupBy("run_id", "endpoint", "request_id").agg(
        F.count("*").alias("pages"), F.sum(F.greatest("items", F.lit(0))).alias("items"),
        F.max("broken").alias("_broken"), F.max("refused").alias("_refused"), F.max("page_no").alias("_last"),
        F.count_distinct(F.when(F.col("page_no") >= 1, F.col("page_no"))).alias("_numbers"),
        F.max(F.struct("page_no", "more")).getField("more").alias("_more"))
    cap = F.lit(None).cast("int")
    for endpoint, most in ITEM_CAPS.items():
        cap = F.when(F.col("endpoint") == endpoint, most).otherwise(cap)
    status = (F.when(F.col("_broken"), "broken").when(F.col("_refused"), "refused")
              .when(F.col("_numbers") < F.col("_last"), "missing_page")
              .when(F.col("_more") & (cap.isNull() | (F.col("items") < cap)), "cut_short").otherwise("complete"))
    return found.select("run_id", "endpoint", "request_id", "pages", "items", status.alias("status"))


def requests_to_repeat(fetches: DataFrame) -> DataFrame:
    """The requests of :func:`incomplete_fetches` worth sending again."""
    return fetches.where(F.col("status").isin("broken", "missing_page", "cut_short")).select(
        "run_id", "endpoint", "request_id", "status")


@dataclass(frozen=True)
class PageRecords:
    """Items in the layout of the landed record sets, and the pages set aside."""

    channel_items: DataFrame
    playlist_items: DataFrame
    video_items: DataFrame
    comment_items: DataFrame
    broken_pages: DataFrame

    def write(self, folder: str) -> None:
        """Write all five as Parquet, named like a landing's record sets."""
        for name, records in vars(self).items():
            records.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landed_records(pages: DataFrame) -> PageRecords:
    """Turn the pages of :func:`parsed_pages` into landed records.

    Of an id that comes twice in a run and endpoint only the item of the latest
    page counts; playlist entries all count. An error response to a request for
    comments becomes the failed page that a comment landing holds.
    """
    items = page_items(pages)

    def records(endpoint: str) -> DataFrame:
        name, request = RECORD_SETS[endpoint]
        layout = schemas.LANDED[name]
        here = [f.name for f in layout if f.name in items.columns]
        inner = [f for f in layout if f.name not in here and f.name not in (request, "error")]
        # A field of the wrong type is null; the rest of its item stays.
        item = F.from_json(F.to_json("item"), type(layout)(inner))
        found = items.where(F.col("endpoint") == endpoint).select(
            *{*here, "item_no"}, "page_id", F.col("request_id").alias(request or "_request"), item.alias("_item"))
        found = found.select("*", "_item.*").drop("_item")
        if endpoint != "playlistItems":
            found = found.groupBy("run_id", F.coalesce("id", F.concat_ws("/", "page_id", "item_no")).alias("_key")).agg(
                F.max_by(F.struct(*[c for c in found.columns if c != "run_id"]),
                         F.struct("fetched_at", "page_id", "item_no")).alias("_last")).select("run_id", "_last.*")
        if endpoint == "commentThreads":
            found = found.withColumn("error", F.lit(None).cast("string"))
        return found.select(*[F.col(f.name).cast(f.dataType) for f in layout])

    layout = schemas.COMMENT_ITEMS
    failure = F.coalesce(_field("page", "error.errors[0].reason"), _field("page", "error"))
    failed = (pages.where((F.col("endpoint") == "commentThreads") & failure.isNotNull())
              .withColumns({"video_id": F.col("request_id"), "item_no": F.lit(0), "error": failure}))
    failed = failed.select(*[(F.col(f.name) if f.name in failed.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in layout])
    return PageRecords(records("channels"), records("playlistItems"), records("videos"),
                       records("commentThreads").unionByName(failed),
                       pages.where(F.col("page").isNull()).drop("page"))


@dataclass(frozen=True)
class PageLanding(Landing):
    """A landing whose items come from written :class:`PageRecords`; the rest is read from ``root``."""

    items: str = ""

    def table(self, name: str) -> DataFrame:
        from_pages = name in PageRecords.__dataclass_fields__
        return read_landed(self.spark, self.items if from_pages else self.root, name, self.fmt)
