"""Shared setup of the runnable jobs.

Most reports read the stored tables, which are derived from every landed run.
Each table is built when a job first asks for it, written to the shared
checkpoint folder and read back by every later job, of other applications too.
Its folder is named for the files it was made from (path, size and time of
each), so changed inputs get a new table.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope import schemas
from reelscope.functions.indicators import fit_stored_types
from reelscope.operators import stored as stored_ops
from reelscope.operators.extract import RunTables, extract_runs, run_comments, run_tags
from reelscope.operators.store import KeyedStore
from reelscope.operators.stored import StoredTables
from reelscope.session import checkpoint_root, complete_output, path_exists, use_utc
from reelscope.sources.landing import Landing, table_path

#: Session setting that names a folder of scores written by scoring runs. The
#: stored tables then show these scores beside the landed ones.
SCORE_STORE = "spark.reelscope.scoreStore"

#: Session setting that names a keyed store of the landing's runs. Reports then
#: read its tables instead of deriving them.
STORE = "spark.reelscope.store"

#: Part of every stored folder's name; raise it when a table's derivation changes.
LAYOUT = "1"

_CHANNEL_INPUTS = ("channel_roster", "channel_items")
_VIDEO_INPUTS = (*_CHANNEL_INPUTS, "playlist_items", "video_items")
_COMMENT_INPUTS = (*_VIDEO_INPUTS, "comment_items", "comment_scores", "score_store")
_lock = threading.RLock()


def landing(spark: SparkSession, root: str) -> Landing:
    use_utc(spark)
    return Landing(spark, root)


def file_marks(spark: SparkSession, folders: dict[str, str]) -> dict[str, str]:
    """For each named folder, a mark that changes with any file's path, size or modification time.

    Executors hash the file entries, without reading any content, and add the
    hashes up, so no order of files matters and one row a folder comes back.
    """
    lister = spark.newSession()
    lister.conf.set("spark.sql.files.maxPartitionBytes", "1t")  # entries are small however large the files
    entries = [lister.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
               .select(F.lit(name).alias("name"), F.xxhash64("path", "length", "modificationTime").alias("entry"))
               for name, path in folders.items()]
    sums = (reduce(DataFrame.unionAll, entries).groupBy("name")
            .agg(F.count("*").alias("files"), F.sum(F.col("entry").cast("decimal(38,0)")).alias("total")))
    return {r.name: f"{r.files}:{r.total}" for r in sums.collect()}


def known_scores(lnd: Landing, store: str | None = None) -> DataFrame:
    """Landed scores plus every increment of scoring runs under ``store`` (default: the session's)."""
    landed, store = lnd.comment_scores, store or lnd.spark.conf.get(SCORE_STORE, None)
    if not store or not path_exists(lnd.spark, store):
        return landed
    increments = lnd.spark.read.schema(landed.schema.add("increment", "string")).parquet(store).drop("increment")
    return landed.unionByName(increments)


class StoredLayer:
    """The stored tables after all landed runs, each built on first use."""

    def __init__(self, lnd: Landing, score_store: str | None = None):
        self.landing, self.spark = lnd, lnd.spark
        self.score_store = score_store or self.spark.conf.get(SCORE_STORE, None)

    @cached_property
    def _marks(self) -> dict[str, str]:
        folders = {name: table_path(self.landing.root, name) for name in _COMMENT_INPUTS[:-1]}
        if self.score_store and path_exists(self.spark, self.score_store):
            folders["score_store"] = self.score_store
        return file_marks(self.spark, folders)

    def _table(self, name: str, inputs: tuple[str, ...], build: Callable[[], DataFrame]) -> DataFrame:
        """A finished copy of the table made from the same files, or a new one.

        Every build writes a folder of its own, so that applications building
        the same table at once don't disturb each other.
        """
        made_from = "|".join([LAYOUT, self.landing.root, *(f"{i}={self._marks.get(i)}" for i in inputs)])
        folder = (f"{checkpoint_root(self.spark).rstrip('/')}/stored/"
                  f"{name}-{hashlib.sha256(made_from.encode()).hexdigest()[:24]}")
        with _lock:
            path = complete_output(self.spark, folder)
            if path is None:
                path = f"{folder}/{uuid.uuid4().hex}"
                build().write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def _extract(self) -> RunTables:
        return extract_runs(self.landing)

    @cached_property
    def _run_videos(self) -> DataFrame:
        return self._table("run-videos", _VIDEO_INPUTS, lambda: self._extract.videos)

    @cached_property
    def runs(self) -> RunTables:
        """The extract of each run."""
        videos = self._run_videos
        return RunTables(self._extract.channels, fit_stored_types(videos),
                         run_comments(self.landing.comment_items, videos), run_tags(videos))

    @cached_property
    def channels(self) -> DataFrame:
        return self._table("channels", _CHANNEL_INPUTS, lambda: stored_ops.current_channels(self._extract))

    @cached_property
    def comments_state(self) -> DataFrame:
        """Stored comments with the times of their last edit and of their score."""
        return self._table("comments", _COMMENT_INPUTS, lambda: stored_ops.current_comments_state(
            self.runs, known_scores(self.landing, self.score_store)))

    @cached_property
    def comments(self) -> DataFrame:
        return self.comments_state.select(*schemas.stored_columns("comments"))

    @cached_property
    def exact_videos(self) -> DataFrame:
        """Stored videos with indicators of any size, as the audit needs them."""
        return self._table("videos", _COMMENT_INPUTS, lambda: stored_ops.current_videos(
            RunTables(self._extract.channels, self._run_videos, self.runs.comments, self.runs.video_tags),
            self.comments))

    @cached_property
    def videos(self) -> DataFrame:
        return fit_stored_types(self.exact_videos)

    @cached_property
    def video_tags(self) -> DataFrame:
        return self._table("video-tags", _VIDEO_INPUTS, lambda: stored_ops.current_tags(self.runs))

    def tables(self) -> StoredTables:
        """All four tables."""
        return StoredTables(self.channels, self.videos, self.comments, self.video_tags)


class LoadedLayer(StoredLayer):
    """The stored tables of a keyed store; times of edits and scores still come from the landing."""

    def __init__(self, lnd: Landing, store: KeyedStore):
        super().__init__(lnd)
        loaded = store.tables()
        self.channels, self.videos, self.exact_videos = loaded.channels, loaded.videos, loaded.videos
        self.comments, self.video_tags = loaded.comments, loaded.video_tags


def current(spark: SparkSession, root: str) -> StoredLayer:
    """The stored tables after every run landed under ``root``, from the session's store if it names one."""
    lnd, store = landing(spark, root), spark.conf.get(STORE, None)
    if store:
        keyed = KeyedStore(spark, store)
        if keyed.state.version:
            return LoadedLayer(lnd, keyed)
    return StoredLayer(lnd)
