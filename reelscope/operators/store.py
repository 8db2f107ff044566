"""A persistent store of the four tables that takes small updates.

Rows lie in buckets by a hash of their key. Loading a run looks up only the
buckets that hold its keys, works out which rows are new or differ, audits just
those, and writes the buckets that change to a new version. A version's state
names the folder of every bucket, so untouched data stays where it is. The state
is written last: a stop midway leaves the version before it in place.

Every stored video carries the number and the sum of its comments' scores, which
new comments and scores add to, so that its mean never needs the other comments.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope import schemas
from reelscope.functions import labels
from reelscope.operators import maintenance
from reelscope.operators.extract import RunTables, write_extract
from reelscope.operators.stored import StoredTables
from reelscope.session import path_exists, remove_own_dir
from reelscope.sources.landing import Landing

TABLES = tuple(schemas.STORED)
#: The column whose hash gives a row's bucket.
BUCKET_KEYS = {"channels": "channel_id", "videos": "video_id", "comments": "comment_id", "video_tags": "video_id"}
#: Columns that a later run overwrites.
REFRESHED = {
    "channels": ["channel_name", "subscribers", "total_views", "video_count", "updated_at"],
    "videos": ["title", "published_at", "duration_seconds", "duration_bucket", "views", "likes", "comments_count",
               "engagement_rate", "idr", "vii", "vvi"],
    "comments": ["comment_text", "comment_likes", "published_at"],
    "video_tags": [],
}
#: Landed comment items for each bucket of a new store: some hundred megabytes in memory.
BUCKET_ITEMS = 1_000_000
#: Rows of a run's table up to which their keys go to every task.
FEW_ROWS = 50_000
SCORE_SUMS = T.StructType([T.StructField("scored_comments", T.LongType()),
                           T.StructField("score_total", T.DecimalType(38, 4))])
STATE_SCHEMA = """buckets int, runs array<struct<run_id: bigint, status: string>>,
    loads array<struct<run_id: bigint, table_name: string, inserted: bigint, updated: bigint, unchanged: bigint,
                       row_count: bigint>>,
    files array<struct<table_name: string, bucket: int, version: int>>"""
_VERSION = re.compile(r"v(\d{6,})$")


@dataclass(frozen=True)
class State:
    """What a committed version holds: runs by status, changes by run, and each bucket's version."""

    version: int
    buckets: int
    runs: dict[int, str] = field(default_factory=dict)
    loads: tuple[tuple, ...] = ()
    files: dict[tuple[str, int], int] = field(default_factory=dict)

    def rows(self, table: str) -> int:
        return next((load[-1] for load in reversed(self.loads) if load[1] == table), 0)


def _at_once(function: Callable[[str], object], names: tuple[str, ...]) -> dict[str, object]:
    """Spark works on several small tables at the same time."""
    with ThreadPoolExecutor(len(names)) as pool:
        return dict(zip(names, pool.map(function, names), strict=True))


def _layout(table: str) -> T.StructType:
    columns = list(schemas.stored_schema(table)) + (list(SCORE_SUMS) if table == "videos" else [])
    return T.StructType([T.StructField(c.name, c.dataType) for c in columns])


def mean_score() -> Column:
    """A video's mean score from its kept sum and count, rounded half away from zero."""
    return F.round(F.try_divide("score_total", F.col("scored_comments").cast("decimal(20,0)")), 4).cast(schemas.SCORE)


def _is_new() -> Column:
    return F.coalesce("change", F.lit("touched")) != "unchanged"


class KeyedStore:
    """The store under ``root``; ``buckets`` only counts for a new one.

    Choose as many buckets as keep a bucket of the largest table at a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 8):
        self.spark, self.root = spark, root.rstrip("/")
        self.state = self._committed() or State(0, buckets)

    # ------------------------------------------------------------ versions

    def _folder(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def _versions(self) -> list[int]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        found = [_VERSION.search(status.getPath().getName()) for status in fs.listStatus(path)]
        return sorted(int(m[1]) for m in found if m)

    def _committed(self) -> State | None:
        for version in reversed(self._versions()):
            path = f"{self._folder(version)}/state"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                row = self.spark.read.schema(STATE_SCHEMA).parquet(path).first()
                return State(version, row.buckets, dict(map(tuple, row.runs)), tuple(map(tuple, row.loads)),
                             {(f.table_name, f.bucket): f.version for f in row.files})
        return None

    def _next(self) -> int:
        return max(self._versions(), default=0) + 1

    def _commit(self, state: State) -> None:
        """Make a version the current one, by writing its state in one file."""
        files = [(*bucket, version) for bucket, version in state.files.items()]
        row = (state.buckets, list(state.runs.items()), list(state.loads), files)
        self.spark.createDataFrame([row], STATE_SCHEMA).coalesce(1).write.parquet(f"{self._folder(state.version)}/state")
        self.state = state
        remove_own_dir(self.spark, f"{self._folder(state.version)}/changes")

    # ------------------------------------------------------------ reading

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.state.buckets)).cast("int")

    def read(self, table: str, buckets: set[int] | None = None) -> DataFrame:
        """A table, or only some of its buckets."""
        paths = [f"{self._folder(version)}/{table}/bucket={bucket}" for (name, bucket), version in self.state.files.items()
                 if name == table and (buckets is None or bucket in buckets)]
        if not paths:
            return self.spark.createDataFrame([], _layout(table))
        return self.spark.read.schema(_layout(table)).parquet(*paths)

    def tables(self) -> StoredTables:
        return StoredTables(*[self.read(name).select(*schemas.stored_columns(name)) for name in TABLES])

    def _near(self, keys: dict[str, list[DataFrame]]) -> dict[str, set[int]]:
        """For each table, the buckets of keys in the frames' first columns; at most all buckets' numbers come back."""
        parts = [df.select(F.lit(name).alias("name"), self.bucket(df.columns[0]).alias("bucket")).distinct()
                 for name, frames in keys.items() for df in frames]
        found = {name: set() for name in keys}
        for name, bucket in reduce(DataFrame.union, parts).distinct().collect():
            found[name].add(bucket)
        return found

    # ------------------------------------------------------------ writing

    def create(self, tables: StoredTables) -> None:
        """Fill an empty store with tables that were made elsewhere."""
        version = self._next()
        scores = tables.comments.groupBy("video_id").agg(
            F.count("sentiment_compound").alias("scored_comments"),
            F.coalesce(F.sum("sentiment_compound"), F.lit(0)).cast("decimal(38,4)").alias("score_total"))
        summed = tables.videos.join(scores, "video_id", "left").withColumns(
            {c: F.coalesce(c, F.lit(0)) for c in SCORE_SUMS.names})
        files = self._write_buckets(version, {**tables.by_name(), "videos": summed})
        loads = [(None, name, 0, 0, 0, self.spark.read.parquet(f"{self._folder(version)}/{name}").count() if any(
            table == name for table, _ in files) else 0) for name in TABLES]
        self._commit(State(version, self.state.buckets, {}, tuple(loads), files))

    def _write_buckets(self, version: int, tables: dict[str, DataFrame]) -> dict[tuple[str, int], int]:
        """Write whole buckets, one file each; returns where they are.

        Where a table has the column ``given``, its given rows replace the others of their keys.
        """
        def write(name: str) -> list[int]:
            path, columns = f"{self._folder(version)}/{name}", [*_layout(name).names, "bucket"]
            rows = tables[name].withColumn("bucket", self.bucket(BUCKET_KEYS[name])).repartition("bucket")
            if "given" in rows.columns:  # rows of a key share a bucket, so this needs no other shuffle
                replaced = F.max("given").over(Window.partitionBy("bucket", *schemas.STORED_KEYS[name]))
                rows = rows.withColumn("replaced", replaced).where(F.col("given") | ~F.col("replaced"))
            rows.select(*columns).write.partitionBy("bucket").option("compression", "zstd").parquet(path)
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            found = [s.getPath().getName() for s in fs.listStatus(folder)]
            return [int(f.removeprefix("bucket=")) for f in found if f.startswith("bucket=")]
        return {(name, bucket): version for name, buckets in _at_once(write, tuple(tables)).items() for bucket in buckets}

    def _changed(self, table: str, given: DataFrame, near: set[int], few: DataFrame | None) -> DataFrame:
        """The given rows as they will be stored, with ``change`` and, for comments, the score ``before``.

        ``few`` has the keys if there are not many. They go to every task, so that only their stored rows are shuffled.
        """
        keys, refreshed = schemas.STORED_KEYS[table], REFRESHED[table]
        old = self.read(table, near)
        if few is not None:
            old = old.join(F.broadcast(few), keys, "left_semi")
        old = old.select(*keys, *[F.col(c).alias(f"_{c}") for c in old.columns if c not in keys], F.lit(True).alias("_stored"))
        joined, stored = given.join(old, keys, "left"), F.col("_stored").isNotNull()
        values = {c: F.col(c) if c in keys or c in refreshed else F.when(stored, F.col(f"_{c}")).otherwise(F.col(c))
                  for c in _layout(table).names if c in given.columns}
        differs = {c: ~F.col(c).eqNullSafe(F.col(f"_{c}")) for c in refreshed}
        if table == "comments":  # a score already stored stays where none is landed
            score = F.coalesce("sentiment_compound", "_sentiment_compound")
            values |= {"sentiment_compound": score, "sentiment_label": labels.sentiment_label(score)}
            differs["sentiment_compound"] = ~score.eqNullSafe(F.col("_sentiment_compound"))
        touched = differs.pop("updated_at", F.lit(False))
        updated = reduce(Column.__or__, differs.values(), F.lit(False))
        change = (F.when(~stored, "inserted").when(updated, "updated").when(touched, "touched").otherwise("unchanged"))
        before = [F.col("_sentiment_compound").alias("before")] if table == "comments" else []
        sums = [F.col(f"_{c}").alias(c) for c in SCORE_SUMS.names] if table == "videos" else []
        return joined.select(*[v.alias(c) for c, v in values.items()], *sums, *before, change.alias("change"))

    def _with_scores(self, videos: DataFrame, comments: DataFrame) -> DataFrame:
        """Changed videos, and others with changed scores, with their sums and means brought up to date.

        ``videos`` and ``comments`` are changed rows. A video that only its comments bring has no ``change``.
        """
        now, before = F.col("sentiment_compound"), F.col("before")
        gains = (comments.where(~now.eqNullSafe(before)).groupBy("video_id").agg(
            F.sum(now.isNotNull().cast("int") - before.isNotNull().cast("int")).alias("_n"),
            F.sum(F.coalesce(now, F.lit(0)) - F.coalesce(before, F.lit(0))).alias("_total")))
        others = gains.join(videos, "video_id", "left_anti")
        near = self._near({"videos": [others.select("video_id")]})["videos"]
        others = self.read("videos", near).join(others.select("video_id"), "video_id", "left_semi")
        both = videos.unionByName(others.withColumn("change", F.lit(None).cast("string")))
        return (both.join(gains, "video_id", "left")
                .withColumn("scored_comments", F.coalesce("scored_comments", F.lit(0)) + F.coalesce("_n", F.lit(0)))
                .withColumn("score_total", (F.coalesce("score_total", F.lit(0)) + F.coalesce("_total", F.lit(0)))
                            .cast("decimal(38,4)"))
                .withColumn("change", F.when((F.col("change") == "unchanged") & F.col("_n").isNotNull(), "touched")
                            .otherwise(F.col("change")))
                .withColumn("avg_sentiment", mean_score()).drop("_n", "_total"))

    def _staged(self, version: int, name: str, rows: DataFrame) -> DataFrame:
        path = f"{self._folder(version)}/changes/{name}"
        rows.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _tally(self, changes: dict[str, DataFrame]) -> dict[tuple[str, int], Row]:
        """How many rows of each table and bucket are new, differ, are unchanged or repeat a key."""
        def kind(name: str) -> Column:
            return F.count_if(F.col("change") == name).alias(name)

        parts = [rows.groupBy(self.bucket(BUCKET_KEYS[name]).alias("bucket")).agg(
                     kind("inserted"), kind("updated"), kind("touched"), kind("unchanged"),
                     F.count_if(_is_new()).alias("written"),
                     (F.count("*") - F.count_distinct(*schemas.STORED_KEYS[name])).alias("repeated"))
                 .withColumn("name", F.lit(name)) for name, rows in changes.items()]
        return {(row.name, row.bucket): row for row in reduce(DataFrame.union, parts).collect()}

    def _violations(self, changes: dict[str, DataFrame]) -> int:
        """Broken rules among changed rows; parents are looked up by key."""
        new = {name: rows.where(_is_new()) for name, rows in changes.items()}
        parents = {"channels": [new["videos"].select("channel_id")],
                   "videos": [new["comments"].select("video_id"), new["video_tags"].select("video_id")]}
        near = self._near(parents)
        known = [self.read(name, near[name]).select(BUCKET_KEYS[name]).union(new[name].select(BUCKET_KEYS[name])).distinct()
                 for name in parents]
        audit = maintenance.audit_constraints(StoredTables(*[new[name] for name in TABLES]), *known)
        return audit.agg(F.sum("violations")).first()[0]

    def _rewrite(self, version: int, changes: dict[str, DataFrame],
                 tally: dict[tuple[str, int], Row]) -> dict[tuple[str, int], int]:
        """Write anew the buckets that hold changed rows."""
        merged = {}
        for name, rows in changes.items():
            buckets = {bucket for (table, bucket), row in tally.items() if table == name and row.written}
            if buckets:
                rows = rows.where(_is_new()).select(*_layout(name).names, F.lit(True).alias("given"))
                merged[name] = self.read(name, buckets).withColumn("given", F.lit(False)).unionByName(rows)
        return self._write_buckets(version, merged) if merged else {}

    def load(self, run_id: int, batch: RunTables, comment_scores: DataFrame) -> str:
        """Load one run's extract; returns ``loaded``, or ``rejected`` if it breaks any rule."""
        if run_id in self.state.runs:
            return self.state.runs[run_id]
        version = self._next()
        given = {"channels": batch.channels.withColumn("updated_at", F.col("fetched_at")), "videos": batch.videos,
                 "comments": batch.comments.where(F.col("comment_id").isNotNull()), "video_tags": batch.video_tags}
        given = {name: maintenance.conform(rows, name) for name, rows in given.items()}
        few = {name: rows.select(*schemas.STORED_KEYS[name]) for name, rows in given.items() if rows.count() <= FEW_ROWS}
        scores = comment_scores.select("comment_id", F.col("sentiment_compound").cast(schemas.SCORE))
        given["comments"] = given["comments"].drop("sentiment_compound").join(scores, "comment_id", "left")
        # Conformed videos have the stored types, which an oversized indicator doesn't fit: judge it before.
        rejected = not batch.videos.where(maintenance.indicators_too_large()).isEmpty()
        files, tally = {}, {}
        if not rejected:
            near = self._near({name: [rows.select(BUCKET_KEYS[name])] for name, rows in given.items()})
            changes = _at_once(lambda name: self._staged(version, name, self._changed(name, given[name], near[name], few.get(name))), TABLES)
            changes["videos"] = self._staged(version, "scored", self._with_scores(changes["videos"], changes["comments"]))
            tally = self._tally(changes)
            # The new buckets are written while the audit runs; only the state makes them count.
            steps = {"audit": lambda: self._violations(changes), "write": lambda: self._rewrite(version, changes, tally)}
            done = _at_once(lambda step: steps[step](), tuple(steps))
            rejected = done["audit"] > 0 or any(row.repeated for row in tally.values())
            files = done["write"]
            if rejected:
                for name in {table for table, _ in files}:
                    remove_own_dir(self.spark, f"{self._folder(version)}/{name}")
                files, tally = {}, {}

        def total(name: str, *kinds: str) -> int:
            return sum(row[kind] for (table, _), row in tally.items() if table == name for kind in kinds)

        loads = [(run_id, name, total(name, "inserted"), total(name, "updated"), total(name, "unchanged", "touched"),
                  self.state.rows(name) + total(name, "inserted")) for name in TABLES]
        status = "rejected" if rejected else "loaded"
        self._commit(replace(self.state, version=version, runs={**self.state.runs, run_id: status},
                             loads=(*self.state.loads, *loads), files={**self.state.files, **files}))
        return status

    def apply_scores(self, scores: DataFrame) -> int:
        """Store new ``sentiment_compound`` values by ``comment_id``; returns how many comments changed.

        Only the buckets of these comments and of their videos are read and written.
        """
        version = self._next()
        near = self._near({"comments": [scores.select("comment_id")]})["comments"]
        found = (self.read("comments", near).withColumnRenamed("sentiment_compound", "before")
                 .join(scores.select("comment_id", F.col("sentiment_compound").cast(schemas.SCORE)), "comment_id")
                 .where(~F.col("sentiment_compound").eqNullSafe(F.col("before")))
                 .withColumn("sentiment_label", labels.sentiment_label(F.col("sentiment_compound")))
                 .withColumn("change", F.lit("updated")))
        comments = self._staged(version, "comments", found)
        changed = comments.count()
        if changed:
            none = self.read("videos", set()).withColumn("change", F.lit(None).cast("string"))
            videos = self._staged(version, "scored", self._with_scores(none, comments))
            changes = {"comments": comments, "videos": videos}
            files = self._rewrite(version, changes, self._tally(changes))
            self._commit(replace(self.state, version=version, files={**self.state.files, **files}))
        else:
            remove_own_dir(self.spark, self._folder(version))
        return changed

    # ------------------------------------------------------------ reports

    def load_report(self) -> DataFrame:
        """What each run inserted, updated and left as it was, per table."""
        rows = [load for load in self.state.loads if load[0] is not None]
        return self.spark.createDataFrame(rows, "run_id bigint, table_name string, inserted bigint, updated bigint, "
                                                "unchanged bigint, row_count bigint")

    def summary(self) -> DataFrame:
        """Rows of each table and the number of rejected runs."""
        rejected = sum(status == "rejected" for status in self.state.runs.values())
        return self.spark.createDataFrame([(name, self.state.rows(name), rejected) for name in TABLES],
                                          "table_name string, row_count bigint, rejected_runs int")


def enough_buckets(landing: Landing) -> int:
    """Buckets for a new store: 8, or more where a bucket would get over a million landed comment items."""
    return max(8, -(-landing.comment_items.count() // BUCKET_ITEMS))


def ingest(landing: Landing, root: str, run_ids: list[int] | None = None, buckets: int = 8) -> KeyedStore:
    """Load every landed run that the store doesn't know yet, in run order.

    The runs' extracts are staged once, partitioned by run. A run with any
    violation is rejected whole. A rerun finds every run known and writes nothing.
    """
    store = KeyedStore(landing.spark, root, buckets)
    if run_ids is None:
        # One value per extraction run: small by construction.
        run_ids = [r[0] for r in landing.channel_items.select("run_id").distinct().collect()]
    pending = sorted(set(run_ids) - set(store.state.runs))
    if pending:
        staging = f"{store.root}/staging-{uuid.uuid4().hex}"
        staged = write_extract(landing, staging, pending)
        for run_id in pending:
            store.load(run_id, RunTables(*[t.where(F.col("run_id") == run_id) for t in staged.by_name().values()]),
                       landing.comment_scores)
        remove_own_dir(landing.spark, staging)
    return store
