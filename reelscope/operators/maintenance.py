"""Keyed upserts, the constraint audit and cascade deletes, on whole tables.

Stored tables are plain Parquet, so a merge is a join written to a new
location: the tables being read are never overwritten. The store that takes
runs one by one lives in :mod:`reelscope.operators.store`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope import schemas
from reelscope.functions import labels
from reelscope.operators import stored as stored_ops
from reelscope.operators.extract import RunTables
from reelscope.operators.stored import StoredTables

# Limits of the stored schema.
MAX_LEN = {"channel_id": 64, "channel_name": 255, "video_id": 64, "comment_id": 128, "tag": 255}
KPI_LIMIT = 10 ** 6          # decimal(10,4) indicators stay below this
VVI_LIMIT = 10 ** 8          # decimal(10,2) velocity stays below this
SENTIMENT_LIMIT = 10         # decimal(6,4) scores stay below this in magnitude
BUCKETS = ("Short", "Medium", "Long", "Extended")


# ---------------------------------------------------------------- merge

def upsert(target: DataFrame, batch: DataFrame, keys: list[str], update_cols: list[str]) -> DataFrame:
    """Insert new keys; on a match overwrite only ``update_cols`` (even with NULL).

    Other columns keep the stored value. An empty batch changes nothing.
    NaN in a double column of the batch is stored as NULL.
    """
    cols = target.columns
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in cols if c not in keys],
                     F.lit(True).alias("_in_b"))
    t = target.withColumn("_in_t", F.lit(True))
    joined = t.join(b, keys, "full_outer")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
            continue
        new, old = F.col(f"_b_{c}"), F.col(c)
        if dict(batch.dtypes).get(c) in ("double", "float"):
            new = F.nanvl(new, F.lit(None).cast("double"))
        if c in update_cols:
            out.append(F.when(F.col("_in_b").isNotNull(), new).otherwise(old).alias(c))
        else:
            out.append(F.when(F.col("_in_t").isNotNull(), old).otherwise(new).alias(c))
    return joined.select(*out)


def insert_missing(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-if-absent: rows of ``batch`` whose key is new; nothing is removed."""
    fresh = batch.select(*target.columns).dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast to the stored schema (NULL where a value doesn't fit); absent columns take the schema default.

    A time that defaults to the load time gets it in rows without a value too.
    """
    out = []
    for name, dtype, _, default in schemas.STORED[table]:
        if default == schemas.LOAD_TIME:
            given = F.col(name).try_cast(dtype) if name in df.columns else F.lit(None).cast(dtype)
            out.append(F.coalesce(given, F.current_timestamp()).alias(name))
        elif name in df.columns:
            out.append(F.col(name).try_cast(dtype).alias(name))
        else:
            out.append(F.lit(default).cast(dtype).alias(name))
    return df.select(*out)


_VIDEO_REFRESH = ["title", "published_at", "duration_seconds", "duration_bucket", "views", "likes",
                  "comments_count", "engagement_rate", "idr", "vii", "vvi"]
_CHANNEL_REFRESH = ["channel_name", "subscribers", "total_views", "video_count", "updated_at"]
_COMMENT_REFRESH = ["comment_text", "comment_likes", "published_at"]


def upsert_channels(current: DataFrame, batch: RunTables) -> DataFrame:
    ch = conform(batch.channels.withColumn("updated_at", F.col("fetched_at")), "channels")
    return upsert(current, ch, ["channel_id"], _CHANNEL_REFRESH)


def upsert_comments(current: DataFrame, batch: RunTables, comment_scores: DataFrame) -> DataFrame:
    """Comments keep their first video; the stored score and its label are attached."""
    coms = conform(batch.comments.filter(F.col("comment_id").isNotNull()), "comments")
    comments = upsert(current, coms, ["comment_id"], _COMMENT_REFRESH)
    scores = comment_scores.select("comment_id", F.col("sentiment_compound").alias("_score"))
    return (comments.drop("sentiment_compound", "sentiment_label")
            .join(scores, "comment_id", "left")
            .withColumn("sentiment_compound", F.col("_score").cast(schemas.SCORE))
            .withColumn("sentiment_label", labels.sentiment_label(F.col("sentiment_compound")))
            .select(*schemas.stored_columns("comments")))


def upsert_videos(current: DataFrame, batch: RunTables, merged_comments: DataFrame) -> DataFrame:
    """Videos keep their first channel; mean sentiment is refreshed from the comments."""
    videos = upsert(current, conform(batch.videos, "videos"), ["video_id"], _VIDEO_REFRESH)
    sentiment = stored_ops.video_sentiment(merged_comments).select("video_id", F.col("avg_sentiment").alias("_s"))
    return (videos.drop("avg_sentiment").join(sentiment, "video_id", "left")
            .withColumnRenamed("_s", "avg_sentiment")
            .select(*schemas.stored_columns("videos")))


def upsert_tags(current: DataFrame, batch: RunTables) -> DataFrame:
    return insert_missing(current, conform(batch.video_tags, "video_tags"), ["video_id", "tag"])


# ---------------------------------------------------------------- audit

def _too_long(col: str) -> F.Column:
    return F.coalesce(F.length(col) > MAX_LEN[col], F.lit(False))


def indicators_too_large() -> F.Column:
    """True for a video with an indicator beyond its stored type."""
    over = [F.coalesce(F.col(name) >= limit, F.lit(False)) for name, limit in
            (("engagement_rate", KPI_LIMIT), ("idr", KPI_LIMIT), ("vii", KPI_LIMIT), ("vvi", VVI_LIMIT))]
    return over[0] | over[1] | over[2] | over[3]


def _duplicate_keys(keys: list[str]) -> F.Column:
    """Rows minus distinct keys (NULL keys count as a value)."""
    marked = [F.coalesce(F.col(k), F.lit("\u0000null")) for k in keys]
    return F.count("*") - F.count_distinct(*marked)


def _row_rules(df: DataFrame, table: str, rules: dict[str, F.Column]) -> DataFrame:
    """One aggregate over ``df`` giving (table_name, rule, violations) rows."""
    agg = df.agg(*[(c if name == "key_unique" else F.count_if(c)).cast("bigint").alias(name)
                   for name, c in rules.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in rules)
    return agg.selectExpr(f"'{table}' AS table_name", f"stack({len(rules)}, {pairs}) AS (rule, violations)")


def _orphans(table: str, rule: str, child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    missing = child.select(key).join(parent.select(key), key, "left_anti")
    return missing.agg(F.count("*").cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def audit_constraints(t: StoredTables, channel_ids: DataFrame | None = None,
                      video_ids: DataFrame | None = None) -> DataFrame:
    """Violations per (table, rule): keys, NOT NULL, domains, lengths, ranges, references.

    Each table's row rules and key uniqueness are one aggregate over it; each
    reference is one anti join. References are looked up in ``channel_ids`` and
    ``video_ids`` where given, for tables that hold only some rows.
    """
    c = F.col
    ch, vd, cm, tg = t.channels, t.videos, t.comments, t.video_tags
    channel_ids = ch if channel_ids is None else channel_ids
    video_ids = vd if video_ids is None else video_ids
    parts = [
        _row_rules(ch, "channels", {
            "key_unique": _duplicate_keys(schemas.STORED_KEYS["channels"]),
            "not_null": c("channel_id").isNull() | c("channel_name").isNull(),
            "length": _too_long("channel_id") | _too_long("channel_name")}),
        _row_rules(vd, "videos", {
            "key_unique": _duplicate_keys(schemas.STORED_KEYS["videos"]),
            "not_null": c("video_id").isNull() | c("channel_id").isNull() | c("title").isNull()
            | c("published_at").isNull(),
            "length": _too_long("video_id") | _too_long("channel_id"),
            "bucket_domain": c("duration_bucket").isNotNull() & ~c("duration_bucket").isin(list(BUCKETS)),
            "numeric_range": indicators_too_large()
            | F.coalesce(F.abs("avg_sentiment") >= SENTIMENT_LIMIT, F.lit(False))}),
        _orphans("videos", "channel_ref", vd, channel_ids, "channel_id"),
        _row_rules(cm, "comments", {
            "key_unique": _duplicate_keys(schemas.STORED_KEYS["comments"]),
            "length": _too_long("comment_id"),
            "label_domain": c("sentiment_label").isNotNull() & ~c("sentiment_label").isin(list(labels.LABELS))}),
        _orphans("comments", "video_ref", cm, video_ids, "video_id"),
        _row_rules(tg, "video_tags", {
            "key_unique": _duplicate_keys(schemas.STORED_KEYS["video_tags"]),
            "length": _too_long("tag")}),
        _orphans("video_tags", "video_ref", tg, video_ids, "video_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- cascade

@dataclass(frozen=True)
class CascadeResult:
    kept: StoredTables
    report: DataFrame


def cascade_delete(t: StoredTables, keep_channel_ids: DataFrame) -> CascadeResult:
    """Delete channels absent from ``keep_channel_ids``, then their videos, comments and tags."""
    keep = keep_channel_ids.select("channel_id").distinct()
    channels = t.channels.join(keep, "channel_id", "left_semi")
    videos = t.videos.join(keep, "channel_id", "left_semi")
    kept_videos = videos.select("video_id")
    comments = t.comments.join(kept_videos, "video_id", "left_semi")
    tags = t.video_tags.join(kept_videos, "video_id", "left_semi")
    kept = StoredTables(channels, videos, comments, tags)
    report = None
    for name, before in t.by_name().items():
        after = kept.by_name()[name]
        part = (before.agg(F.count("*").alias("_before"))
                .select(F.lit(name).alias("table_name"), "_before",
                        after.agg(F.count("*")).scalar().alias("rows_left")))
        part = part.select("table_name", (F.col("_before") - F.col("rows_left")).alias("rows_removed"),
                           "rows_left")
        report = part if report is None else report.unionByName(part)
    return CascadeResult(kept, report)


# ---------------------------------------------------------------- storage

def write_tables(tables: StoredTables, out_dir: str) -> None:
    for name, df in tables.by_name().items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
