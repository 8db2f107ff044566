"""Declared schemas: the landed API records and the four stored tables.

Landed records are read with these nested schemas instead of inferring
them, so a missing or renamed field shows up as NULL rather than as a
changed plan, and only the referenced struct fields are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, TS = (T.StringType(), T.LongType(), T.IntegerType(),
                  T.BooleanType(), T.TimestampType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CHANNEL_ROSTER = _struct(("channel_id", S), ("note", S), ("active", B), ("added_at", TS))

CHANNEL_ITEMS = _struct(
    ("id", S), ("run_id", L), ("fetched_at", TS), ("landed_at", TS),
    ("snippet", _struct(("title", S), ("customUrl", S), ("publishedAt", S))),
    ("statistics", _struct(("viewCount", S), ("subscriberCount", S),
                           ("hiddenSubscriberCount", B), ("videoCount", S))),
    ("contentDetails", _struct(("relatedPlaylists", _struct(("uploads", S))))),
)

PLAYLIST_ITEMS = _struct(
    ("playlist_id", S), ("run_id", L), ("page_no", I), ("item_no", I),
    ("fetched_at", TS), ("landed_at", TS),
    ("contentDetails", _struct(("videoId", S), ("videoPublishedAt", S))),
)

VIDEO_ITEMS = _struct(
    ("id", S), ("channel_id", S), ("run_id", L), ("fetched_at", TS), ("landed_at", TS),
    ("snippet", _struct(("title", S), ("description", S), ("publishedAt", S),
                        ("tags", T.ArrayType(S, True)), ("defaultAudioLanguage", S))),
    ("statistics", _struct(("viewCount", S), ("likeCount", S),
                           ("favoriteCount", S), ("commentCount", S))),
    ("contentDetails", _struct(("duration", S), ("definition", S))),
)

COMMENT_ITEMS = _struct(
    ("video_id", S), ("run_id", L), ("page_no", I), ("item_no", I),
    ("fetched_at", TS), ("landed_at", TS), ("error", S), ("id", S),
    ("snippet", _struct(
        ("videoId", S),
        ("topLevelComment", _struct(
            ("id", S),
            ("snippet", _struct(("textOriginal", S), ("authorDisplayName", S),
                                ("likeCount", L), ("publishedAt", S), ("updatedAt", S))))),
        ("totalReplyCount", L), ("canReply", B))),
)

COMMENT_REPLIES = _struct(
    ("id", S), ("parent_id", S), ("video_id", S), ("run_id", L), ("fetched_at", TS), ("landed_at", TS),
    ("snippet", _struct(("textOriginal", S), ("authorDisplayName", S), ("authorChannelId", _struct(("value", S))),
                        ("likeCount", L), ("publishedAt", S))),
)

COMMENT_SCORES = _struct(("comment_id", S), ("sentiment_compound", T.DecimalType(6, 4)),
                         ("scored_at", TS), ("lexicon_version", S))

RESPONSE_PAGES = _struct(("page_id", S), ("run_id", L), ("endpoint", S), ("request_id", S), ("page_no", I),
                         ("fetched_at", TS), ("landed_at", TS), ("body", S))

SENTIMENT_LEXICON = _struct(("token", S), ("valence", T.DecimalType(3, 1)))

LANDED = {
    "channel_roster": CHANNEL_ROSTER,
    "channel_items": CHANNEL_ITEMS,
    "playlist_items": PLAYLIST_ITEMS,
    "video_items": VIDEO_ITEMS,
    "comment_items": COMMENT_ITEMS,
    "comment_replies": COMMENT_REPLIES,
    "comment_scores": COMMENT_SCORES,
    "response_pages": RESPONSE_PAGES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}

# The stored tables: column, type, NOT NULL, default for an absent column.
KPI4 = T.DecimalType(10, 4)
EXACT_KPI = T.DecimalType(28, 4)  # indicators before the check against their stored types
KPI2 = T.DecimalType(10, 2)
SCORE = T.DecimalType(6, 4)

LOAD_TIME = "load time"  # default of a time that the loader fills in

STORED = {
    "channels": [
        ("channel_id", S, True, None), ("channel_name", S, True, None),
        ("subscribers", L, False, 0), ("total_views", L, False, 0),
        ("video_count", I, False, 0), ("updated_at", TS, False, LOAD_TIME),
    ],
    "videos": [
        ("video_id", S, True, None), ("channel_id", S, True, None),
        ("title", S, True, None), ("published_at", TS, True, None),
        ("duration_seconds", I, False, 0), ("duration_bucket", S, False, None),
        ("views", L, False, 0), ("likes", L, False, 0), ("comments_count", I, False, 0),
        ("engagement_rate", KPI4, False, 0), ("idr", KPI4, False, 0),
        ("vii", KPI4, False, 0), ("vvi", KPI2, False, 0),
        ("avg_sentiment", SCORE, False, None),
    ],
    "comments": [
        ("comment_id", S, True, None), ("video_id", S, True, None),
        ("comment_text", S, False, None), ("comment_likes", I, False, 0),
        ("sentiment_compound", SCORE, False, None), ("sentiment_label", S, False, None),
        ("published_at", TS, False, None),
    ],
    "video_tags": [("video_id", S, True, None), ("tag", S, True, None)],
}

STORED_KEYS = {
    "channels": ["channel_id"],
    "videos": ["video_id"],
    "comments": ["comment_id"],
    "video_tags": ["video_id", "tag"],
}


def stored_schema(table: str) -> T.StructType:
    """Spark schema of one stored table."""
    return T.StructType([T.StructField(name, dtype, not required)
                         for name, dtype, required, _ in STORED[table]])


def stored_columns(table: str) -> list[str]:
    return [name for name, *_ in STORED[table]]
