"""ISO-8601 video durations and the length buckets built on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# P[nW][nD][T[nH][nM][nS]] with whole numbers and at least one part; a T must
# be followed by a time part. Year and month forms are not durations here.
DURATION_PATTERN = (r"^P(?=\d|T\d)(?:(\d+)W)?(?:(\d+)D)?"
                    r"(?:T(?=\d)(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?\z")

# Seconds per part, in the pattern's group order: weeks, days, hours, minutes, seconds.
PART_SECONDS = (604800, 86400, 3600, 60, 1)

# Bucket upper bounds in seconds (exclusive) and their names; the rest is Extended.
BUCKETS = (("Short", 180), ("Medium", 600), ("Long", 1200))
LAST_BUCKET = "Extended"
BUCKET_ORDER = ("Short", "Medium", "Long", "Extended")


def duration_seconds(iso: Column) -> Column:
    """Whole seconds of an ISO-8601 duration; anything unparseable or too long, '' or NULL is 0."""
    matches = iso.rlike(DURATION_PATTERN)
    total = F.lit(0).cast("bigint")
    for group, seconds in enumerate(PART_SECONDS, start=1):
        part = F.regexp_extract(iso, DURATION_PATTERN, group)
        number = F.when(part == "", F.lit(0)).otherwise(part.try_cast("bigint"))
        total = F.try_add(total, F.try_multiply(number, F.lit(seconds)))
    return F.when(matches, F.coalesce(total.try_cast("int"), F.lit(0))).otherwise(F.lit(0)).cast("int")


def duration_bucket(seconds: Column) -> Column:
    """Short under 3 min, Medium under 10, Long under 20, else Extended; NULL stays NULL."""
    expr = None
    for name, bound in BUCKETS:
        expr = F.when(seconds < bound, name) if expr is None else expr.when(seconds < bound, name)
    return F.when(seconds.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(LAST_BUCKET))


def bucket_order(bucket: Column) -> Column:
    """1 Short, 2 Medium, 3 Long, 4 Extended."""
    return F.array_position(F.array(*[F.lit(b) for b in BUCKET_ORDER]), bucket).cast("int")
