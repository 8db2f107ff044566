"""Which labelled rows a classifier may learn from, and how many it takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str = "doc_id", parts: int = 3, part: int = 1) -> Column:
    """True for one part of all ids that no classifier learns from; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts == part, F.lit(False))


def sample_limit(most: int, rows: int) -> int:
    """The 64-bit hash below which about ``most`` of ``rows`` hashes lie."""
    return (most << 64) // max(most, rows, 1) - (1 << 63)


def bounded_sample(rows: DataFrame, most: int, id_column: str = "doc_id") -> DataFrame:
    """About ``most`` rows chosen by a hash of their id, or all if there are no more.

    A classifier needs only so many examples; scoring always covers every row.
    """
    total = rows.count()
    return rows if total <= most else rows.where(F.xxhash64(F.lit("sample"), id_column) < sample_limit(most, total))
