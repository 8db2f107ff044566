"""Global ``ntile`` without a single-partition window.

``ntile(n) OVER (ORDER BY ...)`` with no partition sorts every row in one
task. Here the order is (a bounded-domain key descending, a string id
ascending), and each row's global position is assembled from counts:

1. rows are counted per (key, id prefix) cell;
2. running offsets are taken over those counts, which are bounded by the
   key's domain times the number of prefixes, not by the rows;
3. within a cell, ``row_number`` by id adds the last part.

A key value holding a third of all rows is still split across many cells by
its ids' leading characters, so no task sorts it alone. Binary order on the
first characters is a coarsening of binary order on the whole id, so the
assembled position is exactly the row's place in the full order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tile_of_position(pos, total, n: int):
    """1-based tile of a 0-based position; earlier tiles hold the extra rows."""
    q = F.floor(total / n)
    r = total % n
    boundary = r * (q + 1)
    return (F.when(pos < boundary, F.floor(pos / (q + 1)) + 1)
            .otherwise(r + F.floor((pos - boundary) / q) + 1)).cast("int")


def ntile_by_key_desc(df: DataFrame, n: int, key: str, id_col: str,
                      out: str = "tile", prefix_len: int = 2) -> DataFrame:
    """Add ``out``: the ntile(n) of each row ordered by ``key`` desc, ``id_col`` asc.

    ``key`` must be non-null and from a bounded domain (such as a decimal
    score); ``id_col`` must be unique.
    """
    keyed = df.withColumn("_cell", F.substring(F.col(id_col), 1, prefix_len))
    cells = keyed.groupBy(key, "_cell").agg(F.count("*").alias("_n"))
    per_key = cells.groupBy(key).agg(F.sum("_n").alias("_kn"))
    before_key = Window.orderBy(F.col(key).desc()).rowsBetween(Window.unboundedPreceding, -1)
    key_offsets = per_key.select(
        key,
        F.coalesce(F.sum("_kn").over(before_key), F.lit(0)).alias("_koff"),
        F.sum("_kn").over(Window.partitionBy()).alias("_total"))
    before_cell = Window.partitionBy(key).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cell_offsets = cells.select(key, "_cell",
                                F.coalesce(F.sum("_n").over(before_cell), F.lit(0)).alias("_coff"))
    offsets = cell_offsets.join(key_offsets, key)
    in_cell = Window.partitionBy(key, "_cell").orderBy(id_col)
    pos = F.col("_koff") + F.col("_coff") + F.row_number().over(in_cell) - 1
    return (keyed.join(offsets, [key, "_cell"])
            .withColumn(out, tile_of_position(pos, F.col("_total"), n))
            .drop("_cell", "_koff", "_coff", "_total"))
