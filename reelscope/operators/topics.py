"""Groups of videos that carry similar tags, by k-means over sparse points.

A video is a point with one coordinate per tag, scaled to length 1. Videos with
the same tags are one weighted point. Centres are kept as one row per tag with a
number for each group, so neither the tags nor the videos have to fit one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import fresh_dir


def tag_sets(video_tags: DataFrame) -> DataFrame:
    """``video_id`` and its sorted distinct ``tags``; null ids and null or empty tags are left out."""
    named = video_tags.where(F.col("video_id").isNotNull() & (F.col("tag") != ""))
    return named.groupBy("video_id").agg(F.sort_array(F.collect_set("tag")).alias("tags"))


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _first_groups(points: DataFrame, k: int) -> Column:
    """The least frequent of the ``k`` commonest tags that a set has, or else a hash of the set."""
    common = (points.select("videos", F.explode("tags").alias("tag")).groupBy("tag").agg(F.sum("videos").alias("n"))
              .orderBy(F.desc("n"), "tag").limit(k).collect())
    held = [F.when(F.array_contains("tags", row.tag), group) for group, row in reversed(list(enumerate(common)))]
    return F.coalesce(*held, F.pmod(F.xxhash64("tags"), F.lit(k)).cast("int"))


def _products(points: DataFrame, sizes: dict[int, int], k: int) -> DataFrame:
    """Each point's product with the centre of every group, in columns ``p0``, ``p1`` ...

    A group's centre is the mean of its videos' points. Points and tags are joined by
    shuffles, as a broadcast would take them through the driver in every round.
    """
    parts = points.select("point", "videos", "cluster", F.explode("tags").alias("tag"),
                          (1 / F.sqrt(F.size("tags"))).alias("value"))
    size = F.lit([float(max(1, sizes.get(c, 0))) for c in range(k)])
    centres = parts.groupBy("tag").agg(*[
        (F.sum(F.when(F.col("cluster") == c, F.col("value") * F.col("videos")).otherwise(0.0)) / size[c])
        .alias(f"c{c}") for c in range(k)])
    products = parts.join(centres.hint("shuffle_hash"), "tag").groupBy("point").agg(
        *[F.sum(F.col("value") * F.col(f"c{c}")).alias(f"p{c}") for c in range(k)])
    return _written(points.join(products.hint("merge"), "point"), "topics")


def cluster_points(points: DataFrame, k: int, settled: float) -> DataFrame:
    """Move points to the nearest centre until at most the share ``settled`` of all videos would move.

    ``points`` has ``point`` (unique), ``tags``, ``videos`` and the first ``cluster``,
    and more than ``k`` rows. An empty group takes a point far from its own centre.
    """
    sizes = {c: n for c, n in points.groupBy("cluster").agg(F.sum("videos")).collect()}  # k rows
    while True:
        found = _products(points, sizes, k)
        own = F.element_at(F.array(*[f"p{c}" for c in range(k)]), F.col("cluster") + 1)
        # A centre times itself is the mean product of its own points with it.
        squares = {c: s for c, s in found.groupBy("cluster").agg(
            F.sum(F.col("videos") * own) / F.sum("videos")).collect()}
        square = F.lit([squares.get(c, math.inf) for c in range(k)])
        distances = F.array(*[square[c] - 2 * F.col(f"p{c}") for c in range(k)])
        found = found.withColumn("far", distances).withColumn("own", F.element_at("far", F.col("cluster") + 1))
        nearest = (F.array_position("far", F.array_min("far")) - 1).cast("int")
        moves = F.array_min("far") < F.col("own") - 1e-12  # less is rounding
        cluster = F.when(moves, nearest).otherwise(F.col("cluster"))
        empty = sorted(set(range(k)) - set(squares))
        if empty:
            far = found.orderBy(F.desc("own"), "point").limit(len(empty)).collect()
            for group, row in zip(empty, far, strict=True):
                cluster = F.when(F.col("point") == row.point, group).otherwise(cluster)
        after = found.select("point", "tags", "videos", cluster.alias("cluster"), (cluster != F.col("cluster")).alias("moved"))
        groups = after.groupBy("cluster").agg(F.sum("videos"), F.sum(F.col("moved").cast("int") * F.col("videos"))).collect()
        sizes = {c: n for c, n, _ in groups}
        if sum(moved for *_, moved in groups) <= settled * sum(sizes.values()) and not empty:
            return points
        points = after.drop("moved")


def content_clusters(video_tags: DataFrame, k: int = 10, settled: float = 0.01) -> DataFrame:
    """``video_id`` and ``cluster`` (0 to ``k`` - 1) of every video with a tag that isn't empty.

    Videos with the same tags share a cluster. With no more than ``k`` different
    tag sets each is a cluster of its own.
    """
    videos = _written(tag_sets(video_tags), "tag-sets")
    points = _written(videos.groupBy("tags").agg(F.count("*").alias("videos"))
                      .withColumn("point", F.monotonically_increasing_id()), "points")
    if len(points.take(k + 1)) <= k:
        points = points.withColumn("cluster", F.row_number().over(Window.orderBy("tags")) - 1)  # k rows at most
    else:
        points = cluster_points(points.withColumn("cluster", _first_groups(points, k)), k, settled)
    return videos.join(points.select("tags", "cluster").hint("merge"), "tags").select("video_id", "cluster")
