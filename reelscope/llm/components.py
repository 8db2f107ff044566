"""Connected components of a table of links, as repeated joins on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.session import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b`` of one type. Each round points every
    node's neighbours at its smallest neighbour, larger ones first and then
    smaller ones, until the links form stars and no longer change. Each round's
    links are written to the shared checkpoint folder, so that a lost executor
    costs one round at most. Links from or to null are ignored.
    """
    spark = links.sparkSession
    kind = links.schema["a"].dataType.simpleString()

    def written(frame: DataFrame) -> tuple[DataFrame, tuple]:
        path = fresh_dir(spark, "links")
        frame.where("a > b").distinct().write.parquet(path)
        kept = spark.read.schema(f"a {kind}, b {kind}").parquet(path)
        state = kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return kept, tuple(state)

    stars, state = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large, _ = written(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("a").alias("a"), F.col("m").alias("b")))).alias("link")).select("link.*")
        stars, new = written(small)
        if new == state:
            break
        state = new
    roots = stars.select("b").distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))
