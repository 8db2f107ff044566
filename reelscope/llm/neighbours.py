"""Approximate nearest neighbours by cosine, from balanced posting lists.

Centroids fitted on a bounded sample divide all vectors into lists of similar
size. A vector near a boundary is put into several lists. The nearest centroids
of a vector are found by walking a small in-memory graph of them, and a query
visits only lists whose centroid is not much farther than its nearest one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.training import bounded_sample
from reelscope.session import fresh_dir


class Index(NamedTuple):
    """Unit centroids, and the numbers of each one's neighbours in the graph."""

    centroids: np.ndarray
    graph: np.ndarray


def fit_index(sample: np.ndarray, lists: int, rounds: int = 12, degree: int = 16, seed: int = 0) -> Index:
    """K-means on unit vectors with a handicap for full lists, and the graph of the centroids."""
    draw = np.random.default_rng(seed)
    lists = max(1, min(lists, len(sample)))
    centroids = sample[draw.choice(len(sample), lists, replace=False)]
    handicap = np.zeros(lists, np.float32)
    for _ in range(rounds):
        nearest = (sample @ centroids.T - handicap).argmax(1)
        sizes = np.bincount(nearest, minlength=lists)
        handicap += 0.02 * (sizes * lists / len(sample) - 1).clip(-1, 3).astype(np.float32)
        total = np.zeros_like(centroids)
        np.add.at(total, nearest, sample)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centroids = np.where(length > 1e-6, total / np.maximum(length, 1e-6), centroids)
    near = np.argsort(-(centroids @ centroids.T), axis=1)[:, 1:degree + 1]
    far = draw.integers(0, lists, (lists, 4))  # a few long links keep the graph connected
    return Index(centroids.astype(np.float32), np.c_[near, far])


def nearest_lists(vectors: np.ndarray, index: Index, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest centroids of each vector and their squared distances, by a walk on the graph.

    All vectors walk at once: each step looks at the neighbours of the best
    centroids so far, until no vector finds a better one.
    """
    count = len(index.centroids)
    width = min(width, count)
    starts = np.linspace(0, count - 1, min(count, 4 * width)).astype(int)
    found = np.broadcast_to(starts, (len(vectors), len(starts)))
    near = vectors @ index.centroids[starts].T
    best = np.full((len(vectors), width), -1)
    while True:
        order = np.argsort(-near, axis=1, kind="stable")[:, :width]
        new = np.take_along_axis(found, order, 1)
        if (new == best).all():
            return best, np.maximum(0, 2 - 2 * np.take_along_axis(near, order, 1))
        best = new
        found = np.sort(np.c_[best, index.graph[best].reshape(len(vectors), -1)], axis=1)
        near = np.einsum("qd,qcd->qc", vectors, index.centroids[found], optimize=True)
        near[:, 1:][found[:, 1:] == found[:, :-1]] = -9  # seen twice


def _routes(rows: DataFrame, index: Index, width: int, ratio: float) -> DataFrame:
    """Adds ``lists``: the nearest ones, up to ``ratio`` times the distance of the nearest."""
    shared = rows.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("array<int>")
    def route(vector: pd.Series) -> pd.Series:
        out = []
        step = max(16, 1 << 14 >> width.bit_length())  # wide walks hold more centroids for each vector
        for at in range(0, len(vector), step):
            block = _units(np.stack(vector.iloc[at:at + step]))
            numbers, distances = nearest_lists(block, shared.value, width)
            keep = distances <= ratio * ratio * distances[:, :1] + 1e-6
            out += [n[k].tolist() for n, k in zip(numbers, keep, strict=True)]
        return pd.Series(out)

    return rows.withColumn("lists", route("vector"))


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # squares of very small or large values
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _top(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows for each query; scores are of one pair at a time, so that equal vectors tie."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(rows):
        q, v = (np.stack(x["vector"]).astype(np.float64) for x in (queries, rows))
        lengths = np.sqrt((v * v).sum(1))
        numbers = rows["vec_id"].to_numpy()
        for number, vector in zip(queries["vec_id"], q, strict=True):
            near = v @ vector / lengths / np.sqrt((vector * vector).sum())
            near[numbers == number] = -np.inf
            edge = np.partition(near, -min(k, len(near)))[-min(k, len(near))]
            some = np.flatnonzero((near >= edge - 1e-9) & np.isfinite(near))
            exact = (v[some] * vector).sum(1) / (lengths[some] * np.sqrt((vector * vector).sum()))
            order = np.lexsort((numbers[some], -exact))[:k]
            out["query_id"] += [number] * len(order)
            out["vec_id"] += numbers[some][order].tolist()
            out["score"] += exact[order].tolist()
    return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, list_size: int = 250, most: int = 20_000,
                       copies: int = 6, visits: int | None = None, group: int = 5_000) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, both with ``vec_id`` and ``embedding``.

    Centroids are fitted on about ``most`` vectors; every vector is indexed.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    cosine in double precision; ties go to the smaller id. Vectors that are
    null, zero, of another length than most, or that hold a null or a value that
    is not finite take no part, and a row is never its own neighbour. Lists
    longer than ``group`` are searched in parts. Repeated rows of one id count once.
    A query visits at most ``visits`` lists, by default a twelfth of them and 32 at
    least. One that finds fewer than ``k`` neighbours there is compared with all vectors.
    """
    spark = vectors.sparkSession
    fine = F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    usable = vectors.where(fine).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.size("vector") == length["n"])
    asked = queries.where(fine & (F.size("embedding") == length["n"])).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))

    sample = bounded_sample(usable, most, "vec_id").toPandas().sort_values("vec_id")["vector"]
    sample = _units(np.stack(sample if len(sample) else [r["vector"] for r in usable.take(1)]))
    index = fit_index(sample, min(length["count"] // list_size, len(sample) // 8))

    filed = _routes(usable, index, copies, 1.15).select("vec_id", "vector", F.explode("lists").alias("list"))
    visits = visits or max(32, len(index.centroids) // 12)
    routed = _routes(asked, index, visits, 1.6).select("vec_id", "vector", F.explode("lists").alias("list"))
    sizes = filed.groupBy("list").count()  # a row for each centroid
    parts = F.broadcast(sizes.select("list", F.ceil(F.col("count") / group).cast("int").alias("parts")))
    filed = filed.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))

    def search(routed: DataFrame) -> DataFrame:
        """The best rows of each list for the queries sent to it, written once."""
        sent = routed.join(parts, "list").select(
            "vec_id", "vector", "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        path = fresh_dir(spark, "near")
        (sent.groupBy("list", "part").cogroup(filed.select("vec_id", "vector", "list", "part").groupBy("list", "part"))
         .applyInPandas(lambda q, v: _top(q, v, k), "query_id long, vec_id long, score double")).write.parquet(path)
        return spark.read.parquet(path)

    found = search(routed)
    enough = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= k)
    short = asked.join(enough.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    if not short.isEmpty():
        every = F.explode(F.sequence(F.lit(0), F.lit(len(index.centroids) - 1)))
        found = found.unionByName(search(short.withColumn("list", every)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
