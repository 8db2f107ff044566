"""Mix documents of several sources to target weights, dealt out among shards.

Each source's documents fall into small blocks by a hash of their content. A
source gives whole passes over its blocks and then a part of one more pass. A
splitting tree deals the exact number of blocks each source gives to the output
shards: every node divides its blocks between two halves of the shards by a
multivariate hypergeometric draw, as if they had been shuffled all together.
Shards take disjoint runs of each source's blocks and shuffle locally.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.textbatch import flat, mix, pieces, word_spans
from reelscope.session import fresh_dir

#: Documents in a block, on average.
BLOCK = 256
#: Fewest output shards, and words that one is to hold at most on average.
LEAST_SHARDS, SHARD_WORDS = 64, 50_000_000


def water_fill(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Share ``total`` by weight; what exceeds ``most`` times a source's size is shared anew."""
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        left = total - targets[~open_].sum()
        targets[open_] = left * weights[open_] / weights[open_].sum()
        over = open_ & (targets > most * sizes)
        if not over.any():
            break
        targets[over] = most * sizes[over]
        open_ &= ~over
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Deal ``quotas`` of blocks to shards of equal size: a row for each shard."""
    out = np.zeros((shards, len(quotas)), np.int64)

    def divide(quota: np.ndarray, first: int, last: int) -> None:
        if last - first == 1:
            out[first] = quota
            return
        middle = (first + last) // 2
        half = int(quota.sum()) * (middle - first) // (last - first)
        draw = np.random.default_rng([seed, first, last])
        left = draw.multivariate_hypergeometric(quota, half, method="marginals") if quota.sum() else quota
        divide(left, first, middle)
        divide(quota - left, middle, last)

    divide(quotas, 0, shards)
    return out


class MixPlan(NamedTuple):
    """What decides about a document: a row for each source, and one for each document of a cut block."""

    sources: list[str | None]
    sizes: np.ndarray
    targets: np.ndarray
    blocks: np.ndarray
    passes: np.ndarray
    whole: np.ndarray  # blocks that the last, partial pass takes as a whole
    chosen: np.ndarray  # keys that it takes from the block after those
    ends: np.ndarray  # for each source, the blocks dealt up to each shard


def _keyed(documents: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """Adds the content hash that fixes a document's block and order."""
    return documents.withColumn("_mix_key", F.xxhash64(id_column, text_column, source_column))


def measure(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            source_column: str = "source") -> DataFrame:
    """``doc_id``, ``source``, ``key`` and ``size`` (words) of every document, written once."""
    rows = _keyed(documents, id_column, text_column, source_column).select(
        F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"),
        F.col("_mix_key").alias("key"), F.col(text_column).cast("string").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, source string, key long, size long"

    def count(batches):
        for batch in pieces(batches):
            words = np.diff(word_spans(*flat(batch.column("text")))[2])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(words, pa.int64())],
                                             ["doc_id", "source", "key", "size"])

    path = fresh_dir(documents.sparkSession, "sizes")
    rows.mapInArrow(count, schema).write.parquet(path)
    return documents.sparkSession.read.schema(schema).parquet(path)


def _block(key: Column, blocks: Column) -> Column:
    return F.floor(F.pmod(key, F.lit(1 << 31)) * blocks / F.lit(1 << 31)).cast("long")


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
             shards: int | None = None, seed: int = 0) -> MixPlan:
    """Decide how much each source gives; the driver holds a row for each source and its cut block.

    ``weights`` repeat over the sources in code point order, a null source last.
    The mix is ``share`` times all words, and no source gives over ``most`` times its own.
    Unless given, the number of ``shards`` grows with the mix.
    """
    spark = sized.sparkSession
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sources = [r["source"] for r in found]
    sizes = np.array([r["size"] for r in found], np.int64)
    blocks = np.array([-(-r["n"] // BLOCK) for r in found], np.int64)
    targets = water_fill(sizes, np.resize(np.array(weights, float), len(sizes)), share * sizes.sum(), most)
    shards = shards or max(LEAST_SHARDS, int(-(-targets.sum() // SHARD_WORDS)))
    passes = (targets // np.maximum(sizes, 1)).astype(np.int64)
    rest = np.rint(targets - passes * sizes).astype(np.int64)
    full = (rest == sizes) & (sizes > 0)  # rounded up to one more whole pass
    passes[full] += 1
    rest[full] = 0

    table = spark.createDataFrame([(s, int(b), int(r)) for s, b, r in zip(sources, blocks, rest, strict=True)],
                                  "source string, blocks long, rest long")
    placed = sized.join(F.broadcast(table.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    placed = placed.withColumn("block", _block(F.col("key"), F.col("blocks")))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    cut = (placed.groupBy("source", "block", "rest").agg(F.sum("size").alias("words"))
           .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
           .where("before <= rest and before + words > rest")
           .select(F.col("source").alias("cut_source"), F.col("block").alias("cut_block"), "before"))
    members = placed.join(F.broadcast(cut), F.col("source").eqNullSafe(F.col("cut_source"))  # a row for each source
                          & (F.col("block") == F.col("cut_block")))
    inside = (members.groupBy("source", "block", "before", "key").agg(F.sum("size").alias("size")).toPandas())

    whole, chosen = np.zeros(len(sources), np.int64), []
    for k, source in enumerate(sources):
        own = inside[inside["source"].isna() if source is None else inside["source"] == source]
        if len(own):
            whole[k] = own["block"].iloc[0]
            chosen.append(_fill(own["key"].to_numpy(), own["size"].to_numpy(), int(rest[k] - own["before"].iloc[0])))
    dealt = split_quotas(passes * blocks + whole + 1, shards, seed)
    return MixPlan(sources, sizes, targets, blocks, passes, whole,
                   np.sort(np.concatenate(chosen)) if chosen else np.zeros(0, np.int64), np.cumsum(dealt, 0).T)


def _fill(keys: np.ndarray, sizes: np.ndarray, room: int, tries: int = 64) -> np.ndarray:
    """Documents whose sizes come nearest to ``room``, below or above, among some random orders of them."""
    best, least = keys[:0], abs(room)
    order = np.argsort(mix(keys.view(np.uint64)))
    for attempt in range(tries):
        left, taken = room, []
        for k in order[np.random.default_rng(attempt).permutation(len(order))]:
            if sizes[k] <= left:
                left -= sizes[k]
                taken.append(k)
        if left < least:
            best, least = keys[taken], left
        others = np.setdiff1d(order, taken)
        if len(others):  # one document too many may come nearer
            more = others[np.argmin(sizes[others])]
            if sizes[more] - left < least:
                best, least = keys[[*taken, more]], sizes[more] - left
        if not least:
            break
    return best


def assign_shards(rows: DataFrame, plan: MixPlan, key: str = "key", source: str = "source") -> DataFrame:
    """Adds ``shards``: the output shard of each copy of the row that the mix takes."""
    spark = rows.sparkSession
    table = spark.createDataFrame(
        [(s, k, int(b), int(p), int(w), int(n), float(t)) for k, (s, b, p, w, n, t) in enumerate(zip(
            plan.sources, plan.blocks, plan.passes, plan.whole, plan.sizes, plan.targets, strict=True))],
        "_of string, _k int, _blocks long, _passes long, _whole long, source_size long, target double")
    shared = spark.sparkContext.broadcast(plan)

    @F.pandas_udf("array<int>")
    def shards_of(key, block, number):
        p = shared.value
        key, block, number = key.to_numpy(), block.to_numpy(), number.to_numpy()
        chosen = p.chosen if len(p.chosen) else np.zeros(1, np.int64)
        cut = len(p.chosen) and chosen[np.minimum(np.searchsorted(chosen, key), len(chosen) - 1)] == key
        extra = (block < p.whole[number]) | ((block == p.whole[number]) & cut)
        copies = p.passes[number] + extra
        out = [[] for _ in key]
        for turn in range(int(copies.max(initial=0))):
            for row in np.flatnonzero(copies > turn):
                at = turn * p.blocks[number[row]] + block[row]
                out[row].append(int(np.searchsorted(p.ends[number[row]], at, side="right")))
        import pandas as pd
        return pd.Series(out)

    joined = rows.join(F.broadcast(table), F.col(source).cast("string").eqNullSafe(F.col("_of")))  # a row for each source
    return (joined.withColumn("shards", shards_of(F.col(key), _block(F.col(key), F.col("_blocks")), F.col("_k")))
            .drop("_of", "_k", "_blocks", "_passes", "_whole"))


def mix_documents(documents: DataFrame, shards: int | None = None, seed: int = 0, id_column: str = "doc_id",
                  text_column: str = "text", source_column: str = "source", **options) -> DataFrame:
    """The mixed documents, shard by shard, each shard in random order.

    Has the columns of ``documents``; a document that the mix takes twice occurs
    twice. Reruns give the same mix. Null and empty texts have size 0 and go
    along with their blocks. An empty table gives an empty mix. See
    ``plan_mix`` for the other ``options``.
    """
    plan = plan_mix(measure(documents, id_column, text_column, source_column), shards=shards, seed=seed, **options)
    keyed = _keyed(documents, id_column, text_column, source_column).select(
        F.struct(*documents.columns).alias("_row"), F.col("_mix_key").alias("_key"), F.col(source_column).alias("_source"))
    drawn = assign_shards(keyed, plan, "_key", "_source").select("_row", "_key", F.posexplode("shards").alias("_copy", "_shard"))
    return (drawn.repartitionById(plan.ends.shape[1], "_shard").sortWithinPartitions("_shard", F.xxhash64(F.lit(seed), "_key", "_copy"))
            .select("_row.*"))


def mix_amounts(documents: DataFrame, shards: int | None = None, **options) -> DataFrame:
    """How many words the mix takes of each document: a row for every input row.

    ``doc_id``, ``size``, ``source_size``, ``target`` (of its source), ``taken``
    and ``shards``, the output shard of each copy taken.
    """
    sized = measure(documents)
    taken = assign_shards(sized, plan_mix(sized, shards=shards, **options))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"),
                        "shards")
