"""Draw the documents that look most like a target text collection.

Every document gets the sum of its words' gains: how much more frequent a word's
bucket is in the target than in all documents. A random part, fixed for each id,
turns taking the highest scores into sampling without replacement in proportion
to the exponential of that weight.

The score of the last document drawn is found without sorting all documents:
medians of small groups, weighted by the groups' sizes, give a pivot that at
least a quarter of the remaining documents lie ahead of and a quarter behind.
Only the drawn documents are sorted.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelscope.llm.terms import terms, utf8
from reelscope.llm.textbatch import pieces
from reelscope.session import fresh_dir

#: Rows whose median is taken at a time.
GROUP = 1 << 20
#: Remaining keys that are few enough to be sorted at once.
FEW = 10_000
_ORDER = [("score", "descending"), ("id", "ascending"), ("row", "ascending")]


def feature_buckets(text: bytes, longest: int, buckets: int) -> Iterator[np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, repeats included, in parts of the text."""
    before = deque(maxlen=longest - 1)
    for words in terms(text):
        runs = words
        if longest > 1:
            known, words = len(before), [*before, *words]
            runs = [b" ".join(words[end - size:end]) for end in range(known + 1, len(words) + 1)
                    for size in range(1, min(longest, end) + 1)]
            before.extend(words[-longest + 1:])
        yield np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in pieces(batches):
            found = [part for text in utf8(batch.column("text")) for part in feature_buckets(text, longest, buckets)]
            if found:
                total += np.bincount(np.concatenate(found), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()  # one row a bucket
    total = np.zeros(buckets, np.int64)
    for bucket, n in found:
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the source, rounded down."""
    s_all, t_all, size = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def random_part(id_column: str, seed: int) -> Column:
    """A Gumbel number in thousandths, always the same for an id; null for a null id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(share)))


def ahead_of(key: Row) -> Column:
    """True for rows that come before ``key``: higher scores, then smaller ids, then earlier rows."""
    score, name, row = F.col("score"), F.col("id"), F.col("row")
    return (score > key.score) | ((score == key.score) & (
        (name < F.lit(key.id)) | ((name == F.lit(key.id)) & (row < key.row))))


def _group_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def median(held):
        table = pa.Table.from_batches(held)
        middle = pc.sort_indices(table, _ORDER)[table.num_rows // 2].as_py()
        found = table.slice(middle, 1).append_column("n", pa.array([table.num_rows]))
        return found.combine_chunks().to_batches()[0]

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= GROUP:
            yield median(held)
            held, rows = [], 0
    if rows:
        yield median(held)


def key_at(keys: DataFrame, place: int, few: int = FEW) -> Row:
    """The key at a place (from 1) in the order of ``ahead_of``, of rows with unique keys.

    Each round brings one median for each group of about a million rows to
    Spark's driver, and drops at least a quarter of the remaining rows.
    """
    keys = keys.select("score", "id", "row")
    kind = keys.schema["id"].dataType.simpleString()
    while True:
        medians = keys.mapInArrow(_group_medians, f"score long, id {kind}, row long, n long").collect()
        total = sum(m.n for m in medians)
        if total <= few:
            return keys.orderBy(F.desc("score"), "id", "row").collect()[place - 1]
        medians.sort(key=lambda m: (-m.score, m.id, m.row))
        pivot = next(m for m, upto in zip(medians, accumulate(m.n for m in medians), strict=True) if 2 * upto >= total)
        ahead = keys.where(ahead_of(pivot)).count()
        if place == ahead + 1:
            return pivot
        if place <= ahead:
            keys = keys.where(ahead_of(pivot))
        else:
            keys = keys.where(~ahead_of(pivot) & (F.col("row") != pivot.row))
            place -= ahead + 1


def ranked(rows: DataFrame) -> DataFrame:
    """Add ``rank``, from 1 in the order of ``ahead_of``, without bringing the rows into one task."""
    spark = rows.sparkSession
    path = fresh_dir(spark, "sorted")
    rows.orderBy(F.desc("score"), "id", "row").withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    sizes = sorted(placed.groupBy("_part").count().collect())  # one row a sorted partition
    before = [0, *accumulate(n for _, n in sizes)]
    starts = spark.createDataFrame([(part, start) for (part, _), start in zip(sizes, before, strict=False)],
                                   "_part long, _start long")
    return (placed.join(F.broadcast(starts), "_part")
            .withColumn("rank", F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1)
            .drop("_part", "_at", "_start"))


def resample(documents: DataFrame, target: DataFrame, share: float = 0.1, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024, carry: bool = False,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw the ``share`` of the documents that resembles the ``target`` texts most, with chance.

    One row per input row: ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (1 for the first drawn, null if not drawn); with ``carry`` also
    ``document``, the input row. Documents of fewer than ``least_words`` words
    are scored but never drawn, nor do they count for the share. Null and empty
    texts have no features and weight 0. A row without an id has no score and
    isn't drawn. Equal scores go by id, and rows that share both by their place
    in the table. Texts of any length are read in parts. An empty target favours
    rare words; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    text = F.col(text_column).cast("string").alias("text")
    gains = bucket_gains(bucket_counts(documents.select(text), longest, buckets),
                         bucket_counts(target.select(text), longest, buckets))
    rows = documents.select(F.col(id_column).alias("id"), text, *([F.struct("*").alias("document")] if carry else []))
    kept = [c for c in rows.columns if c != "text"]

    def weigh(batches):
        for batch in pieces(batches):
            n_features, n_words, weight = [], [], []
            for one in utf8(batch.column("text")):
                found = [(len(part), int(gains[part].sum())) for part in feature_buckets(one, longest, buckets)]
                n_features.append(sum(n for n, _ in found))
                weight.append(sum(w for _, w in found))
                n_words.append(n_features[-1] if longest == 1 else sum(map(len, terms(one))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(x, pa.int64()) for x in (n_features, n_words, weight)],
                [*kept, "n_features", "n_words", "weight"])

    schema = rows.drop("text").schema.add("n_features", "long").add("n_words", "long").add("weight", "long")
    path = fresh_dir(spark, "weighed")
    (rows.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + random_part("id", seed))
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    weighed = spark.read.parquet(path)
    able = weighed.where((F.col("n_words") >= least_words) & F.col("score").isNotNull())
    drawn = math.floor(round(share * able.count(), 6))
    if drawn:
        last = key_at(able, drawn)
        wins = (F.col("n_words") >= least_words) & F.col("score").isNotNull() & (
            ahead_of(last) | (F.col("row") == last.row))
        weighed = ranked(weighed.where(wins)).unionByName(
            weighed.where(~F.coalesce(wins, F.lit(False))).withColumn("rank", F.lit(None).cast("long")))
    else:
        weighed = weighed.withColumn("rank", F.lit(None).cast("long"))
    return weighed.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank",
                          *(["document"] if carry else []))
