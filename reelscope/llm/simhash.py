"""Near-duplicate documents by 64-bit SimHash fingerprints of word shingles.

Fingerprints that differ in few bits agree in some of a few bit blocks, so
those that share such blocks meet in one bucket. Within a bucket a table of
Hamming distances to reference fingerprints rules out most pairs: two
fingerprints are at least as far apart as their distances to any reference
differ. Only the remaining pairs are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.components import connected_components
from reelscope.llm.textbatch import mix, pieces
from reelscope.session import fresh_dir

#: Reference fingerprints: random ones, fixed by a rule.
REFERENCES = mix(np.arange(1, 17, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
SMALL_BUCKET = 48


def fingerprint_texts(texts: list[bytes | None], words: int) -> np.ndarray:
    """A bit is 1 if it is set in over half of the XXH64 hashes of the text's shingles."""
    from xxhash import xxh64_intdigest
    hashes, starts, rows = [], [], []
    for row, text in enumerate(texts):
        found = text.lower().split() if text else []  # of bytes, lower() and split() know ASCII only
        if not found:
            continue
        shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else [b" ".join(found)]
        rows.append(row)
        starts.append(len(hashes))
        hashes.extend(map(xxh64_intdigest, shingles, repeat(42)))
    out = np.zeros(len(texts), np.uint64)
    if rows:
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        many = np.diff([*starts, len(hashes)])[:, None]
        out[rows] = np.packbits(2 * ones > many, axis=1).view(np.uint64)[:, 0]
    return out


def _bucket_keys(prints: np.ndarray, distance: int) -> list[np.ndarray]:
    """Keys such that fingerprints within ``distance`` bits share at least one of them."""
    edges = np.linspace(0, 64, distance + 3).astype(int)  # two blocks more than bits can differ in
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [mix((prints & np.uint64(x | y)) + np.uint64(k)) for k, (x, y) in enumerate(combinations(blocks, 2))]


def _links_in_bucket(prints: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join each group of near fingerprints: each new one meets all not yet joined."""
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    out, left = [], np.arange(len(prints))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            here = queue.pop()
            may = np.abs(table[left] - table[here]).max(axis=1) <= distance
            near = np.flatnonzero(may)
            near = near[np.bitwise_count(prints[left[near]] ^ prints[here]) <= distance]
            if len(near):
                found = left[near]
                out.append((np.full(len(found), prints[here]), prints[found]))
                queue.extend(found.tolist())
                left = np.delete(left, near)
    return out


def _links(keys: np.ndarray, prints: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints of equal key; ``keys`` is sorted."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    starts, ends = np.r_[0, cuts], np.r_[cuts, len(keys)]
    out = []
    for k in np.flatnonzero(ends - starts > SMALL_BUCKET):
        out += _links_in_bucket(prints[starts[k]:ends[k]], distance)
    size = np.repeat(ends - starts, ends - starts)
    small = np.flatnonzero((size > 1) & (size <= SMALL_BUCKET))
    keys, prints = keys[small], prints[small]
    table = np.bitwise_count(prints[:, None] ^ REFERENCES[:4]).astype(np.int8)
    for step in range(1, SMALL_BUCKET):
        first = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(first):
            break
        first = first[np.abs(table[first] - table[first + step]).max(axis=1) <= distance]
        first = first[np.bitwise_count(prints[first] ^ prints[first + step]) <= distance]
        out.append((prints[first], prints[first + step]))
    return out


def near_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``fingerprint`` values within ``distance`` bits.

    Every two such values end up connected, though not always by a link of their
    own: a dense group of many needs only as many links as members. A bucket
    holds each distinct value once, however many documents share it.
    """

    def spread(batches):
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for keys in _bucket_keys(values, distance):
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("fingerprint")],
                                                 ["key", "fingerprint"])

    def link(batches):
        held = np.zeros((2, 0), np.int64)  # rows of a bucket that may go on in the next batch
        for batch in batches:
            rows = np.c_[held, [batch.column(c).to_numpy() for c in ("key", "fingerprint")]]
            done = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            held = rows[:, done:]
            yield from _as_batches(_links(rows[0, :done], rows[1, :done].view(np.uint64), distance) if done else [])
        if held.shape[1]:
            yield from _as_batches(_links(held[0], held[1].copy().view(np.uint64), distance))

    buckets = prints.select("fingerprint").distinct().mapInArrow(spread, "key long, fingerprint long")
    return (buckets.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct())


def _as_batches(links: list[tuple[np.ndarray, np.ndarray]]):
    if links:
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*links))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_duplicates(documents: DataFrame, words: int = 3, distance: int = 3,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints link at ``distance`` or fewer differing bits.

    Texts are lower-cased (A-Z) and cut into shingles of ``words`` words, repeats
    included; a shorter text is one shingle, and one without words has
    fingerprint zero. Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest id in the group. One row per input row;
    rows without an id keep their null and never name a group.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))

    def compute(batches):
        for batch in pieces(batches, max_bytes=2 << 20):
            values = fingerprint_texts(batch.column("text").to_pylist(), words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], ["doc_id", "fingerprint"])

    path = fresh_dir(spark, "fingerprints")
    rows.mapInArrow(compute, "doc_id long, fingerprint long").write.parquet(path)
    prints = spark.read.schema("doc_id long, fingerprint long").parquet(path)

    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_fingerprints(prints, distance))
    linked = roots.join(classes, F.col("node") == F.col("fingerprint")).select("fingerprint", "root", "least")
    named = linked.join(linked.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    groups = classes.join(named.select("fingerprint", "component_id"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
