"""Homomorphic document fingerprints: sums of wide vectors hashed from passages.

A text is a multiset of passages (lines, cut again after sentence ends). Each
passage hashes to a vector of +1 and -1, and the fingerprint is their sum,
lane by lane modulo 2**16. So passages can be added or taken out without the
rest of the text, their order does not matter, and the squared distance of two
fingerprints estimates how many passages differ.
"""

from __future__ import annotations

import re
from base64 import b64encode
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.textbatch import pieces

LANES = 128
PASSAGE_ENDS = re.compile(r"\n|(?<=[.!?] )")


def passages(text: str) -> list[str]:
    return PASSAGE_ENDS.split(text) if text else []


def vector(parts: list[str]) -> np.ndarray:
    """Sum of the passages' vectors; add or subtract such sums to edit a fingerprint."""
    if not parts:
        return np.zeros(LANES, np.int16)
    digests = b"".join([blake2b(p.encode(), digest_size=LANES // 8).digest() for p in parts])
    ones = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, LANES).sum(0, dtype=np.int64)
    return (2 * ones - len(parts)).astype(np.int16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """About the share of passages two fingerprints have in common: 1 if they are equal."""
    a, b, apart = (x.astype(np.float64) for x in (a, b, a - b))
    both = a @ a + b @ b
    return float(min(1.0, max(0.0, 1 - apart @ apart / both))) if both else 1.0


def as_text(fingerprint: np.ndarray) -> str:
    return b64encode(fingerprint.astype("<i2").tobytes()).decode()


def fingerprint_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_chars`` and ``fingerprint`` of every text; null is like an empty text."""
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def compute(batches):
        for batch in pieces(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([as_text(vector(passages(t))) for t in texts])], ["doc_id", "n_chars", "fingerprint"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"doc_id {kind}, n_chars long, fingerprint string")


def _with_next(rows: DataFrame) -> DataFrame:
    """Deal rows to ranges of descending id, each followed by the first row of the next range.

    ``visits`` marks those extra copies, one for each range. The last range is
    followed by the very first row. Rows without an id come last.
    """
    spark = rows.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("key", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    shares = [k / count for k in range(1, count)]
    cuts = np.unique(np.array(rows.approxQuantile("key", shares, 0.2 / count) if shares else [], np.float64))

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(len(cuts) - np.searchsorted(cuts, key.to_numpy(), side="right")).astype("int32")

    firsts = rows.groupBy(range_of("key").alias("part")).agg(F.max("key").alias("key")).orderBy("part").collect()
    before = [firsts[k - 1]["part"] for k in range(len(firsts))]
    visits = spark.createDataFrame([(f["key"], part) for f, part in zip(firsts, before, strict=True)],
                                   "key long, visited int")
    own = rows.withColumn("part", range_of("key")).join(F.broadcast(visits), "key", "left")  # a row for each range
    places = F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("visits")),
                     F.struct(F.col("visited").alias("part"), F.lit(True).alias("visits")))
    placed = own.withColumn("place", F.explode(F.filter(places, lambda p: p["part"].isNotNull())))
    return (placed.select("doc_id", "text", "key", "place.*").repartitionById(len(cuts) + 1, F.col("part"))
            .sortWithinPartitions("part", "visits", F.desc("key"), F.xxhash64("text")))


def fingerprint_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text, and again after its second half gives way to the next text.

    The last ``floor(n_chars / 2)`` characters are replaced by as many from the
    start of the next document in descending id order (or all it has); the last
    document is followed by the first. Only the changed passages are hashed
    anew. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    edited and to the next text). A null text is empty; rows with equal ids are
    taken in an order fixed by their texts, rows without an id come last.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def edit(text: str, following: str) -> tuple:
        cut = len(text) - len(text) // 2
        *kept, open_end = PASSAGE_ENDS.split(text[:cut])
        tail = following[:len(text) // 2]
        same = vector(kept)
        whole = same + vector(PASSAGE_ENDS.split(open_end + text[cut:])) if text else same
        edited = same + vector(PASSAGE_ENDS.split(open_end + tail)) if text else same
        return whole, edited, sha256((text[:cut] + tail).encode()).hexdigest()

    def compute(batches):
        held = None  # the row whose next one is still to come
        for batch in pieces(batches):
            out = []
            for number, text, part, visits in zip(*(batch.column(c).to_pylist() for c in
                                                    ("doc_id", "text", "part", "visits")), strict=True):
                text = text or ""
                if held and held[2] == part:
                    out.append((*held[:2], text))
                held = None if visits else (number, text, part)
            yield _edited(out, edit, batch.schema.field("doc_id").type, names)

    return _with_next(rows).mapInArrow(
        compute, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def _edited(rows: list[tuple], edit, kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    out = []
    following_vector = None
    for number, text, following in reversed(rows):
        whole, edited, digest = edit(text, following)
        if following_vector is None or following_vector[0] is not following:
            following_vector = following, vector(passages(following))
        out.append((number, len(text), digest, as_text(whole), as_text(edited),
                    likeness(whole, edited), likeness(whole, following_vector[1])))
        following_vector = text, whole
    types = [kind, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    columns = zip(*out, strict=True) if out else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
