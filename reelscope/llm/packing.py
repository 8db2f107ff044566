"""Pack tokenized documents into as few fixed-length sequences as possible.

Only how many pieces have each length decides how to pack, and there are at
most ``capacity`` lengths. The packing is therefore worked out on that small
histogram, as runs of equally filled sequences, and each piece then finds its
place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.textbatch import pieces
from reelscope.llm.tokens import PieceEncoder, id_bytes, read_definition
from reelscope.session import fresh_dir


class Run(NamedTuple):
    """``count`` pieces of one length: ``per`` side by side in each sequence from ``sequence`` on."""

    length: int
    rank: int
    count: int
    sequence: int
    per: int
    offset: int


class _Plan:
    def __init__(self, counts: np.ndarray, capacity: int):
        self.left = [int(c) for c in counts]
        self.capacity, self.sequences = capacity, 0
        self.used = [0] * (capacity + 1)
        self.runs: list[Run] = []

    def put(self, length: int, count: int, sequence: int, per: int, offset: int) -> None:
        self.runs.append(Run(length, self.used[length], count, sequence, per, offset))
        self.used[length] += count
        self.left[length] -= count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count


def pack_lengths(counts: np.ndarray, capacity: int) -> tuple[list[Run], int]:
    """Runs that place ``counts[n]`` pieces of each length ``n``, and the sequences used.

    First the dominance reduction: a piece is fixed alone if nothing fits beside
    it, with its exact complement if there is one, and with the longest piece
    that fits if no two would fit. No packing can do better with those pieces.
    The rest goes, longest first, where it leaves the least room.
    """
    plan = _Plan(counts, capacity)
    _reduce(plan)
    _best_fit(plan)
    return plan.runs, plan.sequences


def _reduce(plan: _Plan) -> None:
    left, capacity = plan.left, plan.capacity
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1
            smallest = next((n for n in range(1, capacity - length + 1) if left[n]), 0)
            partner = next((n for n in range(capacity - length, 0, -1) if left[n]), 0)
            left[length] += 1
            if not partner:
                count = left[length] if length * 2 > capacity else 1
                plan.put(length, count, plan.open(count), 1, 0)
                continue
            second = smallest if left[smallest] - (smallest == length) > 1 else next(
                (n for n in range(smallest + 1, capacity + 1) if left[n] - (n == length)), capacity)
            if length + partner != capacity and length + smallest + second <= capacity:
                break
            if partner == length:
                count = left[length] // 2
                plan.put(length, 2 * count, plan.open(count), 2, 0)
            else:
                count = min(left[length], left[partner])
                if length + partner != capacity:  # the smallest pieces change as they are used
                    count = min(count, max(1, left[smallest] - 2)) if partner == smallest else count
                first = plan.open(count)
                plan.put(length, count, first, 1, 0)
                plan.put(partner, count, first, 1, length)


def _best_fit(plan: _Plan) -> None:
    capacity = plan.capacity
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # free tokens: (first sequence, how many)
    for length in range(capacity, 0, -1):
        free = length
        while plan.left[length]:
            while free < capacity and not room[free]:
                free += 1
            per = free // length
            if room[free]:
                first, many = room[free].pop()
            else:
                many = -(-plan.left[length] // per)
                first = plan.open(many)
            full = min(many, plan.left[length] // per)
            if full:
                plan.put(length, full * per, first, per, capacity - free)
                room[free - per * length].append((first, full))
            if full < many and plan.left[length]:
                rest = plan.left[length]
                plan.put(length, rest, first + full, rest, capacity - free)
                room[free - rest * length].append((first + full, 1))
                full += 1
            if full < many:
                room[free].append((first + full, many - full))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document's tokens, then ``end_id``, into sequences of ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (ids of its document
    before it), ``length``, ``ids_crc32`` (checksum of the ids as little-endian
    32-bit values), ``sequence_id`` and ``offset`` (its place there, without
    gaps). Only documents longer than ``capacity`` are cut, so that all pieces
    but the first are full. A null or empty text is a piece of ``end_id`` alone;
    repeated rows are packed as often as they occur; null ids stay null.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer))
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    end = id_bytes([end_id])

    def cut(batches):
        encoder = PieceEncoder(definition.value, id_bytes)
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in pieces(batches):
            source, out = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = b"".join([*encoder.of(text), end])
                total, start, piece = len(ids) // 4, 0, 0
                stop = total % capacity or capacity
                while start < total:
                    length = stop - start
                    out.append((piece, start, length, zlib.crc32(ids[4 * start:4 * stop]), seen[length]))
                    source.append(row)
                    seen[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            out = np.array(out, np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(source, pa.int64())), pa.array(out[:, 0].astype(np.int32)),
                 *(pa.array(out[:, k]) for k in (1, 2, 3, 4)), pa.array(np.full(len(out), task, np.int64))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "rank", "task"])

    path = fresh_dir(spark, "pieces")
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, rank long, task long"
    rows.mapInArrow(cut, schema).write.parquet(path)
    cut_pieces = spark.read.schema(schema).parquet(path)

    by_task = cut_pieces.groupBy("length", "task").agg(F.count("*").alias("here"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("here").over(before), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in cut_pieces.groupBy("length").count().collect():  # a row for each length
        counts[length] = count
    runs, _ = pack_lengths(counts, capacity)
    table = np.array(sorted(runs), np.int64).reshape(-1, len(Run._fields))

    def place(batches):
        keys = (table[:, 0] << 44) + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = table[np.searchsorted(keys, (length << 44) + rank, side="right") - 1]
            inside, per = rank - run[:, 1], np.maximum(run[:, 4], 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(run[:, 3] + inside // per), pa.array(run[:, 5] + inside % per * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = cut_pieces.join(ranks, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")
