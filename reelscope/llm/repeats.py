"""Remove byte strings that occur more than once, by prefix doubling on sampled positions.

Every string of ``length`` bytes holds the smallest hash of its first half's
positions, wherever it occurs, so it is enough to rank those sampled positions.
Spark sorts them by the rank of a half-length prefix and drops the unique ones.
The others are ranked by the pair of that prefix and all that follows it in
reach, and only where this leaves it open does each single start get the rank of
its whole string. Ranks are hashes of the prefixes, so equal strings have equal
ranks in every task.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.textbatch import SpanHash, flat, mix, pieces
from reelscope.session import fresh_dir

GRAM = 16


def _smallest(values: np.ndarray, window: int) -> np.ndarray:
    """The minimum of each ``window`` values in a row, by doubling."""
    reach, low = 1, values
    while 2 * reach <= window:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[:len(values) - window + 1], low[window - reach:]) if window > reach else low


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts that share a sampled position: text, first and last start, that position, its rank, and rank of all they reach."""
    window = length // 2
    hashed = SpanHash(data, seed=10)
    at = np.arange(max(0, len(data) - GRAM + 1))
    order = (hashed(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    if len(order) < window or np.diff(offsets).max(initial=0) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    anchor = (_smallest(order, window) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.flatnonzero(np.arange(len(data)) + length <= offsets[1:][text])
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(anchor[start]) != 0) | (np.diff(text[start]) != 0)
    first = np.flatnonzero(new)
    low, high = start[first], start[np.append(first[1:], len(start)) - 1]
    anchor = anchor[low]
    rank, reach = hashed(anchor, anchor + length - window), hashed(low, high + length)
    return text[low], low, high, anchor, rank.view(np.int64), reach.view(np.int64)


def _groups(batches, key: str):
    """Sorted batches again, cut so that rows of one key stay together."""
    held = None
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in batch.schema.names])
        rows = rows if held is None else np.c_[held, rows]
        at = batch.schema.names.index(key)
        cut = np.searchsorted(rows[at], rows[at, -1]) if rows.shape[1] else 0
        held = rows[:, cut:]
        if cut:
            yield rows[:, :cut]
    if held is not None and held.shape[1]:
        yield held


def _batch(names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _sample(batches, length: int):
    """A row for each run. Of runs that are equal within a batch one goes on as witness; all are known to repeat."""
    for batch in pieces(batches, max_bytes=1 << 20):
        data, offsets = flat(batch.column("text"))
        text, low, high, anchor, rank, reach = _runs(data, offsets, length)
        row = batch.column("row").to_numpy()[text]
        span, ahead, low = high - low, anchor - low, low - offsets[text]
        _, witness, group, many = np.unique(reach, return_index=True, return_inverse=True, return_counts=True)
        repeated = many[group] > 1
        alone = ~repeated
        alone[witness] = True
        spread = mix((row + low).view(np.uint64)).view(np.int64)
        for keep, known in ((alone, 0), (repeated, 1)):
            yield _batch(["rank", "reach", "row", "place"],
                         [(spread if known else rank)[keep], reach[keep], row[keep],
                          (low[keep] << 32) + (span[keep] << 17) + (ahead[keep] << 1) + known])


def _settle(batches):
    """Runs that repeat as a whole (``open`` 0), and those whose single starts must be ranked (``open`` 1)."""
    for rank, reach, row, place in _groups(batches, "rank"):
        low, known = place >> 32, place & 1
        high, anchor = low + (place >> 17 & 0x7FFF), low + (place >> 1 & 0xFFFF)
        same = np.zeros(len(rank), bool)
        same[1:] = (rank[1:] == rank[:-1]) & (reach[1:] == reach[:-1]) & (known[1:] == 0) & (known[:-1] == 0)
        first = ~same & (known == 0)  # of each distinct run
        whole = same | (known == 1)
        whole[:-1] |= same[1:]
        _, group = np.unique(rank, return_inverse=True)
        kinds = np.bincount(group, first)
        partly = first & (kinds[group] > 1)
        for keep, left in ((whole, 0), (partly, 1)):
            yield _batch(["row", "low", "high", "anchor", "open"],
                         [row[keep], low[keep], high[keep], anchor[keep], np.full(keep.sum(), left)])


def _starts(batches, length: int):
    """The rank of the whole string at each start of the open runs, a run's in one value.

    Equal strings have equal sampled positions, and agree beyond that in the
    longer half of what they hold; so runs are cut in two, each with the rank of
    the longer prefix that all of its starts share.
    """
    window, half = length // 2, length // 4
    for batch in pieces(batches, max_bytes=1 << 20):
        data, offsets = flat(batch.column("text"))
        hashed, runs = SpanHash(data, seed=11), batch.column("runs")
        text = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy())
        low, high, anchor = (runs.flatten().field(c).to_numpy() + offsets[text] for c in ("low", "high", "anchor"))
        sides = [(low, np.minimum(high, anchor - half), -half, length - window),
                 (np.maximum(low, anchor - half + 1), high, 0, length - half + 1)]
        row = batch.column("row").to_numpy()[text]
        for first, last, left, right in sides:
            some = last >= first
            a, b, r, begin = first[some], last[some], row[some], offsets[text][some]
            size = b - a + 1
            ends = np.cumsum(size)
            at = np.repeat(a - ends + size, size) + np.arange(size.sum())
            rank = hashed(anchor[some] + left, anchor[some] + right).view(np.int64)
            ranks = pa.py_buffer(hashed(at, at + length).tobytes())
            cuts = pa.py_buffer(np.r_[0, ends * 8].astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rank), pa.array(r), pa.array(a - begin), pa.Array.from_buffers(pa.binary(), len(a), [None, cuts, ranks])],
                ["rank", "row", "low", "ranks"])


def _repeated(batches):
    """Runs of starts whose whole string another start has too."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        rank = batch.column("rank").to_numpy()
        if batch.num_rows and rank[0] != rank[-1]:  # rows of one key stay together
            cut = int(np.searchsorted(rank, rank[-1]))
            yield _repeated_in([*held[:-1], batch.slice(0, cut)])
            held = [batch.slice(cut)]
    if held:
        yield _repeated_in(held)


def _repeated_in(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rank, row, low, ranks = pa.Table.from_batches(batches).combine_chunks().columns
    size = np.concatenate([pc.binary_length(c).to_numpy() for c in ranks.chunks] or [[]]).astype(np.int64) // 8
    strings = np.frombuffer(b"".join(ranks.to_pylist()), np.uint64) ^ np.repeat(mix(rank.to_numpy().view(np.uint64)), size)
    order = np.argsort(strings, kind="stable")
    same = strings[order][1:] == strings[order][:-1]
    found = np.zeros(len(strings), bool)
    found[order] = np.r_[same, False] | np.r_[False, same] if len(order) else False
    start = np.repeat(low.to_numpy() - np.cumsum(size) + size, size) + np.arange(len(strings))
    run = np.repeat(np.arange(len(size)), size)[found]
    start = start[found]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(run) != 0) | (np.diff(start) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1 if len(first) else first
    return _batch(["row", "low", "high"], [row.to_numpy()[run[first]], start[first], start[last]])


def remove_repeats(documents: DataFrame, length: int = 200, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts elsewhere.

    All occurrences go, those within one document included, and strings never
    reach across documents. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs removed), ``kept_sha256`` and ``kept``, the remaining bytes.
    One row per input row; a null text is empty; rows repeated as a whole repeat
    each other's text.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    sampled = rows.select("row", "text").mapInArrow(
        lambda b: _sample(b, length), "rank long, reach long, row long, place long")
    path = fresh_dir(rows.sparkSession, "runs")
    (sampled.repartition("rank").sortWithinPartitions("rank", "reach")
     .mapInArrow(_settle, "row long, low long, high long, anchor long, open long").write.partitionBy("open").parquet(path))
    runs = rows.sparkSession.read.schema("row long, low long, high long, anchor long, open int").parquet(path)

    def by_row(found: DataFrame, *columns: str) -> DataFrame:
        return found.groupBy("row").agg(F.collect_list(F.struct(*columns)).alias("runs"))

    texts = rows.repartition("row")  # both joins read the same shuffled texts
    unsure = texts.join(by_row(runs.where("open = 1"), "low", "high", "anchor"), "row")
    starts = unsure.mapInArrow(lambda b: _starts(b, length), "rank long, row long, low long, ranks binary")
    single = starts.repartition("rank").sortWithinPartitions("rank").mapInArrow(
        _repeated, "row long, low long, high long")
    spans = by_row(runs.where("open = 0").select("row", "low", "high").union(single), "low", "high")

    def cut(batches):
        for batch in pieces(batches):
            out = []
            for text, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("runs"), strict=True):
                gone = np.zeros(len(text) + 1, np.int32)
                if found.is_valid:
                    low, high = (found.values.field(c).to_numpy() for c in ("low", "high"))
                    np.add.at(gone, low, 1)
                    np.add.at(gone, high + length, -1)
                gone = np.cumsum(gone)[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                runs_gone = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(text), int(gone.sum()), runs_gone, sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*out, strict=True))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return texts.join(spans, "row", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
