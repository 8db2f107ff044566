"""Near-duplicate passages across documents, by compact windows of min-hashes.

A stretch's min-hash is its smallest hash over shingles of five words. The Cartesian tree
over a text's hashes shows where each of them is the smallest: a node, a compact
window, stands for all stretches around its shingle that stay within its span. Joining
the spans of two hash functions gives few signatures for all stretches of a text.

Two passages of 50 words that are 0.8 alike have one edit within at most, so at
least 25 words in a row are the same, and with them a signature. Therefore no similar
pair is missed, whatever the order of the hashes: frequent shingles come last in it,
as they say little. Under each signature a place is compared with earlier ones;
where it resembles one, both documents are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.textbatch import SpanHash, flat, mix, pieces, word_spans

#: Hash functions whose min-hashes make a signature.
HASHES = 2
#: Counters that the shingles of all texts share by their hash, to learn which are frequent.
#: Each task sends one row for a counter.
COUNTER_BITS = 18
#: Requests to one document that are handled together, and bytes of shingles sent in one batch.
REQUESTS, SENT_BYTES = 10_000, 16 << 20


def shingle_hashes(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A hash of the ``words`` words that begin at each word (0 near a text's end), and the word spans."""
    data, offsets = flat(column)
    start, end, first = word_spans(data, offsets)
    word = np.zeros(len(start), np.uint64)
    for at in range(0, len(start), 1 << 17):  # hashing takes many times the memory of the bytes
        some = slice(at, at + (1 << 17))
        low, high = start[some][0], end[some][-1]
        word[some] = SpanHash(data[low:high], seed=4, lower=True)(start[some] - low, end[some] - low)
    hashed = np.zeros(len(word), np.uint64)
    inside = np.repeat(first[1:], np.diff(first)) - np.arange(len(word)) >= words
    total = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for k in range(words if len(total) else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + word[k:len(word) - words + 1 + k]
    hashed[:len(total)] = mix(total)
    hashed[~inside] = 0
    return hashed, start, end, first


def needed_in_common(least: int, similarity: float) -> int:
    """Shingles that two sets of ``least`` share if they are ``similarity`` alike."""
    return int(np.ceil(least * 2 * similarity / (1 + similarity)))


def compact_windows(order: np.ndarray, low: np.ndarray, high: np.ndarray, least: int) -> np.ndarray:
    """Place, begin and end of each Cartesian tree node that spans ``least`` places or more.

    There is a tree for each text, from a ``low`` up to its ``high``. A node's place
    has the smallest ``order`` of its span, and its children span what lies on
    either side. Equal values make one node each over the same span.
    """
    found = [np.zeros((3, 0), np.int64)]
    while True:
        wide = high - low >= least
        low, high = low[wide], high[wide]
        if not len(low):
            return np.concatenate(found, axis=1)
        size = high - low
        begin = np.cumsum(size) - size
        place = np.arange(size.sum()) + np.repeat(low - begin, size)
        value = order[place]
        smallest = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, begin), size))
        span, place = np.searchsorted(begin, smallest, side="right") - 1, place[smallest]
        found.append(np.stack([place, low[span], high[span]]))
        low, high = np.sort(np.r_[low, place + 1]), np.sort(np.r_[high, place])


def same_in_a_row(least: int, needed: int, words: int) -> int:
    """Shingles in a row that a window of ``least`` shares if it shares ``needed`` in all.

    An edit within the window costs ``words - 1`` shingles or more.
    """
    return -(-needed // ((least - needed) // max(1, words - 1) + 1))


def signatures(hashed: np.ndarray, orders: list[np.ndarray], low: np.ndarray, high: np.ndarray,
               stretch: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct signatures of all stretches of ``stretch`` shingles, and the place of each one's first min-hash."""
    spans = []
    for order in orders:
        place, begin, _ = compact_windows(order, low, high, stretch)
        begin = np.maximum(begin, place - stretch + 1)  # the first stretch with this min-hash
        sort = np.lexsort((place, begin))
        spans.append((begin[sort], place[sort]))
    begins = np.unique(np.concatenate([begin for begin, _ in spans]))
    places = [place[np.searchsorted(begin, begins, side="right") - 1] for begin, place in spans]
    signature = np.zeros(len(begins), np.uint64)
    for place in places:
        signature = mix(signature + hashed[place])
    return signature, places[0]


def _counter(hashed: np.ndarray) -> np.ndarray:
    return (hashed >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _counted(batches, words: int):
    """How many of the texts' shingles fall to each counter."""
    total = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in pieces(batches, max_bytes=1 << 20):
        hashed = shingle_hashes(batch.column("text"), words)[0]
        total += np.bincount(_counter(hashed[hashed > 0]), minlength=len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "shingles"])


def frequency_levels(texts: DataFrame, words: int) -> np.ndarray:
    """For each counter, how far the shingles of all ``texts`` that fall to it exceed the mean: 2 for each doubling."""
    counted = (texts.mapInArrow(lambda b: _counted(b, words), "counter long, shingles long")
               .groupBy("counter").agg(F.sum("shingles").alias("shingles")).toPandas())
    total = np.ones(1 << COUNTER_BITS)
    total[counted["counter"].to_numpy(np.int64)] = counted["shingles"].to_numpy(float)
    return np.clip(2 * np.log2(total / max(1.0, total.mean())), 0, 62).astype(np.uint8)


def _filed(batches, words: int, stretch: int, levels: np.ndarray):
    """Each text under its signatures."""
    for batch in pieces(batches, max_bytes=1 << 20):
        hashed, _, _, first = shingle_hashes(batch.column("text"), words)
        last = levels[_counter(hashed)].astype(np.uint64) << np.uint64(58)
        orders = [(mix(hashed + np.uint64(k)) >> np.uint64(6)) + last for k in range(1, HASHES + 1)]
        low, high = first[:-1], np.maximum(first[1:] - words + 1, first[:-1])
        signature, place = signatures(hashed, orders, low, high, stretch)
        text = np.searchsorted(first, place, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(signature.view(np.int64)), pa.array(batch.column("row").to_numpy()[text]),
             pa.array((place - first[text]).astype(np.int32))], ["key", "row", "place"])


def _surroundings(batches, words: int, least: int, short_form: bool):
    """The shingles, in 8 bits each, of all windows around each place, or one hash of them; 0 is beyond the text."""
    weights = mix(np.arange(1, 2 * least, dtype=np.uint64))
    for batch in pieces(batches, max_bytes=1 << 18):
        hashed, _, _, first = shingle_hashes(batch.column("text"), words)
        places = batch.column("places")
        text = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy())
        key, place = (places.flatten().field(k).to_numpy() for k in range(2))
        short = np.maximum(hashed >> np.uint64(32 if short_form else 56), np.uint64(1)).astype(np.uint32 if short_form else np.uint8)
        for at in range(0, len(place), 1 << 14):
            t, p = text[at:at + (1 << 14)], place[at:at + (1 << 14)]
            around = (first[t] + p)[:, None] + np.arange(1 - least, least)
            inside = (around >= first[t][:, None]) & (around <= (first[t + 1] - words)[:, None])
            near = np.where(inside, short[np.clip(around, 0, len(short) - 1)], 0).astype(short.dtype)
            if short_form:
                sent = pa.array((near * weights).sum(axis=1, dtype=np.uint64).view(np.int64))
            else:
                cuts = np.arange(len(p) + 1, dtype=np.int32) * near.shape[1]
                sent = pa.Array.from_buffers(pa.binary(), len(p), [None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(near.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[at:at + (1 << 14)]), pa.array(batch.column("row").to_numpy()[t]), pa.array(p), sent],
                ["key", "row", "place", "near"])


def _alike(a: np.ndarray, b: np.ndarray, least: int, needed: int) -> np.ndarray:
    """Whether a window of each row of ``a`` has ``needed`` shingles that are about there in ``b`` too."""
    def enough(same):
        total = np.cumsum(np.pad(same, ((0, 0), (1, 0))), axis=1, dtype=np.int16)
        return (total[:, least:] - total[:, :-least]).max(axis=1) >= needed

    same = (a == b) & (a > 0)
    found = enough(same)
    rest = np.flatnonzero(~found)
    a, b, same, width = a[rest], b[rest], same[rest], a.shape[1]
    for shift in range(1, least - needed + 1):
        same[:, shift:] |= (a[:, shift:] == b[:, :width - shift]) & (a[:, shift:] > 0)
        same[:, :-shift] |= (a[:, :-shift] == b[:, shift:]) & (a[:, :-shift] > 0)
    found[rest] = enough(same)
    return found


def _copied(a: np.ndarray, b: np.ndarray, least: int) -> np.ndarray:
    """Whether a whole window of each row of ``a`` is at the same places of ``b``."""
    total = np.cumsum(np.pad((a == b) & (a > 0), ((0, 0), (1, 0))), axis=1, dtype=np.int16)
    return (total[:, least:] - total[:, :-least]).max(axis=1) == least


def _pairs(batches, least: int, needed: int):
    """Each place with an earlier one that it resembles, if there is any.

    Places are compared with the earlier ones that resembled none themselves, then
    with variants: those that resembled one without being a copy of it. Only these
    two kinds are carried along, and only for the current signature.
    """
    kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("key", "row", "place")])
        near = np.frombuffer(b"".join(batch.column("near").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
        known, variant = 0, np.zeros(batch.num_rows, bool)
        if kept is not None and kept[0][0, 0] == rows[0, 0]:
            known = kept[0].shape[1]
            rows, near, variant = np.c_[kept[0], rows], np.r_[kept[1], near], np.r_[kept[2], variant]
        left, firsts, found = np.flatnonzero(~variant), [], [np.zeros((2, 0), np.int64)]
        while len(left):
            begins = np.r_[True, rows[0, left[1:]] != rows[0, left[:-1]]]
            first = left[np.maximum.accumulate(np.where(begins, np.arange(len(left)), 0))]
            firsts.append(left[begins])
            left, first = left[~begins], first[~begins]
            same = np.zeros(len(left), bool)
            new = np.flatnonzero(left >= known)
            same[new] = _alike(near[left[new]], near[first[new]], least, needed)
            found.append(np.stack([left[same], first[same]]))
            left = left[~same]
        here, other = np.concatenate(found, axis=1)
        variant[here[~_copied(near[here], near[other], least)]] = True
        firsts, variants = np.sort(np.concatenate(firsts)), np.flatnonzero(variant)
        left = firsts[firsts >= known]
        at, stop = np.searchsorted(rows[0, variants], rows[0, left]), np.searchsorted(variants, left)
        while len(left):
            some = at < stop
            left, at, stop = left[some], at[some], stop[some]
            same = _alike(near[left], near[variants[at]], least, needed)
            found.append(np.stack([left[same], variants[at[same]]]))
            left, at, stop = left[~same], at[~same] + 1, stop[~same]
        stay = np.sort(np.r_[firsts, variants])
        stay = stay[rows[0, stay] == rows[0, -1]]
        kept = rows[:, stay], near[stay], variant[stay]
        here, other = np.concatenate(found, axis=1)
        some = rows[1, here] != rows[1, other]
        a, b = rows[:, here[some]], rows[:, other[some]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a[1], b[1], a[2], b[2])], ["row", "other", "place", "other_place"])


def _sides(batches, words: int):
    """The shingles of the earlier side of each candidate, to be sent to the later one."""
    for batch in pieces(batches, max_bytes=1 << 20):
        hashed, _, _, first = shingle_hashes(batch.column("text"), words)
        asked = batch.column("asked")
        text = np.repeat(np.arange(batch.num_rows), asked.value_lengths().to_numpy())
        row, low, high, other_low, other_high = (asked.flatten().field(k).to_numpy() for k in range(5))
        begin, end = first[text] + other_low, np.minimum(first[text] + other_high, first[text + 1] - words + 1)
        short = (hashed >> np.uint64(32)).astype(np.uint32)
        part = np.cumsum((end - begin) * 4) // SENT_BYTES
        for some in np.split(np.arange(len(text)), np.flatnonzero(np.diff(part)) + 1):
            sent = [short[a:b].tobytes() for a, b in zip(begin[some], end[some], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[some]), batch.column("doc_id").take(pa.array(text[some])), pa.array(low[some]),
                 pa.array(high[some]), pa.array(sent, pa.binary())],
                ["row", "match_id", "low", "high", "shingles"])


def matching_words(own: np.ndarray, other: np.ndarray, words: int, least: int, similarity: float) -> np.ndarray:
    """First and last-plus-one word of the passages of ``own`` shingles that ``other`` repeats.

    A passage is made of stretches of ``least`` shingles, each with so many
    shingles in common that the sets are at least ``similarity`` alike.
    """
    same = np.isin(own, other)
    needed = needed_in_common(least, similarity)
    total = np.r_[0, np.cumsum(same)]
    good = np.flatnonzero(total[least:] - total[:-least] >= needed)
    cover = np.zeros(len(own) + 1, np.int64)
    np.add.at(cover, good, 1)
    np.add.at(cover, good + least, -1)
    edge = np.diff(np.r_[0, np.cumsum(cover[:-1]) > 0, 0])
    spans = np.c_[np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)]
    for span in spans:  # begin and end with a shingle in common
        inside = np.flatnonzero(same[span[0]:span[1]])
        span[:] = span[0] + inside[0], span[0] + inside[-1] + words
    return spans


def repeated_passages(documents: DataFrame, least_words: int = 50, words: int = 5, similarity: float = 0.8,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row of ``documents`` with the passages that an earlier document also has.

    Passages have ``least_words`` words or more, and their shingles of ``words``
    words are at least ``similarity`` alike. "Earlier" is a fixed order of the
    documents, so that one copy of each passage is in no list. Returns all
    columns in ``document``, ``kept`` (the text without those passages; null
    stays null) and ``passages``: an array of (``first_word``, ``last_word``,
    ``match_id``), null if there are none; a passage within
    another one is not listed. Rows repeated as a whole count as one
    document and are treated alike.
    """
    least, names = least_words - words + 1, documents.columns
    rows = documents.select(
        F.xxhash64(id_column, text_column).alias("row"), F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"), F.struct(*documents.columns).alias("document"))
    number = rows.schema["doc_id"].dataType.simpleString()

    def opened(batches):
        for batch in batches:
            inner = pa.StructArray.from_arrays(batch.column("document").flatten(), names)
            yield (batch.append_column("doc_id", inner.field(names.index(id_column)))
                   .append_column("text", inner.field(names.index(text_column)).cast(pa.string())))

    needed = needed_in_common(least, similarity)
    levels = frequency_levels(rows.select("text"), words)
    stretch = same_in_a_row(least, needed, words)
    filed = rows.select("row", "text").mapInArrow(
        lambda b: _filed(b, words, stretch, levels), "key long, row long, place int")
    same = Window.partitionBy("key")
    shared = filed.select("key", "row", "place", F.min("row").over(same).alias("low"), F.max("row").over(same).alias("high")).where("low < high")
    places = shared.groupBy("row").agg(F.collect_set(F.struct("key", "place")).alias("places"))
    texts = rows.select("row", "document").repartition("row")  # both joins read the same shuffled documents
    # Places with equal surroundings go with the first of them; only those firsts are compared in detail.
    signed = texts.join(places, "row").mapInArrow(
        lambda b: _surroundings(opened(b), words, least, True), "key long, row long, place int, near long").repartition("key")
    equal = Window.partitionBy("key", "near").orderBy("row", "place")
    marked = signed.select("key", "row", "place", F.first("row").over(equal).alias("other"), F.first("place").over(equal).alias("other_place"),
                           F.min("near").over(same).alias("low"), F.max("near").over(same).alias("high"))
    copies = marked.where("row <> other").select("row", "other", "place", "other_place")
    firsts = marked.where("row = other and place = other_place and low < high").groupBy("row").agg(
        F.collect_set(F.struct("key", "place")).alias("places"))
    near = texts.join(firsts, "row").mapInArrow(
        lambda b: _surroundings(opened(b), words, least, False), "key long, row long, place int, near binary")
    pairs = near.repartition("key").sortWithinPartitions("key", "row", "place").mapInArrow(
        lambda b: _pairs(b, least, needed), "row long, other long, place long, other_place long").union(copies)
    agreed = pairs.groupBy("row", "other").agg(
        F.greatest(F.min("place") - least + 1, F.lit(0)).alias("low"), (F.max("place") + least).alias("high"),
        F.greatest(F.min("other_place") - least + 1, F.lit(0)).alias("other_low"), (F.max("other_place") + least).alias("other_high"))
    turn = F.row_number().over(Window.partitionBy("other").orderBy("row"))
    asked = agreed.withColumn("part", F.floor(turn / REQUESTS)).groupBy(F.col("other").alias("row"), "part").agg(
        F.collect_list(F.struct(agreed["row"], "low", "high", "other_low", "other_high")).alias("asked")).drop("part")
    sides = texts.join(asked, "row").mapInArrow(
        lambda b: _sides(opened(b), words), f"row long, match_id {number}, low long, high long, shingles binary")
    sent = sides.groupBy("row").agg(F.collect_list(F.struct("match_id", "low", "high", "shingles")).alias("sides"))

    def verify(batches):
        for batch in pieces(opened(batches), max_bytes=1 << 20):
            hashed, start, end, first = shingle_hashes(batch.column("text"), words)
            _, offsets = flat(batch.column("text"))
            short = (hashed >> np.uint64(32)).astype(np.uint32)
            kept, passages = [], []
            for k, (text, sides) in enumerate(zip(batch.column("text").to_pylist(), batch.column("sides"), strict=True)):
                text = text or ""
                found = []
                for side in sides.as_py() or []:
                    low, high = side["low"], min(side["high"], int(first[k + 1] - first[k]) - words + 1)
                    spans = matching_words(short[first[k] + low:first[k] + high],
                                           np.frombuffer(side["shingles"], np.uint32), words, least, similarity)
                    found += [(int(a + low), int(b + low), side["match_id"]) for a, b in spans]
                found = sorted(set(found), key=lambda x: (x[0], -x[1], str(x[2])))
                reach = np.maximum.accumulate([0, *(b for _, b, _ in found)])
                found = [x for x, before in zip(found, reach, strict=False) if x[1] > before]  # not within another
                data, at, parts = text.encode() if found else b"", 0, []
                for a, b, _ in found:
                    parts.append(data[at:max(at, start[first[k] + a] - offsets[k])])
                    at = max(at, end[first[k] + b - 1] - offsets[k])
                kept.append(b"".join([*parts, data[at:]]).decode() if found else text)
                passages.append([dict(zip(("first_word", "last_word", "match_id"), (a, b - 1, m))) for a, b, m in found] or None)
            kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()),
                                       ("match_id", batch.schema.field("doc_id").type)]))
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(kept, pa.string()), pa.array(passages, kind)],
                                             ["document", "kept", "passages"])

    full = texts.join(sent, "row", "left")
    kind = rows.schema["document"].dataType.simpleString()
    checked = full.mapInArrow(verify, f"document {kind}, kept string, passages array<struct<first_word: long, "
                                      f"last_word: long, match_id: {number}>>")
    return checked.withColumn("kept", F.when(F.col(f"document.{text_column}").isNotNull(), F.col("kept")))
