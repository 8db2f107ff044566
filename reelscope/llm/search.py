"""Ranked lexical search of a set of queries over all documents.

An index keeps, for every document, the query terms it holds. A task ranks its
documents a block at a time: for each query, documents that hold the same of its
terms form a group, named by a bit mask. No document of a group can score above
the sum of its terms' best parts, so groups are scored from the highest such
bound down, until the next one cannot reach the query's k-th best score so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, LongType, StructField, StructType

from reelscope.llm.terms import terms, utf8
from reelscope.llm.textbatch import pieces
from reelscope.session import fresh_dir

#: Query terms searched for at once; more queries take further passes over the documents.
TERMS_AT_ONCE = 1_000_000
#: Documents ranked at once, and the matches in them at which a block ends sooner.
BLOCK_DOCUMENTS, BLOCK_MATCHES = 1 << 15, 1 << 22
#: Best possible part of one term, in thousandths of its weight.
SCALE = 1_000_000_000


class Queries:
    """Numbered queries and terms: query ``q`` has the terms ``of[q]``, ascending."""

    def __init__(self, pairs: list[tuple[object, bytes]]):
        found: dict[object, set[bytes]] = {}
        for query, term in pairs:
            found.setdefault(query, set()).add(bytes(term))
        self.ids = list(found)
        self.number = {term: k for k, term in enumerate(sorted(set().union(*found.values())))}
        self.of = [np.sort(np.array([self.number[t] for t in found[q]], np.int64)) for q in self.ids]


def query_terms(queries: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every query's distinct terms: columns ``query`` and ``term``."""
    rows = queries.select(F.col(id_column).alias("query"), F.col(text_column).cast("string").alias("text"))

    def split(batches):
        for batch in pieces(batches):
            found = [set().union(*terms(text)) for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("query").take(pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))),
                 pa.array([t for x in found for t in x], pa.binary())], ["query", "term"])

    return rows.mapInArrow(split, f"query {rows.schema['query'].dataType.simpleString()}, term binary").distinct()


def term_index(documents: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Write each document's length in terms and the known terms it holds, with their counts.

    ``documents`` has columns ``id`` and ``text``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(number)  # at most TERMS_AT_ONCE, or one query's

    def match(batches):
        known = shared.value
        for batch in pieces(batches):
            sizes, sums, found, counts = [], [0], [], []
            for text in utf8(batch.column("text")):
                held, size = Counter(), 0
                for words in terms(text):
                    part = Counter(words)
                    size += len(words)
                    for term in part.keys() & known.keys():
                        held[known[term]] += part[term]
                sizes.append(size)
                found += held.keys()
                counts += held.values()
                sums.append(len(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(sums, pa.int32()), pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(pa.array(sums, pa.int32()), pa.array(counts, pa.int64()))],
                ["id", "n", "terms", "counts"])

    path = fresh_dir(documents.sparkSession, "terms")
    kind = documents.schema["id"].dataType.simpleString()
    documents.mapInArrow(match, f"id {kind}, n long, terms array<int>, counts array<long>").write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def term_weights(index: DataFrame, size: int) -> tuple[np.ndarray, int, int]:
    """Weight of every term, the number of documents that hold any term, and all their terms."""
    def count(batches):
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(pc.list_flatten(batch.column("terms")).to_numpy(), minlength=size)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["term", "n"])

    total, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(size, np.int64)
    found = index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n"))
    for term, df in found.toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2.0 * total + 2) / (2.0 * df + 1)))
    return weights, total, length


class Block:
    """Some documents' matches, ready to be searched by term and by document."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, total: int, length: int):
        self.ids = batch.column("id")
        order = pc.sort_indices(self.ids, null_placement="at_end").to_numpy()
        self.place = np.empty(len(order), np.int64)  # of each document in the order of ids
        self.place[order] = np.arange(len(order))
        held = batch.column("terms")
        self.first = np.append(0, np.cumsum(pc.list_value_length(held).to_numpy()))
        self.term = pc.list_flatten(held).to_numpy().astype(np.int64)
        count = pc.list_flatten(batch.column("counts")).to_numpy()
        # Python's whole numbers: the product outgrows 64 bits for very long texts among very many.
        size = np.array([50 + 50 * n * total // length for n in batch.column("n").to_pylist()], np.int64)
        document = np.repeat(np.arange(batch.num_rows), np.diff(self.first))
        self.part = weights[self.term] * (SCALE * count // (1000 * count + 20 * size[document]))
        by_term = np.argsort(self.term, kind="stable")
        self.document = document[by_term]
        self.starts = np.searchsorted(self.term[by_term], np.arange(len(weights) + 1))
        self.best = np.zeros(len(weights), np.int64)
        np.maximum.at(self.best, self.term, self.part)

    def groups(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents with any of the terms, ordered by group; each group's first one, and its bound."""
        masks = np.zeros((-(-len(query) // 64), len(self.place)), np.uint64)
        for bit, term in enumerate(query.tolist()):
            masks[bit // 64, self.document[self.starts[term]:self.starts[term + 1]]] |= np.uint64(1 << bit % 64)
        held = np.flatnonzero(masks.any(0))
        masks = masks[:, held]
        order = np.lexsort(masks)
        masks = masks[:, order]
        first = np.flatnonzero(np.append(True, (masks[:, 1:] != masks[:, :-1]).any(0))[:len(held)])
        bits = np.unpackbits(masks[:, first].T.copy().astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return held[order], first, bits[:, :len(query)].astype(np.int64) @ self.best[query]

    def scores(self, documents: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores; ``wanted`` is true for the terms that count."""
        sizes = self.first[documents + 1] - self.first[documents]
        ends = np.cumsum(sizes)
        at = np.repeat(self.first[documents] - ends + sizes, sizes) + np.arange(ends[-1])
        sums = np.append(0, np.cumsum(np.where(wanted[self.term[at]], self.part[at], 0)))
        return sums[ends] - sums[ends - sizes]


def search_block(block: Block, query: np.ndarray, wanted: np.ndarray, best: list[tuple], k: int) -> list[tuple]:
    """The ``k`` best of ``best`` and the block: (minus score, whether the id is null, id), ascending."""
    documents, first, bound = block.groups(query)
    order = np.argsort(-bound, kind="stable")
    sizes = np.diff(np.append(first, len(documents)))
    at, step = 0, k
    while at < len(order) and (len(best) < k or bound[order[at]] >= -best[-1][0]):
        upto = at + max(1, int(np.searchsorted(np.cumsum(sizes[order[at:]]), step, side="right")))
        chosen = order[at:upto]
        if len(best) == k:
            chosen = chosen[bound[chosen] >= -best[-1][0]]
        ends = np.cumsum(sizes[chosen])
        rows = documents[np.repeat(first[chosen] - ends + sizes[chosen], sizes[chosen]) + np.arange(ends[-1])]
        score = block.scores(rows, wanted)
        enough = score >= (max(1, -best[-1][0]) if len(best) == k else 1)
        rows, score = rows[enough], score[enough]
        top = np.lexsort((block.place[rows], -score))[:k]
        names = block.ids.take(pa.array(rows[top])).to_pylist()
        best = sorted(best + [(-s, name is None, name) for s, name in zip(score[top].tolist(), names, strict=True)])[:k]
        at, step = upto, 2 * step
    return best


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows, matches = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        matches += len(pc.list_flatten(batch.column("terms")))
        if rows >= BLOCK_DOCUMENTS or matches >= BLOCK_MATCHES:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, rows, matches = [], 0, 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _search(documents: DataFrame, queries: Queries, k: int, kind: DataType) -> DataFrame:
    index = term_index(documents, queries.number)
    weights, total, length = term_weights(index, len(queries.number))
    shared = index.sparkSession.sparkContext.broadcast((queries.ids, queries.of, weights))

    def rank(batches):
        ids, of, weights = shared.value
        best = [[] for _ in ids]
        wanted = np.zeros(len(weights), bool)
        for batch in _blocks(batches):
            block = Block(batch, weights, total, length)
            for q, query in enumerate(of):
                wanted[query] = True
                best[q] = search_block(block, query, wanted, best[q], k)
                wanted[query] = False
        found = [(ids[q], name, -score) for q, rows in enumerate(best) for score, _, name in rows]
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], ["query", "id", "score"])

    schema = StructType([StructField("query", kind), StructField("id", index.schema["id"].dataType),
                         StructField("score", LongType())])
    types = [to_arrow_type(field.dataType) for field in schema]
    return index.where("n > 0").mapInArrow(rank, schema)


def search(documents: DataFrame, queries: DataFrame, k: int = 50, query_id: str = "item_id",
           id_column: str = "doc_id", text_column: str = "text", terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``k`` documents that match each query best: ``query_id``, ``rank``, ``doc_id``, ``score``.

    Only scores above 0 count; equal scores go
    by ascending id, null last. Rows of one query id, null included, are one
    query. Null and empty texts match nothing, nor does a query without terms.
    Repeated documents are ranked one by one. Texts of any length are read in
    parts. Empty tables give an empty result.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    path = fresh_dir(documents.sparkSession, "queries")
    query_terms(queries, query_id, text_column).write.parquet(path)
    pairs = documents.sparkSession.read.parquet(path)
    kind = pairs.schema["query"].dataType
    parts = -(-pairs.count() // terms_at_once)
    found = None
    for part in range(parts):
        some = pairs.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).collect()  # about `terms_at_once` rows
        if some:
            one = _search(rows, Queries(some), k, kind)
            found = one if found is None else found.unionByName(one)
    if found is None:
        found = pairs.select("query", F.lit(None).cast(rows.schema["id"].dataType).alias("id"),
                             F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("query").alias(query_id), "rank", F.col("id").alias("doc_id"), "score"))
