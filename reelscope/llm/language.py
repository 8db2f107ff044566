"""Languages of whole texts and of the spans within them.

Each word gets a score for every language from the character sequences in it.
The script of its letters first narrows the languages that come into question.
The Viterbi path over those scores, with a penalty for each switch, then labels
spans of text rather than single words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.textbatch import pieces
from reelscope.llm.training import bounded_sample, held_out

#: First and last code point of the letters of some scripts.
SCRIPTS = [
    (0x0041, 0x024F, "latin"), (0x0370, 0x03FF, "greek"), (0x0400, 0x052F, "cyrillic"), (0x0530, 0x058F, "armenian"),
    (0x0590, 0x05FF, "hebrew"), (0x0600, 0x077F, "arabic"), (0x0900, 0x097F, "devanagari"), (0x0980, 0x09FF, "bengali"),
    (0x0B80, 0x0BFF, "tamil"), (0x0E00, 0x0E7F, "thai"), (0x10A0, 0x10FF, "georgian"), (0x1E00, 0x1EFF, "latin"),
    (0x3040, 0x30FF, "kana"), (0x3400, 0x9FFF, "han"), (0xAC00, 0xD7AF, "hangul"),
]
BUCKETS = 1 << 16
LENGTHS = (2, 3, 4)


class LanguageModel(NamedTuple):
    """``weights``: a row for each bucket of character sequences, ``allowed``: one for each script."""

    languages: list[str]
    weights: np.ndarray
    allowed: np.ndarray


class _Words(NamedTuple):
    first: np.ndarray  # words before each text, and in all
    start: np.ndarray
    size: np.ndarray
    script: np.ndarray
    buckets: list[np.ndarray]  # for each length, a bucket at each code point


def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x20000)] + [True])


def _script_table() -> np.ndarray:
    names = list(dict.fromkeys(name for _, _, name in SCRIPTS))
    table = np.full(0x20001, len(names), np.int16)
    for first, last, name in SCRIPTS:
        table[first:last + 1] = names.index(name)
    return table


class _Reader:
    def __init__(self):
        self.letter, self.script = _letters(), _script_table()

    def __call__(self, texts: list[str | None]) -> _Words:
        texts = [(t or "").lower() for t in texts]
        code = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le"), np.uint32)
        near = np.minimum(code, 0x20000)
        inside = self.letter[near]
        edge = np.diff(inside.astype(np.int16))
        start, end = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
        ends = np.cumsum([1, *(len(t) + 1 for t in texts)])
        sequence = np.where(inside, code, 0).astype(np.uint32)
        buckets = []
        for length in LENGTHS:  # a sequence ends at its code point; a word's edges count as 0
            value = np.full(len(code), length, np.uint32)
            for back in range(length - 1, -1, -1):
                value[length:] = value[length:] * np.uint32(0x01000193) + sequence[length - back:len(code) - back]
            value *= np.uint32(0x9E3779B1)
            buckets.append(value >> np.uint32(16))
        return _Words(np.searchsorted(start, ends), start, end - start, self.script[near[start]], buckets)


def learn_languages(documents: DataFrame, most: int = 20_000) -> LanguageModel:
    """Count character sequences for each language in about ``most`` rows of ``text`` and ``lang``."""
    rows = bounded_sample(documents.where("text is not null and lang is not null"), most)
    languages = [r[0] for r in rows.select("lang").distinct().orderBy("lang").collect()]
    scripts = len({name for _, _, name in SCRIPTS}) + 1

    def count(batches):
        read = _Reader()
        total = np.zeros((len(languages), BUCKETS + scripts), np.int64)
        for batch in pieces(batches, max_bytes=1 << 20):
            words = read(batch.column("text").to_pylist())
            language = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            of_word = np.repeat(language, np.diff(words.first))
            at = np.repeat(words.start, words.size + 1) + _counting(words.size + 1)
            of_place = np.repeat(of_word, words.size + 1)
            for bucket in words.buckets:
                np.add.at(total, (of_place, bucket[at]), 1)
            np.add.at(total, (of_word, BUCKETS + words.script.astype(np.int64)), 1)
        language, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(bucket), pa.array(total[language, bucket])],
                                         ["language", "bucket", "n"])

    counted = (rows.select("text", "lang").mapInArrow(count, "language long, bucket long, n long")
               .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())  # a row for each bucket at most
    total = np.zeros((len(languages), BUCKETS + scripts))
    total[counted["language"], counted["bucket"]] = counted["n"]
    seen, by_script = total[:, :BUCKETS] + 0.5, total[:, BUCKETS:]
    weights = np.log(seen / seen.sum(1, keepdims=True))
    weights -= weights.max(0) if languages else 0
    allowed = by_script > 0.001 * by_script.sum(0)
    allowed[:, ~allowed.any(0)] = True
    return LanguageModel(languages, weights.T.astype(np.float32), allowed.T)


def _counting(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _word_scores(words: _Words, model: LanguageModel) -> np.ndarray:
    size = len(model.languages)
    scores = np.zeros((len(words.start), size), np.float32)
    if len(words.start):
        cuts = np.c_[words.start, words.start + words.size + 1].ravel()
        for bucket in words.buckets:
            for k in range(size):
                weight = np.append(model.weights[:, k][bucket], np.float32(0))
                scores[:, k] += np.add.reduceat(weight, cuts)[::2]
        scores[~model.allowed[words.script]] -= 1000
    return scores


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The label of every word on the best path of each text; texts advance side by side."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    labels = np.zeros(len(scores), np.int16)
    if not len(scores):
        return labels
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # texts with more than t words
    value, came = scores[begin[:active[0]]], []
    total = value.copy()
    for t in range(1, sizes[0]):
        total = total[:active[t]]
        best = total.argmax(1)
        jump = total[np.arange(len(total)), best] - penalty
        stay = total >= jump[:, None]
        came.append(np.where(stay, -1, best[:, None]).astype(np.int16))
        total = np.where(stay, total, jump[:, None]) + scores[begin[:active[t]] + t]
        value[:active[t]] = total
    label = value.argmax(1)
    for t in range(sizes[0] - 1, -1, -1):
        here = label[:active[t]]
        labels[begin[:active[t]] + t] = here
        if t:
            before = came[t - 1][np.arange(active[t]), here]
            label[:active[t]] = np.where(before < 0, here, before)
    return labels


def identify_languages(documents: DataFrame, model: LanguageModel, penalty: float = 12.0, carry: bool = False,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The main language of every text, its share of the letters, and the spans of each language.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``spans``, an array of
    (``language``, ``words``) in text order. A text that is null or has no letter
    is ``und`` with score 0 and no spans, and so is every text if the model knows
    no language. Of equal shares the alphabetically first language wins. One row
    per input row; with ``carry`` it also has all input columns, in ``document``.
    """
    carried = [F.struct(*documents.columns).alias("document")] if carry else []
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"), *carried)
    kind = rows.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = [*model.languages, "und"]

    def identify(batches):
        read, known = _Reader(), shared.value
        for batch in pieces(batches, max_bytes=2 << 20):
            words, rows = read(batch.column("text").to_pylist()), batch.num_rows
            if known.languages:
                labels = best_path(_word_scores(words, known), words.first, penalty)
            else:
                words, labels = words._replace(first=np.zeros(rows + 1, np.int64), start=words.start[:0],
                                               size=words.size[:0]), np.zeros(0, np.int16)
            text = np.repeat(np.arange(rows), np.diff(words.first))
            letters = np.bincount(text * len(names) + labels, words.size, rows * len(names)).reshape(rows, -1)
            total, main = letters.sum(1), letters.argmax(1)
            main[total == 0] = len(names) - 1
            new = np.ones(len(labels), bool)
            new[1:] = (np.diff(labels) != 0) | (np.diff(text) != 0)
            spans = np.flatnonzero(new)
            inner = pa.StructArray.from_arrays(
                [pa.array(names).take(pa.array(labels[spans])), pa.array(np.diff(np.append(spans, len(labels))))],
                ["language", "words"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names).take(pa.array(main)),
                 pa.array(letters.max(1) / np.maximum(total, 1)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(text[spans], np.arange(rows + 1)), pa.int32()), inner),
                 *([batch.column("document")] if carry else [])],
                ["doc_id", "lang_pred", "score", "spans", *(["document"] if carry else [])])

    return rows.mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double, "
                                     "spans array<struct<language: string, words: long>>"
                           + (f", document {rows.schema['document'].dataType.simpleString()}" if carry else ""))


def learnable(documents: DataFrame) -> DataFrame:
    """The rows that a language model may learn from."""
    return documents.where(~held_out() & F.col("doc_id").isNotNull())
