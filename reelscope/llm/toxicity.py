"""Toxicity scores from word n-grams and skip-grams by FTRL-proximal logistic regression.

Every feature has its own learning rate, and an L1 penalty keeps most weights
at exactly zero, so that the model is a small table that every task can hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.textbatch import SpanHash, flat, mix, pieces, word_spans
from reelscope.llm.training import bounded_sample, held_out

BITS = 20
BIAS = 1 << BITS
#: Bytes of a word: digits, letters and everything beyond ASCII. All others separate words.
WORD_BYTES = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of every word, word pair and pair with one word between."""
    data, offsets = flat(column)
    start, end, first = word_spans(np.where(WORD_BYTES[data], data, np.uint8(32)), offsets)
    word = SpanHash(data, seed=8, lower=True)(start, end)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    features, texts = [word], [text]
    for step in (1, 2):
        same = text[step:] == text[:-step]
        features.append(mix(word[:-step] * np.uint64(2 * step + 1) + word[step:])[same])
        texts.append(text[step:][same])
    return np.concatenate(texts), (np.concatenate(features) >> np.uint64(64 - BITS)).astype(np.int64)


def ftrl(examples: list[np.ndarray], labels: np.ndarray, passes: int = 5, alpha: float = 3.0, beta: float = 1.0,
         l1: float = 5.0, l2: float = 0.01, least: int = 4) -> np.ndarray:
    """Weights of features that are present or not, the last one for the bias.

    Features of fewer than ``least`` examples are left out.
    """
    z, n = np.zeros(BIAS + 1), np.zeros(BIAS + 1)
    count = np.zeros(BIAS + 1, np.int64)
    for x in examples:
        count[x] += 1
    examples = [np.append(x[count[x] >= least], BIAS) for x in examples]
    penalty = np.where(np.arange(BIAS + 1) == BIAS, 0.0, l1)

    def weights(x):
        return np.where(np.abs(z[x]) <= penalty[x], 0.0,
                        (np.sign(z[x]) * penalty[x] - z[x]) / ((beta + np.sqrt(n[x])) / alpha + l2))

    for _ in range(passes):
        for x, label in zip(examples, labels, strict=True):
            w = weights(x)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            grown = n[x] + slope * slope
            z[x] += slope - (np.sqrt(grown) - np.sqrt(n[x])) / alpha * w
            n[x] = grown
    return weights(slice(None))


def learn_toxicity(documents: DataFrame, labels: DataFrame, most: int = 20_000) -> np.ndarray:
    """Learn from about ``most`` labelled documents; a row with a null id or label doesn't count.

    Returns a sparse table: a row of feature and weight for each weight that isn't zero.
    """
    usable = labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    chosen = bounded_sample(usable.select("doc_id", "toxic"), most)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # `most` small rows

    def extract(batches):
        for batch in pieces(batches):
            text, feature = text_features(batch.column("text"))
            both = np.unique((text << (BITS + 1)) + feature)
            starts = np.searchsorted(both >> (BITS + 1), np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic").cast(pa.int32()),
                 pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array((both & BIAS * 2 - 1).astype(np.int32)))],
                ["doc_id", "toxic", "features"])

    def train(batches):
        examples, known = [], []
        for batch in batches:
            examples += [np.array(x, np.int32) for x in batch.column("features").to_numpy(zero_copy_only=False)]
            known += batch.column("toxic").to_pylist()
        weights = ftrl(examples, np.array(known, float)) if examples else np.zeros(BIAS + 1)
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["feature", "weight"])

    found = (rows.mapInArrow(extract, "doc_id long, toxic int, features array<int>")
             .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "toxic")  # the bounded sample only
             .mapInArrow(train, "feature long, weight double").toPandas())
    return found.to_numpy()


def score_toxicity(documents: DataFrame, model: np.ndarray, threshold: float = 0.7,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every text.

    A null or empty text has no features and gets the score of the bias alone.
    One row per input row.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def score(batches):
        weights = np.zeros(BIAS + 1)
        weights[model[:, 0].astype(np.int64)] = model[:, 1]
        for batch in pieces(batches):
            text, feature = text_features(batch.column("text"))
            counts = weights[feature] != 0
            both = np.unique((text[counts] << BITS) + feature[counts])
            total = weights[BIAS] + np.bincount(both >> BITS, weights[both & BIAS - 1], batch.num_rows)
            likely = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(likely), pa.array((likely >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return rows.mapInArrow(score, f"doc_id {kind}, score double, predicted int")
