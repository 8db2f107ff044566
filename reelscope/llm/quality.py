"""Quality scores of texts by a factorisation machine.

Features are hashed words, statistics of the text's structure, and metadata.
Besides a weight, every feature has a short vector; the product of two
features' vectors says what they add together. The sum over all pairs comes
from the square of the sum less the sum of squares, in linear time.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.terms import IN_TERM
from reelscope.llm.textbatch import SpanHash, flat, pieces, word_spans
from reelscope.llm.training import bounded_sample

#: Features below this are words; the others describe structure and metadata.
WORDS = 1 << 18
OTHERS = 1 << 12
#: Numbers in a feature's vector.
RANK = 8
#: Steps in which a share from 0 to 1 is told apart, finer near 0.
SHARE_STEPS = np.array([0.001, 0.003, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])

_CLASSES = {
    "capitals": [chr(b).isupper() and b < 128 for b in range(256)],
    "digits": [48 <= b < 58 for b in range(256)],
    "blanks": [b in b"\t\n\x0b\x0c\r " for b in range(256)],
    "ends": [b in b".!?" for b in range(256)],
    "symbols": [32 < b < 127 and not chr(b).isalnum() and b not in b".,;:!?'\"()-" for b in range(256)],
    "lines": [b == 10 for b in range(256)],
}


def _named(name: str, step: np.ndarray) -> np.ndarray:
    """The feature that says: ``name`` is at this step."""
    return WORDS + (crc32(name.encode()) + step.astype(np.int64) * 0x9E3779B1) % OTHERS


def text_features(column: pa.Array, metadata: dict[str, pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature and value, ordered by text and feature, each feature once a text."""
    data, offsets = flat(column)
    rows, size = len(column), np.maximum(np.diff(offsets), 1)
    start, end, first = word_spans(np.frombuffer(IN_TERM, np.uint8)[data], offsets)
    word = (SpanHash(data, seed=13, lower=True)(start, end) % np.uint64(WORDS)).astype(np.int64)
    text = np.repeat(np.arange(rows), np.diff(first))
    both = np.unique(text * WORDS + word)
    text, word = both // WORDS, both % WORDS
    words, distinct = np.maximum(np.diff(first), 1), np.bincount(text, minlength=rows)
    found = [_named("length", np.log2(size)), _named("distinct", np.digitize(distinct / words, SHARE_STEPS)),
             _named("distinct by length", np.digitize(distinct / words, SHARE_STEPS) + 20 * np.log2(words).astype(int)),
             _named("word size", np.minimum(np.diff(offsets) / words, 40))]
    for name, members in _CLASSES.items():
        sums = np.append(0, np.cumsum(np.array(members)[data]))
        found.append(_named(name, np.digitize((sums[offsets[1:]] - sums[offsets[:-1]]) / size, SHARE_STEPS)))
    for name, values in metadata.items():
        if pa.types.is_integer(values.type) or pa.types.is_floating(values.type):
            number = pc.fill_null(values.cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
            step = np.where(np.isfinite(number), np.sign(number) * np.log2(1 + np.abs(number)), -9999)
        else:
            step = np.array([-9999 if v is None else crc32(str(v).encode()) for v in values.to_pylist()], float)
        found.append(_named(f"metadata {name}", step))
    value = 1 / np.sqrt(np.maximum(distinct, 1))
    texts = np.concatenate([text, np.tile(np.arange(rows), len(found))])
    features = np.concatenate([word, *found])
    values = np.concatenate([value[text], np.ones(rows * len(found))])
    _, kept = np.unique(texts * (WORDS + OTHERS) + features, return_index=True)
    return texts[kept], features[kept], values[kept]


class QualityModel:
    """Weights and vectors of the features seen often enough; all others count as zero."""

    def __init__(self, bias: float, features: np.ndarray, weights: np.ndarray, vectors: np.ndarray):
        self.bias, self.features, self.weights, self.vectors = bias, features, weights, vectors

    def total(self, text: np.ndarray, feature: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """Log odds of every text."""
        at = np.searchsorted(self.features, feature)
        known = at < len(self.features)
        known[known] = self.features[at[known]] == feature[known]
        text, at, value = text[known], at[known], value[known]
        total = self.bias + np.bincount(text, self.weights[at] * value, rows)
        for vector in self.vectors.T:
            part = vector[at] * value
            total += (np.bincount(text, part, rows) ** 2 - np.bincount(text, part * part, rows)) / 2
        return total


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 6, rate: float = 0.1,
        l2: float = 1e-4, least: int = 5) -> QualityModel:
    """Learn from (features, values) and 0/1 labels by gradient steps scaled for each feature.

    Features of fewer than ``least`` examples are left out.
    """
    seen = np.bincount(np.concatenate([x for x, _ in examples]), minlength=WORDS + OTHERS)
    kept = np.flatnonzero(seen >= least)
    examples = [(np.searchsorted(kept, x[seen[x] >= least]), v[seen[x] >= least]) for x, v in examples]
    rng = np.random.default_rng(13)
    # The first column is the weight, the others are the vector.
    state = np.column_stack([np.zeros(len(kept)), rng.normal(0, 0.05, (len(kept), RANK))])
    grown = np.full_like(state, 1e-4)
    likely = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(likely / (1 - likely)))
    for _ in range(passes):
        for k in rng.permutation(len(examples)):
            x, value = examples[k]
            part = state[x] * value[:, None]
            sums = part.sum(0)
            total = bias + sums[0] + ((sums[1:] ** 2).sum() - (part[:, 1:] ** 2).sum()) / 2
            miss = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[k]
            slope = sums - part
            slope[:, 0] = 1
            slope = miss * value[:, None] * slope + l2 * state[x]
            grown[x] += slope * slope
            state[x] -= rate * slope / np.sqrt(grown[x])
            bias -= 0.01 * miss
    return QualityModel(bias, kept, state[:, 0], state[:, 1:])


def _read(documents: DataFrame, id_column: str, text_column: str, metadata: tuple[str, ...]) -> DataFrame:
    return documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                            *(F.col(name).alias(f"meta_{name}") for name in metadata))


def _metadata(batch: pa.RecordBatch, metadata: tuple[str, ...]) -> dict[str, pa.Array]:
    return {name: batch.column(f"meta_{name}") for name in metadata}


def learn_quality(documents: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (),
                  most: int = 20_000) -> QualityModel:
    """Learn from about ``most`` rows of ``labels``, columns ``doc_id`` and ``quality`` (0 or 1).

    Rows with a null id or label don't count; without any label every text gets an even score.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    chosen = bounded_sample(usable.select("doc_id", F.col("quality").cast("int").alias("label")), most)
    rows = _read(documents, "doc_id", "text", metadata).join(F.broadcast(chosen), "doc_id")  # `most` small rows

    def extract(batches):
        for batch in pieces(batches):
            text, feature, value = text_features(batch.column("text"), _metadata(batch, metadata))
            starts = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.ListArray.from_arrays(starts, pa.array(feature, pa.int32())),
                 pa.ListArray.from_arrays(starts, pa.array(value, pa.float32()))], ["doc_id", "label", "features", "values"])

    def train(batches):
        examples, known = [], []
        for batch in batches:
            examples += zip(*(batch.column(c).to_numpy(zero_copy_only=False) for c in ("features", "values")), strict=True)
            known += batch.column("label").to_pylist()
        if examples:
            model = fit(examples, np.array(known, float))
            table = np.column_stack([model.weights, model.vectors]).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(-1, model.features)),
                 pa.array([[model.bias] + [0.0] * RANK, *table.tolist()], pa.list_(pa.float64()))], ["feature", "numbers"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = (rows.mapInArrow(extract, f"doc_id {kind}, label int, features array<int>, values array<float>")
             .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "label")  # the bounded sample only
             .mapInArrow(train, "feature long, numbers array<double>").orderBy("feature").toPandas())
    if not len(found):
        return QualityModel(0.0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, RANK)))
    table = np.array(found["numbers"].tolist())
    return QualityModel(table[0, 0], found["feature"].to_numpy()[1:], table[1:, 0], table[1:, 1:])


def score_quality(documents: DataFrame, model: QualityModel, metadata: tuple[str, ...] = (), threshold: float = 0.3,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every text.

    ``metadata`` names further columns to judge by, the same ones that the model
    learned from; null counts as a value of its own. A null or empty text is
    judged by its length and metadata alone. One row per input row, repeated
    rows and null ids included; an empty table gives an empty result.
    """
    rows = _read(documents, id_column, text_column, metadata)
    kind = rows.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)  # at most WORDS + OTHERS features

    def score(batches):
        for batch in pieces(batches):
            found = text_features(batch.column("text"), _metadata(batch, metadata))
            total = shared.value.total(*found, batch.num_rows)
            likely = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(likely), pa.array((likely >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return rows.mapInArrow(score, f"doc_id {kind}, score double, predicted int")
