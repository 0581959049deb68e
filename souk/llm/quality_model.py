"""A text quality classifier: a linear model over n-gram indicators scaled by naive Bayes.

Every byte trigram of a text (and every way its neighbouring words repeat each
other) is present or not. Presence counts as much as the logarithm of how much
likelier the trigram is in good than in bad examples; a hinge-loss model is then
fitted to the scaled indicators by dual coordinate descent, and its margins are
turned into probabilities on examples it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from souk.llm.words import find_words, text_slices

FEATURE_BITS = 18
# Most labelled examples that a model is fitted to; it bounds what the driver holds.
MAX_EXAMPLES = 20_000

_REPEATS = 8  # longest repetition of neighbouring words told apart


@dataclass(frozen=True)
class QualityModel:
    """Weight per feature (the scaling included), and the margin's place and steepness for probabilities."""

    weights: np.ndarray
    norms: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        length = float(np.sqrt(self.norms[features].sum())) or 1.0
        return float(self.weights[features].sum()) / length + self.bias

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.shift, -30, 30))))


def text_features(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Numbers of the features present in each text, each once."""
    last = np.zeros(1 << FEATURE_BITS, np.int64)
    words = find_words(texts)
    hashes = words.hashes()
    for text, a, b in zip(texts, words.first[:-1], words.first[1:]):
        raw = np.frombuffer(b"\n" + text + b"\n", np.uint8).astype(np.uint32)
        grams = raw[:-2] | raw[1:-1] << np.uint32(8) | raw[2:] << np.uint32(16) if len(raw) > 2 else raw[:0]
        grams = grams * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)
        # Of words that repeat the word 1, 2, ... places before, how large a share they are.
        own = hashes[a:b]
        shares = [int(8 * np.mean(own[k:] == own[:-k])) * _REPEATS + k for k in range(1, _REPEATS) if len(own) > k]
        found = np.append(grams, np.array([s for s in shares if s >= _REPEATS], np.uint32))
        place = np.arange(len(found))
        last[found] = place
        yield found[last[found] == place].astype(np.int32)


def _descend(rows: list[np.ndarray], sign: np.ndarray, scale: np.ndarray, cost: float,
             passes: int) -> tuple[np.ndarray, float]:
    """Weights of the hinge-loss model, from one dual variable per example at a time."""
    weights, bias = np.zeros(len(scale)), 0.0
    dual = np.zeros(len(rows))
    values = [scale[r] / (np.sqrt((scale[r] ** 2).sum()) or 1.0) for r in rows]
    curve = np.array([(v ** 2).sum() + 1.0 for v in values])
    bound = cost * np.where(sign > 0, 1.0, (sign > 0).sum() / max(1, (sign < 0).sum()))
    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slack = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slack / curve[i], 0.0), bound[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weights, bias


def _probabilities(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the margins best."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    slope, shift = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        error, weight = p - target, p * (1 - p) + 1e-6
        a, b, c = (weight * margins ** 2).sum() + 1e-3, (weight * margins).sum(), weight.sum()
        g, h = (error * margins).sum() + 1e-3 * slope, error.sum()
        det = a * c - b * b
        if det < 1e-9:
            break
        slope, shift = slope - (c * g - b * h) / det, shift - (a * h - b * g) / det
    return max(slope, 1e-3), shift


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES,
                      cost: float = 1.0, passes: int = 8) -> QualityModel:
    """Fit the model to documents (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) marks.

    At most ``max_examples`` labelled documents are used, chosen by a hash of their
    id. Rows without id, label or document are left out. With no examples of one
    kind, every text scores as likely as that kind is.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.max("quality").cast("int").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(text_features(texts), pa.list_(pa.int32()))],
                    ["doc_id", "good", "features"])

    examples = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .dropDuplicates(["doc_id"]).select("doc_id", "good", "text")
                .mapInArrow(read, "doc_id long, good int, features array<int>").toArrow().sort_by("doc_id"))
    good = examples["good"].to_numpy().astype(bool)
    packed = examples["features"].combine_chunks()
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.chunk(0) if packed.num_chunks else pa.array([], pa.list_(pa.int32()))
    flat, edges = packed.flatten().to_numpy(), packed.offsets.to_numpy() - (packed.offsets[0].as_py() if len(packed) else 0)
    rows = [flat[a:b] for a, b in zip(edges[:-1], edges[1:])]
    size = 1 << FEATURE_BITS
    if not good.any() or good.all():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(size, np.float32), np.zeros(size, np.float32), 0.0, 1.0,
                            float(np.log(share / (1 - share))))
    held = np.arange(len(rows)) % 5 == 0  # for the probabilities
    fitted = [r for r, h in zip(rows, held) if not h]
    sign = np.where(good[~held], 1.0, -1.0)
    counts = [np.bincount(np.concatenate([r for r, s in zip(fitted, sign) if s == side] or [flat[:0]]), minlength=size) + 1.0
              for side in (1.0, -1.0)]
    # Shares of examples that have the feature, so that long texts weigh no more than short ones.
    scale = np.log(counts[0] / ((sign > 0).sum() + 2)) - np.log(counts[1] / ((sign < 0).sum() + 2))
    weights, bias = _descend(fitted, sign, scale, cost, passes)
    model = QualityModel((weights * scale).astype(np.float32), (scale ** 2).astype(np.float32), bias, 1.0, 0.0)
    margins = np.array([model.margin(r) for r, h in zip(rows, held) if h])
    slope, shift = _probabilities(margins, good[held])
    return QualityModel(model.weights, model.norms, bias, float(slope), float(shift))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, the probability (0 to 1) that its ``text`` is good.

    A null text scores like an empty one. A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                yield part.append_column("quality_score", pa.array(
                    [shared.value.score(f) for f in text_features(texts)], pa.float64()))

    docs = docs.drop("quality_score")
    return docs.mapInArrow(score, StructType([*docs.schema, StructField("quality_score", DoubleType())]))
