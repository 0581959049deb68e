"""The language of a text, from high-dimensional profiles of its letters.

Every letter has a random vector of ones and minus ones. Three neighbouring
characters are bound into one vector: the first two letters' vectors are permuted by
their distance from the last one and all three are multiplied. The sum of these over
a text is its profile, the sum over all texts of a language is the language's
prototype, and a text is in the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from souk.llm.words import text_slices

DIMENSIONS = 1024
# Most languages a model tells apart; it bounds what the driver and each task hold.
MAX_LANGUAGES = 10_000

UNKNOWN = "und"

_SPACE = 32
_SLICE_BYTES = 1 << 17
_GRAMS = 1 << 20  # characters of a long text that are bound at a time


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order of name, and one prototype of length 1 for each."""

    languages: list[str]
    prototypes: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Per code point its lower-case letter, or a blank if it is no letter."""
    out = np.full(0x110000, _SPACE, np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            out[code] = ord(lower) if len(lower) == 1 else code
    return out


@cache
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * np.int8(2) - np.int8(1)


def _gram_vectors(grams: np.ndarray) -> np.ndarray:
    """One vector per gram; a gram holds three code points of 21 bits."""
    codes = np.stack([grams >> 42, grams >> 21 & 0x1FFFFF, grams & 0x1FFFFF])
    known, place = np.unique(codes, return_inverse=True)
    vectors = np.stack([_letter_vector(int(code)) for code in known])
    first, middle, last = place.reshape(codes.shape)
    return np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[middle] * vectors[last]


def profiles(texts: list[str], group: np.ndarray | None = None) -> np.ndarray:
    """Profile of each text, or of each ``group`` (a number per text) of them.

    Counted are all places where a letter stands, with the characters before and after
    it; whatever is no letter counts as a blank. A text without letters has a profile of zeros.
    """
    group = np.arange(len(texts)) if group is None else group
    out = np.zeros((int(group.max()) + 1 if len(group) else 0, DIMENSIONS))
    raw = (" " + " ".join(texts) + " ").encode("utf-32-le", "surrogatepass")
    codes = _letters()[np.frombuffer(raw, np.uint32)]
    owner = np.repeat(group, [len(text) + 1 for text in texts])
    for start in range(0, len(codes) - 2, _GRAMS):
        part = codes[start:start + _GRAMS + 2]
        at = np.flatnonzero(part[1:-1] != _SPACE)
        if not len(at):
            continue
        grams, place = np.unique(part[at] << 42 | part[at + 1] << 21 | part[at + 2], return_inverse=True)
        owners, row = np.unique(owner[start + at], return_inverse=True)
        counts = np.bincount(row * len(grams) + place, minlength=len(owners) * len(grams))
        out[owners] += counts.reshape(len(owners), -1).astype(np.float32) @ _gram_vectors(grams).astype(np.float32)
    return out


def _decoded(texts: list[bytes]) -> list[str]:
    return [text.decode("utf-8", "replace") for text in texts]


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Prototypes of the languages named in ``lang``, from the ``text`` of all rows that have both.

    Profiles are summed within each task and then per language, so that only one
    vector per language reaches the driver. Without such rows, or where no text of a
    language has a letter, the model doesn't know the language.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, texts in text_slices(batch, limit=_SLICE_BYTES):
                names, group = np.unique(np.array(part.column(0).to_pylist(), object), return_inverse=True)
                for name, profile in zip(names, profiles(_decoded(texts), group)):
                    sums[name] = sums.get(name, 0) + profile
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums), pa.array([np.rint(s).astype(np.int64) for s in sums.values()], pa.list_(pa.int64()))],
                ["lang", "profile"])

    partial = (docs.where("lang is not null and text is not null").select("lang", "text")
               .mapInArrow(add_up, "lang string, profile array<long>"))
    whole = (partial.select("lang", F.posexplode("profile").alias("place", "value"))
             .groupBy("lang", "place").agg(F.sum("value").alias("value"))
             .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("profile"))
             .select("lang", "profile.value"))
    rows = sorted(whole.limit(MAX_LANGUAGES + 1).collect())
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"column lang has over {MAX_LANGUAGES} values")
    sums = np.array([row["value"] for row in rows], float).reshape(len(rows), DIMENSIONS)
    size = np.sqrt((sums ** 2).sum(axis=1))
    return LanguageModel([row["lang"] for row, n in zip(rows, size) if n], (sums[size > 0] / size[size > 0, None]).astype(np.float32))


def identify(texts: list[str], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its cosine, 0 at least."""
    found = profiles(texts)
    size = np.sqrt((found ** 2).sum(axis=1))
    if not len(model.languages):
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    cosines = found @ model.prototypes.T / np.maximum(size, 1)[:, None]
    best = cosines.argmax(axis=1)
    known = size > 0
    names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, known)]
    return names, np.where(known, cosines.max(axis=1), 0).clip(0, 1)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, the language of ``text``, and ``lang_score``, its cosine (0 to 1).

    The language is ``und`` and the score 0 where the text is null or has no letter, or the
    model knows no language. Of equally likely languages the first by name is taken.
    Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, limit=_SLICE_BYTES):
                names, scores = identify(_decoded(texts), shared.value)
                yield part.append_column("lang_pred", pa.array(names, pa.string())).append_column(
                    "lang_score", pa.array(scores, pa.float64()))

    docs = docs.drop("lang_pred", "lang_score")
    return docs.mapInArrow(predict, StructType([
        *docs.schema, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]))
