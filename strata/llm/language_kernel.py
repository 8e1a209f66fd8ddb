"""Language identification by a string kernel.

Two texts are as similar as the share of n-grams (of several lengths, blended)
that occur in both, however often. The Nyström method describes a text by its
similarity to a few landmark texts; kernel ridge regression on top learns one
language against the rest. Scoring a batch is then two matrix products: texts
by n-grams with n-grams by landmarks, and that with landmarks by languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.frames import join_small
from strata.llm.words import IS_LETTER, TextSlice, text_slices

#: Lengths in bytes of the n-grams.
GRAMS = (1, 2, 3, 4)
#: The kernel compares the n-grams that occur in most training texts, so many of them.
VOCABULARY = 8_191
LANDMARKS = 160
#: Training texts of each language, none longer than so many bytes.
SAMPLE_DOCS = 400
SAMPLE_BYTES = 40_000
RIDGE = 0.1
#: The prediction for texts that are null or have no letter.
UNDETERMINED = "und"

_BITS = 20
_FACTOR = np.uint32(0x9E3779B1)
#: Lower-case letters as themselves, every other byte as a blank.
_LETTERS = np.where(IS_LETTER, np.arange(256), 32).astype(np.uint32)
_LETTERS[65:91] += np.uint32(32)


def _grams(texts: TextSlice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the bucket of the n-gram at every byte, and the places whose n-gram isn't within one text."""
    letters = (_LETTERS[texts.data] + np.uint32(1)) * np.uint32(0x85EBCA6B)
    total = np.zeros(len(letters), np.uint32)
    inner = texts.bounds[1:]
    for n in range(1, max(GRAMS) + 1):
        total[: max(len(letters) - n + 1, 0)] += letters[n - 1 :]
        total *= _FACTOR
        total ^= total >> np.uint32(15)
        if n in GRAMS:
            outside = (inner[:, None] - np.arange(1, n)).ravel()
            yield total * _FACTOR >> np.uint32(32 - _BITS), outside[outside >= 0]


@dataclass
class LanguageModel:
    """``place`` maps a bucket to its column, or to column 0, which counts for nothing; ``landmarks`` has a column for each landmark."""

    languages: list[str]
    place: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def presence(self, texts: TextSlice) -> np.ndarray:
        """Texts by n-grams: which ones occur, scaled so that each text's similarity to itself is 1."""
        width = int(self.place.max()) + 1
        found = np.zeros(len(texts) * width, np.uint8)
        row = np.repeat(np.arange(len(texts), dtype=np.int32) * width, np.diff(texts.bounds))
        for bucket, outside in _grams(texts):
            column = self.place[bucket]
            column[outside] = 0
            column += row
            found[column] = 1
        found = found.reshape(len(texts), width)
        found[:, 0] = 0
        found = found.astype(np.float32)
        return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and how sure that is, from 0 to 1."""
        names: list[str] = []
        scores = [np.zeros(0)]
        for texts in text_slices(column):
            for part in _rows(texts, 512):
                likeness = self.presence(part) @ self.landmarks @ self.weights
                share = np.exp(4 * (likeness - likeness.max(axis=1, keepdims=True)))
                scores.append(1 / share.sum(axis=1))
                names += [self.languages[i] for i in likeness.argmax(axis=1)]
        return names, np.concatenate(scores)


def _rows(texts: TextSlice, most: int) -> list[TextSlice]:
    """Cut a slice into slices of at most ``most`` texts."""
    cuts = range(0, len(texts), most)
    bounds = [texts.bounds[i : i + most + 1] for i in cuts]
    return [TextSlice(texts.first_row + i, texts.data[b[0] : b[-1]], b - b[0]) for i, b in zip(cuts, bounds, strict=True)]


def train(column: pa.Array, labels: list[str], seed: int = 2) -> LanguageModel:
    """Learn from texts and their languages."""
    texts = [part for s in text_slices(column) for part in _rows(s, 512)]
    seen = np.zeros(1 << _BITS, np.int64)
    for part in texts:
        owner = np.repeat(np.arange(len(part)), np.diff(part.bounds)) << _BITS
        for bucket, outside in _grams(part):
            inside = np.ones(len(bucket), bool)
            inside[outside] = False
            seen += np.bincount(np.unique((owner | bucket)[inside]) & ((1 << _BITS) - 1), minlength=1 << _BITS)
    common = np.argsort(-seen, kind="stable")[:VOCABULARY]
    common = common[seen[common] > 0]
    place = np.zeros(1 << _BITS, np.int32)
    place[common] = np.arange(len(common)) + 1
    languages = sorted(set(labels))
    model = LanguageModel(languages, place, np.zeros(0), np.zeros(0))
    found = np.concatenate([model.presence(part) for part in texts])
    wanted = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)

    rng = np.random.default_rng(seed)
    turn = np.zeros(len(labels), np.int64)
    for i in range(len(languages)):
        own = np.flatnonzero(wanted[:, i] > 0)
        turn[rng.permutation(own)] = np.arange(len(own))
    landmarks = np.argsort(turn, kind="stable")[:LANDMARKS]
    model.landmarks = np.ascontiguousarray(found[landmarks].T)
    among = (found[landmarks] @ model.landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh(among)
    whiten = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    features = (found @ model.landmarks) @ whiten
    balance = (1 / np.bincount(wanted.argmax(axis=1), minlength=len(languages)))[wanted.argmax(axis=1)] * len(labels) / len(languages)
    inner = (features * balance[:, None]).T @ features + RIDGE * np.eye(features.shape[1])
    model.weights = (whiten @ np.linalg.solve(inner, (features * balance[:, None]).T @ wanted)).astype(np.float32)
    return model


def fit_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, seed: int = 7) -> LanguageModel | None:
    """Train on at most ``sample_docs`` documents of each language, chosen by a hash of doc_id.

    ``docs`` has doc_id, text and lang; rows without a text or language, or
    over ``SAMPLE_BYTES``, are left out. None if none are left.
    """
    known = docs.where((F.octet_length("text") <= SAMPLE_BYTES) & F.col("lang").isNotNull())
    order = F.xxhash64(F.lit(seed), "doc_id")
    ranked = known.select("doc_id", "lang", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id")).alias("turn"))
    chosen = ranked.where(F.col("turn") <= sample_docs).select("doc_id").distinct()
    sample = join_small(known.select("doc_id", "text", "lang"), chosen, ["doc_id"], "inner").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending"), ("lang", "ascending")])
    return train(sample["text"].combine_chunks(), sample["lang"].to_pylist()) if sample.num_rows else None


def add_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), replacing columns of these names.

    A text that is null or has no letter is ``UNDETERMINED`` with score 0, as
    is every text if there is no model.
    """
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        names, scores = model.predict(column)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang_pred", "score"])

    lettered = F.col(text).rlike(r"\p{L}")
    if model is None:
        return docs.select(*others, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = docs.select(*others, F.coalesce(lettered, F.lit(False)).alias("__any"), predict.asNondeterministic()(F.col(text)).alias("__found"))
    return found.select(
        *others,
        F.when(F.col("__any"), F.col("__found.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("__any"), F.col("__found.score")).otherwise(0.0).alias("score"),
    )
