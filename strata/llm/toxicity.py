"""Toxicity of whole texts, from a recurrent network over all overlapping windows.

A word's vector holds how much more often the word, and the character n-grams
in it, occur in toxic documents than in others. The network reads blocks of
words in both directions and pools the states of every window by attention.
Neighbouring blocks overlap so far that each window of a text lies in exactly
one of them. A document is as toxic as its most toxic window, so long documents
hide nothing. Labels tell only about whole documents; while training, each
document is therefore represented by the windows that the network finds most
toxic in it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import join_small
from strata.llm.gated_network import Adam, Weights, forward, gate_inputs, gradients, new_weights
from strata.llm.words import IS_LETTER, TextSlice, text_slices

#: Words in a window, and in the blocks that the network reads.
WINDOW = 12
BLOCK = 48
#: Windows that begin in one block.
STARTS = BLOCK - WINDOW + 1
HIDDEN = 8
#: Lengths in bytes of the character n-grams.
GRAMS = (3, 4, 5)
#: The network learns from at most so many documents of either label, none longer than so many bytes.
SAMPLE_DOCS = 800
SAMPLE_BYTES = 8_000
#: Documents with a higher score count as toxic.
THRESHOLD = 0.3
FOLDS = 4
#: Blocks that the network reads at once; their states fit into a core's cache.
CHUNK = 1024
_TABLE_BITS = 20


@dataclass
class WordText:
    """The words of some texts: rows of distinct words, where each text's words start, and features by word."""

    words: np.ndarray
    bounds: np.ndarray
    own: np.ndarray
    grams: np.ndarray
    gram_word: np.ndarray


def read_words(texts: TextSlice) -> WordText:
    """Find the distinct words of a slice and the hashes of the words and of their n-grams."""
    starts, ends, owners = texts.words(IS_LETTER)
    own, first, words = np.unique(texts.range_hashes(starts, ends, fold_case=True), return_index=True, return_inverse=True)
    starts, sizes = starts[first], (ends - starts)[first]
    grams, gram_word = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for n in GRAMS:
        count = np.maximum(sizes - n + 1, 0)
        word = np.repeat(np.arange(len(sizes)), count)
        inside = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
        at = starts[word] + inside
        grams.append(texts.range_hashes(at, at + n, fold_case=True) + np.uint64(n) + (inside == 0).astype(np.uint64) * np.uint64(1 << 40))
        gram_word.append(word)
    bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
    return WordText(words, bounds, own, np.concatenate(grams), np.concatenate(gram_word))


class Evidence:
    """For each feature seen in enough documents, how much toxic ones prefer it."""

    def __init__(self, toxic: np.ndarray, clean: np.ndarray, documents: tuple[int, int], least: int = 3) -> None:
        """``toxic`` and ``clean`` hold each feature once for every document that has it."""
        (in_toxic, toxic_counts), (in_clean, clean_counts) = (np.unique(x, return_counts=True) for x in (toxic, clean))
        features = np.union1d(in_toxic, in_clean)
        t, c = np.zeros((2, len(features)), np.int32)
        t[np.searchsorted(features, in_toxic)] = toxic_counts
        c[np.searchsorted(features, in_clean)] = clean_counts
        known = t + c >= least
        odds = np.log((t + 0.5) / (documents[0] + 1)) - np.log((c + 0.5) / (documents[1] + 1))
        slots = (features[known] >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        self.values = np.zeros(1 << _TABLE_BITS, np.float32)
        self.checks = np.zeros(1 << _TABLE_BITS, np.uint32)
        strongest_last = np.argsort(np.abs(odds[known]), kind="stable")
        self.values[slots[strongest_last]] = odds[known][strongest_last] / 2
        self.checks[slots[strongest_last]] = (features[known][strongest_last] & np.uint64(0xFFFFFFFF)).astype(np.uint32)

    def of(self, features: np.ndarray) -> np.ndarray:
        slots = (features >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        same = self.checks[slots] == (features & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        return np.where(same, self.values[slots], np.float32(0))


def word_vectors(text: WordText, evidence: Evidence) -> np.ndarray:
    """A vector for each distinct word, and a last one that stands for no word."""
    count = len(text.own)
    values = evidence.of(text.grams)
    most = np.zeros(count, np.float32)
    np.maximum.at(most, text.gram_word, values)
    total = np.bincount(text.gram_word, values, count)
    mean = total / np.maximum(np.bincount(text.gram_word, minlength=count), 1)
    out = np.zeros((count + 1, 4), np.float32)
    out[:count] = np.stack([evidence.of(text.own), most, mean, np.ones(count)], axis=1)
    return out


def blocks(text: WordText) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks as rows of distinct words, each block's text, and how many windows begin in it.

    A text has one window at least; what it lacks in words is filled up with no word.
    """
    sizes = np.diff(text.bounds)
    windows = np.maximum(sizes - WINDOW, 0) + 1
    count = -(-windows // STARTS)
    owner = np.repeat(np.arange(len(sizes)), count)
    first = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * STARTS
    at = (text.bounds[owner] + first)[:, None] + np.arange(BLOCK)
    words = np.append(text.words, len(text.own))
    rows = words[np.where(at < text.bounds[owner + 1][:, None], at, len(text.words))]
    return rows, owner, np.minimum(windows[owner] - first, STARTS)


def most_toxic(logits: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest logit among the first ``count`` windows of each block (a column), and where that window begins."""
    logits = np.where(np.arange(len(logits))[:, None] < count, logits, -np.inf)
    return logits.max(axis=0), logits.argmax(axis=0)


@dataclass
class ToxicityModel:
    """A trained network; ``scale`` turns a document's highest logit into the log odds of its label."""

    evidence: Evidence
    weights: Weights
    scale: tuple[float, float]

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of the label for each text."""
        parts = [np.zeros(0)]
        for texts in text_slices(column):
            text = read_words(texts)
            rows, owner, count = blocks(text)
            gates = gate_inputs(self.weights, word_vectors(text, self.evidence))
            firsts = np.searchsorted(owner, np.arange(len(texts)))
            chunks = [slice(i, i + CHUNK) for i in range(0, len(rows), CHUNK)]
            logits = np.concatenate([most_toxic(forward(self.weights, gates, rows[c], WINDOW)[0], count[c])[0] for c in chunks])
            parts.append(1 / (1 + np.exp(-(self.scale[0] * np.maximum.reduceat(logits, firsts) + self.scale[1]))))
        return np.concatenate(parts)


def _evidence(texts: list[WordText], labels: np.ndarray) -> Evidence:
    def features(label: int) -> np.ndarray:
        own = [np.unique(np.concatenate([t.own, t.grams])) for t, y in zip(texts, labels, strict=True) if y == label]
        return np.concatenate([np.zeros(0, np.uint64), *own])

    return Evidence(features(1), features(0), (int((labels == 1).sum()), int((labels == 0).sum())))


def _read(weights: Weights, vectors: np.ndarray, words: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple | None]:
    """Logits of the windows of blocks, with gates only for the words in them."""
    used, place = np.unique(words, return_inverse=True)
    return forward(weights, gate_inputs(weights, vectors[used]), place.reshape(words.shape), WINDOW, keep)


def train(column: pa.Array, labels: np.ndarray, rounds: int = 10, seed: int = 3) -> ToxicityModel:
    """Train on texts with labels 0 and 1; both must occur.

    A document's word vectors come from the other documents' labels (in
    ``FOLDS`` folds), as they do for a document that has none.
    """
    rng = np.random.default_rng(seed)
    texts = [read_words(s) for s in text_slices(column, slice_bytes=0)]
    fold = rng.permutation(len(texts)) % FOLDS
    vectors, rows, owner, count, shift = [], [], [], [], 0
    for k in range(FOLDS):
        others = np.flatnonzero(fold != k)
        evidence = _evidence([texts[i] for i in others], labels[others])
        for i in np.flatnonzero(fold == k):
            vectors.append(word_vectors(texts[i], evidence))
            at, _, windows = blocks(texts[i])
            rows.append(at + shift)
            owner.append(np.full(len(at), i))
            count.append(windows)
            shift += len(vectors[-1])
    vectors, rows, owner, count = (np.concatenate(x) for x in (vectors, rows, owner, count))
    weights = new_weights(vectors.shape[1], HIDDEN, rng)
    adam = Adam(weights, rate=0.01)
    evident = np.lib.stride_tricks.sliding_window_view(vectors[..., :2].max(axis=1)[rows.T], WINDOW, axis=0)
    logits, start = most_toxic(evident.sum(axis=2), count)

    def highest(most: int) -> np.ndarray:
        order = np.lexsort((-logits, owner))
        first = np.searchsorted(owner[order], owner[order])
        return order[np.arange(len(order)) - first < most]

    toxic = labels[owner] == 1
    for _ in range(rounds):
        top = np.concatenate([i[toxic[i]] if n == 1 else i[~toxic[i]] for n in (1, 3) for i in [highest(n)]])
        importance = np.where(toxic[top], 0.5 / max(1, toxic[top].sum()), 0.5 / max(1, (~toxic[top]).sum())) * len(top)
        for batch in np.array_split(rng.permutation(len(top)), max(20, len(top) // 256)):
            words, begin = rows[top[batch]], start[top[batch]]
            guess, kept = _read(weights, vectors, words, keep=True)
            guess = guess[begin, np.arange(len(begin))]
            error = (1 / (1 + np.exp(-guess)) - toxic[top[batch]]) * importance[batch] / len(batch)
            adam.step(gradients(weights, vectors, words, kept, begin, WINDOW, error.astype(np.float32)))
        chunks = [slice(i, i + CHUNK) for i in range(0, len(rows), CHUNK)]
        read = [most_toxic(_read(weights, vectors, rows[c])[0], count[c]) for c in chunks]
        logits, start = (np.concatenate(x) for x in zip(*read, strict=True))
    best = np.full(len(texts), -np.inf)
    np.maximum.at(best, owner, logits)
    return ToxicityModel(_evidence(texts, labels), weights, _scale(best, labels))


def _scale(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic regression of the labels on the logits, slightly damped."""
    inputs, at = np.stack([logits, np.ones(len(logits))], axis=1), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ at, -30, 30)))
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2)
        at = at - np.linalg.solve(curve, inputs.T @ (p - labels) + 0.1 * (at - [1.0, 0.0]))
    return float(at[0]), float(at[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, seed: int = 7) -> ToxicityModel | None:
    """Train on a bounded sample of labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; null
    ones are left out). Of the documents of up to ``SAMPLE_BYTES``, the sample
    has at most ``sample_docs`` of each label, chosen by a hash of doc_id. None
    if a label has no such document.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_BYTES)
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).join(texts.select("doc_id"), "doc_id", "left_semi")
    chosen = [known.where(F.col("toxic") == y).orderBy(order, "doc_id").limit(sample_docs) for y in (0, 1)]
    sample = join_small(texts, chosen[0].union(chosen[1]), ["doc_id"], "inner").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    toxic = sample["toxic"].to_numpy()
    if len(np.unique(toxic)) < 2:
        return None
    return train(sample["text"].combine_chunks(), toxic)


def add_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, replacing a column of that name.

    A null or empty text is scored as a window without words. Without a model
    every score is 0.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(column))

    return docs.withColumn("score", score.asNondeterministic()(F.col(text)))


def inoffensive_documents(docs: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with the columns they came with."""
    marked = docs.select(F.struct("*").alias("__doc"), "text")
    return add_toxicity(marked, model).where(F.col("score") < threshold).select("__doc.*")
