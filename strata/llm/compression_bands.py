"""Quality rules: word and line statistics, then bands of compression ratios.

Repeated or templated text compresses far better than prose, and encoded or
random data far worse. How well prose itself compresses depends on its length,
so each length has limits of its own. The ratio of the whole text finds what
repeats over long distances; the ratios of fixed chunks find junk inside a
document that is otherwise fine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import TextSlice, ngram_hashes, text_slices

#: Compressed size / size of whole texts: (up to so many bytes, least, most). The upper limits lie between prose and
#: encodings of 6 bits a character, such as base64. Shorter texts than the first limit don't tell the two apart.
WHOLE_BANDS = (
    (192, 0.0, 1.2),
    (256, 0.0, 0.93),
    (512, 0.25, 0.83),
    (1_024, 0.25, 0.77),
    (4_096, 0.20, 0.70),
    (16_384, 0.15, 0.65),
    (65_536, 0.12, 0.65),
    (float("inf"), 0.10, 0.65),
)


@dataclass(frozen=True)
class QualityRules:
    """Limits a document has to meet.

    ``min_words``: fewer words fail. ``max_repeat_share``: largest share of
    words inside word windows that occur twice or more; ``window_words`` is
    their length. ``chunk_bytes``: length of the chunks that are compressed on
    their own; a remainder of under half a chunk belongs to the chunk before.
    ``max_bad_chunks``: largest share of chunks outside ``chunk_band``.
    """

    min_words: int = 20
    max_repeat_share: float = 0.30
    window_words: int = 8
    whole_bands: tuple[tuple[float, float, float], ...] = WHOLE_BANDS
    chunk_bytes: int = 4_096
    chunk_band: tuple[float, float] = (0.20, 0.65)
    max_bad_chunks: float = 0.25
    level: int = 1


SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

#: What is measured of each text.
MEASURES = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "whole_ratio": pa.float64(),
    "bad_chunks": pa.float64(),
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
}


def _repeated(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its text has an equal item at all, and whether an earlier one."""
    order = np.lexsort((hashes, owners))
    same = (owners[order][1:] == owners[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    any_equal, earlier = np.zeros(len(order), bool), np.zeros(len(order), bool)
    any_equal[order[1:]] = earlier[order[1:]] = same
    any_equal[order[:-1]] |= same
    return any_equal, earlier


def _duplicate_lines(texts: TextSlice, word_starts: np.ndarray) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line of it."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]))
    owners = np.searchsorted(np.sort(np.concatenate([texts.bounds[:-1], [len(texts.data) + 1]])), starts, "right") - 1
    ends = np.sort(np.concatenate([texts.bounds[1:], breaks]))
    filled = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[filled], ends[filled]
    owners = np.searchsorted(texts.bounds, starts, side="right") - 1
    _, earlier = _repeated(owners, texts.range_hashes(starts, ends))
    return np.bincount(owners[earlier], minlength=len(texts))


def _ratios(text: memoryview, rules: QualityRules, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Compression ratio of a text and the share of its chunks outside their band."""
    whole = len(compressor.compress(text)) / len(text)
    cuts = list(range(0, len(text), rules.chunk_bytes))
    if len(cuts) > 1 and len(text) - cuts[-1] < rules.chunk_bytes / 2:
        cuts.pop()
    if len(cuts) == 1:
        return whole, 0.0
    chunks = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]
    least, most = rules.chunk_band
    return whole, sum(not least <= len(compressor.compress(c)) / len(c) <= most for c in chunks) / len(chunks)


def measure(column: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    """All measures of a string column, one array for each name in ``MEASURES``."""
    compressor = zstandard.ZstdCompressor(level=rules.level, write_content_size=False)
    parts: list[dict[str, np.ndarray]] = [{k: np.zeros(0) for k in MEASURES}]
    for texts in text_slices(column):
        n = len(texts)
        starts, ends, owners = texts.words()
        windows, first = ngram_hashes(texts.range_hashes(starts, ends), owners, rules.window_words)
        repeated, _ = _repeated(owners[first], windows)
        covered = np.zeros(len(starts) + 1, np.int64)
        np.add.at(covered, first[repeated], 1)
        np.add.at(covered, first[repeated] + rules.window_words, -1)
        in_repeats = np.cumsum(covered)[:-1] > 0

        def count(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
            return sums[at[1:]] - sums[at[:-1]]

        characters = np.concatenate([[0], np.cumsum(_STARTS_CHARACTER[texts.data], dtype=np.int64)])
        words = np.bincount(owners, minlength=n)
        repeats = np.bincount(owners[in_repeats], minlength=n)
        view = memoryview(np.ascontiguousarray(texts.data))
        pairs = [
            _ratios(view[a:b], rules, compressor) if b > a else (1.0, 0.0)
            for a, b in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist(), strict=True)
        ]
        whole, bad = (np.array(x, np.float64) for x in zip(*pairs, strict=True))
        band = np.searchsorted([b[0] for b in rules.whole_bands], np.diff(texts.bounds))
        least, most = (np.array([b[i] for b in rules.whole_bands])[band] for i in (1, 2))
        failed = (words < rules.min_words) | (repeats > rules.max_repeat_share * words + 1e-9)
        parts.append(
            {
                "n_words": words,
                "word_chars": np.bincount(owners, characters[ends] - characters[starts], n).astype(np.int64),
                "n_symbols": count(_IS_SYMBOL[texts.data], texts.bounds),
                "n_dup_lines": _duplicate_lines(texts, starts),
                "n_repeat_words": repeats,
                "whole_ratio": whole,
                "bad_chunks": bad,
                "base_failed": failed,
                "kept": ~failed & (whole >= least) & (whole <= most) & (bad <= rules.max_bad_chunks),
            }
        )
    return {k: np.concatenate([p[k] for p in parts[min(1, len(parts) - 1) :]]) for k in MEASURES}


def add_quality(docs: DataFrame, text: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the columns of ``MEASURES`` to a table of documents, replacing any of the same names.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in windows found twice or more) describe the
    text. ``whole_ratio`` is its compressed size over its size and
    ``bad_chunks`` the share of its chunks outside their band.
    ``base_failed`` tells that a word rule failed, ``kept`` that no rule did.
    A null or empty text has no words, so it fails. An empty table stays empty.
    """
    fields = ", ".join(f"{k} {dict(int64='bigint', double='double', bool='boolean')[str(v)]}" for k, v in MEASURES.items())

    @F.arrow_udf(f"struct<{fields.replace(' ', ':').replace(',:', ',')}>")
    def measured(column: pa.Array) -> pa.Array:
        found = measure(column, rules)
        return pa.StructArray.from_arrays([pa.array(found[k], t) for k, t in MEASURES.items()], names=list(MEASURES))

    others = [c for c in docs.columns if c not in MEASURES]
    found = docs.select(*others, measured.asNondeterministic()(F.col(text)).alias("__quality"))
    return found.select(*others, "__quality.*")


def passing_documents(docs: DataFrame, text: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that meet all rules, with the columns they came with."""
    marked = docs.select(F.struct("*").alias("__doc"), F.col(text))
    return add_quality(marked, text, rules).where("kept").select("__doc.*")
