"""Packing examples into training sequences under several limits at once.

Each example asks for tokens, one segment and some loss-bearing tokens, and a
sequence has room for so many of each. The sequence being filled takes, of all
examples that still fit, the one whose demand has the largest dot product with
the room that is left, so that what runs out first is filled by what needs it
least. Examples are packed in blocks of bounded size, dealt out at random.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.token_records import byte_runs
from strata.llm.tokens import encoder


@dataclass(frozen=True)
class Limits:
    """What one sequence has room for."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


#: UTF-8 bytes of text in one block, on average.
BLOCK_BYTES = 6 << 20


def pack(demands: np.ndarray, limits: Limits) -> np.ndarray:
    """Number the sequence of each example; ``demands`` has its tokens, segments and loss-bearing tokens.

    An example over a limit gets a sequence of its own.
    """
    room = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
    kinds, member = np.unique(demands, axis=0, return_inverse=True)
    members = np.argsort(member.ravel(), kind="stable")
    left = np.bincount(member.ravel(), minlength=len(kinds))
    nexts = np.cumsum(left) - left
    shares = kinds / room
    out = np.zeros(len(demands), np.int64)
    sequence, free = 0, np.ones(3)
    used = False
    open_kinds = len(demands)
    while open_kinds:
        fits = (left > 0) & (shares <= free + 1e-12).all(axis=1)
        if not fits.any():
            if used:
                sequence, free, used = sequence + 1, np.ones(3), False
                continue
            best = int(np.argmax(left > 0))
        else:
            best = int(np.argmax(np.where(fits, shares @ free, -1.0)))
        out[members[nexts[best]]] = sequence
        nexts[best] += 1
        left[best] -= 1
        open_kinds -= 1
        free = free - shares[best]
        used = True
    return out


PIECES = "doc_id long, start long, length long, doc_tokens long, loss_tokens long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, most: int) -> DataFrame:
    """The ids of each text (doc_id, text), closed by ``end_id`` and cut after every ``most`` ids.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text
    is the end id alone. Every id bears loss.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for part in byte_runs(batch, "text"):
                ids, bounds = encode.encode(part["text"], end_id)
                sizes = np.diff(bounds)
                pieces = -(-sizes // most)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * most
                length = np.minimum(sizes[owner] - start, most)
                ends = pa.array(np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32))
                data = pa.py_buffer(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(owner)), pa.array(start), pa.array(length), pa.array(sizes[owner]), pa.array(length),
                     pa.BinaryArray.from_buffers(pa.binary(), len(owner), [None, ends.buffers()[1], data])],
                    names=["doc_id", "start", "length", "doc_tokens", "loss_tokens", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_examples(examples: DataFrame, limits: Limits, blocks: int, seed: int = 5) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (ids before it in its sequence) to a table of examples.

    ``examples`` has doc_id, start, length and loss_tokens; other columns stay.
    Examples over a limit stand alone. Sequence numbers have gaps.
    """
    columns = [c for c in examples.columns if c not in ("sequence_id", "offset")]
    kinds = dict(examples.dtypes)

    def place(block: pa.Table) -> pa.Table:
        length, loss = (block[c].to_numpy().astype(np.int64) for c in ("length", "loss_tokens"))
        sequence = pack(np.stack([length, np.ones_like(length), loss], axis=1), limits)
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(length[order]) - length[order]
        firsts = np.searchsorted(sequence[order], sequence[order])
        number = (block["__block"][0].as_py() << 32) + sequence[order]
        placed = block.select(columns).take(pa.array(order))
        return placed.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(before - before[firsts]))

    lot = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start"), F.lit(blocks))
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in columns) + ", sequence_id long, offset long"
    return examples.select(*columns, lot.alias("__block")).groupBy("__block").applyInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits()) -> DataFrame:
    """Encode whole texts and pack them into sequences of at most ``limits.tokens`` ids.

    ``docs`` has doc_id and text. A text of more ids than a sequence holds is
    cut into full sequences and a rest. One row per piece: doc_id, start,
    length, doc_tokens, loss_tokens, ids, sequence_id and offset. An empty
    table gives none; repeated rows are packed each.
    """
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    most = min(limits.tokens, limits.loss_tokens)
    return pack_examples(token_pieces(docs, tokenizer, end_id, most), limits, int(size) // BLOCK_BYTES + 1)
