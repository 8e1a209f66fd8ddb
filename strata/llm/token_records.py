"""Token ids in files of length-delimited binary records, with an offset index.

A record is the payload's length (8 bytes), that length's masked CRC-32C (4),
the payload, and the payload's masked CRC-32C (4), all little-endian: the
framing that TFRecord readers know. The payload is one document's ids, in two
bytes each if the vocabulary allows and four otherwise. Documents lie in
ascending order of their ids over all files, and the index tells where each
record is, so that a training job can read records in any order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.checksums import crc32c, masked
from strata.llm.frames import join_small
from strata.llm.tokens import encoder

#: Bytes a reader or writer handles at once, besides single longer records.
STEP_BYTES = 1 << 21

INDEX = pa.schema(
    [("doc_id", pa.int64()), ("file", pa.string()), ("part", pa.int64()), ("offset", pa.int64()), ("bytes", pa.int64()),
     ("width", pa.int32()), ("first_token", pa.int64())]
)
INDEX_COLUMNS = "doc_id long, file string, part long, offset long, bytes long, width int, first_token long"


def frame_records(payloads: np.ndarray, bounds: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The records of ``payloads[bounds[i]:bounds[i + 1]]`` and where each record starts, with the end of the last."""
    sizes = np.diff(bounds).astype("<u8")
    heads = np.zeros((len(sizes), 12), np.uint8)
    heads[:, :8] = sizes.view(np.uint8).reshape(-1, 8)
    lengths = masked(crc32c(sizes.view(np.uint8), np.arange(len(sizes) + 1) * 8))
    heads[:, 8:] = lengths.astype("<u4").view(np.uint8).reshape(-1, 4)
    tails = masked(crc32c(payloads, bounds)).astype("<u4")
    parts = [x for i in range(len(sizes)) for x in (heads[i], payloads[bounds[i] : bounds[i + 1]], tails[i : i + 1])]
    return b"".join(parts), np.concatenate([[0], np.cumsum(sizes.astype(np.int64) + 16)])


def read_frames(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Payloads of the records that lie one after another from ``starts[i]`` to ``starts[i + 1]``, and their bounds.

    Raises ValueError if a length or checksum doesn't fit.
    """
    sizes = np.diff(starts) - 16
    head = data[(starts[:-1, None] + np.arange(12)).ravel()].reshape(-1, 12)
    tail = data[(starts[1:, None] - 4 + np.arange(4)).ravel()].reshape(-1, 4)
    lengths = np.ascontiguousarray(head[:, :8])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    payloads = data[np.arange(int(sizes.sum())) + np.repeat(starts[:-1] + 12 - bounds[:-1], sizes)]
    sound = (lengths.view("<u8").ravel() == sizes.astype("<u8")).all()
    sound &= (masked(crc32c(lengths.ravel(), np.arange(len(sizes) + 1) * 8)) == np.ascontiguousarray(head[:, 8:]).view("<u4").ravel()).all()
    sound &= (masked(crc32c(payloads, bounds)) == np.ascontiguousarray(tail).view("<u4").ravel()).all()
    if not sound:
        raise ValueError("a token record is damaged")
    return payloads, bounds


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write record files and their index into a new folder.

    Each text is encoded whole and closed by ``end_id``; a null or empty text
    is that id alone. Rows with equal doc_id stay next to each other, rows
    with a null one come first. An empty table gives an empty index. Record
    files of lost or repeated tasks stay unnamed by the index. ``folder`` is a
    URI that every executor can write to; other columns are left out.
    """
    run = uuid.uuid4().hex[:8]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer), TaskContext.get()
        kind = np.dtype("<u2" if max(encode.size - 1, end_id) < 2**16 else "<u4")
        name = f"records/{run}-{task.partitionId():06d}-{task.taskAttemptId()}.rec"
        store, root = fs.FileSystem.from_uri(folder)
        written = tokens = 0
        out = None
        for batch in batches:
            if out is None and batch.num_rows:
                store.create_dir(f"{root}/records")
                out = store.open_output_stream(f"{root}/{name}")
            for part in byte_runs(batch, "text"):
                ids, bounds = encode.encode(part["text"], end_id)
                payloads = ids.astype(kind).view(np.uint8)
                data, starts = frame_records(payloads, bounds * kind.itemsize)
                out.write(data)
                n = len(part)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([name] * n), pa.array([task.partitionId()] * n, pa.int64()), pa.array(starts[:-1] + written),
                     pa.array(np.diff(starts)), pa.array([kind.itemsize] * n, pa.int32()), pa.array(bounds[:-1] + tokens)],
                    schema=INDEX,
                )
                written += len(data)
                tokens += len(ids)
        if out is not None:
            out.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX_COLUMNS).write.parquet(f"{folder}/index")


def byte_runs(batch: pa.RecordBatch, column: str, most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes in a string column."""
    sizes = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in batch[column]], np.int64)
    step = np.cumsum(sizes) // most
    cuts = np.flatnonzero(np.diff(step)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if b > a:
            yield batch.slice(a, b - a)


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a folder: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers. Checksums are
    verified; a damaged record fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            files, offsets, sizes = batch["file"].to_pylist(), batch["offset"].to_numpy(), batch["bytes"].to_numpy()
            a = 0
            while a < len(files):
                b = a + 1
                while b < len(files) and files[b] == files[a] and offsets[b] == offsets[b - 1] + sizes[b - 1] and offsets[b] - offsets[a] < STEP_BYTES:
                    b += 1
                with store.open_input_file(f"{root}/{files[a]}") as f:
                    data = np.frombuffer(f.read_at(int(sizes[a:b].sum()), int(offsets[a])), np.uint8)
                payloads, bounds = read_frames(data, np.concatenate([[0], np.cumsum(sizes[a:b])]))
                width = batch["width"][a].as_py()
                ids = payloads.view(f"<u{width}").astype("<u4")
                ends = pa.array((bounds // width * 4).astype(np.int32))
                binary = pa.BinaryArray.from_buffers(pa.binary(), b - a, [None, ends.buffers()[1], pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(a, b - a) for c in ("doc_id", "part", "first_token")), pa.array(np.diff(bounds) // width), binary],
                    names=["doc_id", "part", "first_token", "n_tokens", "ids"],
                )
                a = b

    index = spark.read.schema(INDEX_COLUMNS).parquet(f"{folder}/index")
    tokens = (F.col("bytes") - 16) / F.col("width")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = index.groupBy("part").agg(F.sum(tokens).cast("long").alias("tokens"))
    starts = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    records = index.mapInArrow(read, "doc_id long, part long, first_token long, n_tokens long, ids binary")
    found = join_small(records, starts, ["part"])
    return found.select("doc_id", (F.col("before") + F.col("first_token")).alias("start"), "n_tokens", "ids")
