"""The ready-to-run document queries and the pipeline, over a small folder of made-up documents with odd ones among them."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import queries
from tests.llm.test_operators import ODD, prose

INSULT = "vilebad"  # an insult made up for the tests


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(12)
    plain = [prose(rng, int(n)) + (f" {INSULT} " if i % 4 == 0 else " ") + prose(rng, 40) for i, n in enumerate(rng.integers(30, 200, 160))]
    return ODD + plain + plain[1:4] + [plain[1] + " end"]


@pytest.fixture(scope="module")
def folder(spark, scratch, texts):
    path = os.path.join(scratch, "corpus")
    rows = [(3 * i, t, "aa" if i % 2 else None, None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(3 * i, int(INSULT in (t or ""))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_token_records_tell_where_ids_lie(spark, folder, texts):
    plain = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    start, expected = 0, []
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((3 * i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    rows = queries.token_record_files(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, rows)) == expected


def test_packed_pieces_cover_every_document(spark, folder, texts):
    plain = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    rows = sorted(queries.packed_sequences(spark, folder).collect())
    ends = dict.fromkeys(range(0, 3 * len(texts), 3), 0)
    for r in rows:
        ids = [*plain.encode(texts[r.doc_id // 3] or "", add_special_tokens=False).ids, 2]
        assert r.start == ends[r.doc_id] and r.doc_tokens == len(ids)
        ends[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : ends[r.doc_id]], "<u4").tobytes())
        assert r.offset + r.length <= 4096
    assert all(end > 0 for end in ends.values())


def test_shards_describe_their_documents(spark, folder, texts):
    rows = queries.uniform_shards(spark, folder).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {
        (3 * i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)
    }
    counts = np.bincount([r.shard for r in rows], minlength=8)
    assert len(counts) == 8 and counts.max() - counts.min() <= 1
    assert {r.law for r in rows} == {"rows"} and {r.grown_shard for r in rows} == {None}


def test_mix_takes_whole_documents(spark, folder, texts):
    rows = queries.weighted_source_mix(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in rows} == {3 * i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)


def test_languages_and_toxicity_keep_documents_out_of_training(spark, folder, texts):
    for r in queries.document_languages(spark, folder).collect():
        letters = any(c.isalpha() for c in texts[r.doc_id // 3] or "")
        assert r.held_out == held_out(r.doc_id) and r.lang_pred == ("aa" if letters else "und") and 0 <= r.score <= 1
    rows = queries.document_toxicity(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(0, 3 * len(texts), 3))
    assert all(r.held_out == held_out(r.doc_id) and r.predicted == int(r.score >= 0.3) for r in rows)
    right = [r.predicted == (INSULT in (texts[r.doc_id // 3] or "")) for r in rows if r.held_out]
    assert np.mean(right) > 0.9


def test_pipeline_packs_clean_documents_once(spark, folder, texts):
    docs, kept = queries.documents(spark, folder), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
        kept[name] = {r.doc_id // 3 for r in docs.collect()}
    toxic = {i for i, t in enumerate(texts) if INSULT in (t or "")}
    assert len(kept["toxicity"] & toxic) <= 2 and len(kept["toxicity"] - toxic) >= 0.95 * (len(texts) - len(toxic))
    first = len(ODD) + 1  # a document with an exact and a near copy
    assert len(kept["near_duplicates"] & {first, len(texts) - 4, len(texts) - 1}) == 1
    packed = {r.doc_id // 3 for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert packed == kept["source_mix"]
