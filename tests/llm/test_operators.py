"""Operators over documents, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import language_kernel, near_duplicates, toxicity
from strata.llm.checksums import crc32c
from strata.llm.compression_bands import QualityRules, add_quality, measure, passing_documents
from strata.llm.frames import shared_folder
from strata.llm.gated_network import forward, gate_inputs, gradients, new_weights
from strata.llm.license_scan import add_licenses, scanner
from strata.llm.license_texts import templates
from strata.llm.near_duplicates import near_duplicate_groups, one_of_each_group
from strata.llm.sequence_packing import Limits, pack, pack_documents
from strata.llm.set_signatures import band_edges, signatures, telling_signatures
from strata.llm.shards import communication_matrix, hypergeometric, shuffle_into_shards
from strata.llm.source_mix import mix_sources, mixed_documents
from strata.llm.token_records import read_frames, read_token_records, write_token_records
from strata.llm.tokens import TextEncoder
from strata.llm.version_sketch import likeness, passages

SYLLABLES = ["ka", "lo", "mi", "ter", "san", "du", "ve", "or", "pel", "chi"]
ODD = [None, "", " ", "\n\n", "one", "one two three", "a  b\tc ", "Ünïcode ß, 日本.", "#### $$ <|endoftext|>", "x\r\ny", "ab" * 3000]


def prose(rng, words):
    """Invented words, made up for the tests."""
    return " ".join("".join(rng.choice(SYLLABLES, rng.integers(1, 5))) for _ in range(words))


def signed(spark, sets, least):
    """All signatures of sets, which are named by their place."""
    edges = band_edges(1 << 20, least)
    rows = [(s, key) for key, found in enumerate(sets) for s in signatures(found, edges, least).astype(np.int64).tolist()]
    return spark.createDataFrame(rows, "signature long, key long"), edges


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    plain = [prose(rng, int(n)) + ".\n" + prose(rng, 30) for n in rng.integers(20, 400, 60)]
    near = [" ".join(w if rng.random() > 0.02 else "new" for w in plain[i % 4].split(" ")) for i in range(24)]
    return ODD + plain + near + plain[:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """``shard`` and ``kept`` clash with columns that operators add."""
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 3}", "mine", True) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string, kept boolean").cache()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_encode_like_the_tokenizer(texts, name):
    plain = Tokenizer.from_file(tokenizer(name))
    encoder = TextEncoder(tokenizer(name), cached_words=50)
    rng = np.random.default_rng(6)  # texts with odd gaps, made up for the test
    pieces = ["one", "It's", "ΟΔΟΣ", "é", "7", ".", "<|endoftext|>", " ", " ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u2003", "\x1c"]
    gaps = ["col1\tcol2 ", "a\tb  c", "a\u00a0b ", "one \n", " <|endoftext|> x", "x<|endoftext|>"]
    texts = [*texts, *gaps, *("".join(rng.choice(pieces, 9)) for _ in range(3000))]
    for _ in range(2):
        ids, bounds = encoder.encode(texts, 7)
        for i, text in enumerate(texts):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 7]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_accented_words_need_the_model_only(monkeypatch, name):
    encoder, others = TextEncoder(tokenizer(name)), []
    encode = encoder._encode_others
    monkeypatch.setattr(encoder, "_encode_others", lambda parts: others.extend(parts) or encode(parts))
    text = "Ça: le café### naïve$$$ ÉTÉ 3×4 a×b ÷c übel%%% ÿ é's"  # made up for the test
    ids, _ = encoder.encode([text], 7)
    assert ids.tolist() == [*Tokenizer.from_file(tokenizer(name)).encode(text, add_special_tokens=False).ids, 7]
    assert sorted(others) == sorted(p.encode() for p in ["Ça", ":", "###", "$$$", " 3×4", " a×b", " ÷c", "%%%", "'s"])


def test_encoding_takes_little_memory_besides_its_result():
    encoder, text = TextEncoder(tokenizer("byte_bpe_50k.json")), pa.array(["some words of a text " * 5000] * 40)
    encoder.encode(text, 0)
    tracemalloc.start()
    ids, _ = encoder.encode(text, 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak - 2 * ids.nbytes < 8 << 20


def test_token_records_round_trip(spark, docs, texts):
    folder = shared_folder(spark, "test-records")
    write_token_records(docs, folder, tokenizer("byte_bpe_50k.json"), end_id=0)
    encoder, start = TextEncoder(tokenizer("byte_bpe_50k.json")), 0
    rows = read_token_records(spark, folder).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for r, text in zip(rows, texts, strict=True):
        ids, _ = encoder.encode([text], 0)
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(ids), ids.astype("<u4").tobytes())
        start += len(ids)


def test_checksums_and_damage():
    assert crc32c(np.frombuffer(b"123456789", np.uint8), np.array([0, 0, 9])).tolist() == [0, 0xE3069283]
    with pytest.raises(ValueError):
        read_frames(np.ones(40, np.uint8), np.array([0, 40]))


def test_shards_hold_every_row_once(docs, texts):
    rows = shuffle_into_shards(docs, shards=7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def test_mix_meets_targets(docs):
    rows = mix_sources(docs, weights=(5, 2, 1)).collect()
    by = defaultdict(list)
    for r in rows:
        by[r.source].append(r)
    sizes = {s: sum(r.size for r in rs) for s, rs in by.items()}
    assert sum(rs[0].target for rs in by.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, rs in by.items():
        assert rs[0].source_size == sizes[source] and rs[0].target <= 2 * sizes[source] + 1e-6
        assert abs(sum(r.size * r.copies for r in rs) - rs[0].target) <= max(r.size for r in rs) / 2
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0


def test_packing_keeps_every_token_within_limits(docs, texts):
    limits = Limits(tokens=256, segments=5, loss_tokens=200)
    rows = pack_documents(docs, tokenizer("word_bpe_49k.json"), 2, limits).collect()
    encoder = TextEncoder(tokenizer("word_bpe_49k.json"))
    got, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        got[r.doc_id][r.start] = bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert b"".join(got[i][k] for k in sorted(got[i])) == encoder.encode([text], 2)[0].astype("<u4").tobytes()
    for pieces in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 200 and len(pieces) <= 5
    assert len(set(pack(np.array([[300, 1, 0], [1, 1, 1]]), limits))) == 2


def brute_sets(texts, size):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))})
    return sets


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = brute_sets(texts, 4)
    root = list(range(len(sets)))
    changed = True
    pairs = [(i, j) for i in root for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and sets[i]]
    while changed:
        changed = False
        for i, j in pairs:
            if root[i] != root[j]:
                root[i] = root[j] = min(root[i], root[j])
                changed = True
    rows = {r.doc_id: r for r in near_duplicate_groups(docs, 4, (85, 100)).collect()}
    assert [rows[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(sets))] == root
    kept = one_of_each_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert kept.where(F.length(F.trim("text")) > 10).count() < len(texts) - 5


def test_quoted_passages_do_not_link_documents(spark):
    rng = np.random.default_rng(8)

    def elements(n):
        return rng.integers(0, 1 << 64, n, dtype=np.uint64)

    quoted = elements(100)
    quoting = [np.unique(np.concatenate([quoted, elements(300)])) for _ in range(12)]
    assert not telling_signatures(*signed(spark, quoting, (80, 100)), (80, 100)).count()


def test_similar_sets_keep_a_common_signature_among_common_ones(spark):
    rng = np.random.default_rng(9)
    sets = []
    for size in (20, 40, 90, 300, 1000):
        whole = rng.integers(0, 1 << 64, size, dtype=np.uint64)
        # Each drops its own tenth, so that two share 8 / 10 of their union.
        sets += [np.sort(np.delete(whole, np.s_[i * size // 10 : (i + 1) * size // 10])) for i in range(10)]
    kept = {(r.signature, r.key) for r in telling_signatures(*signed(spark, sets, (80, 100)), (80, 100)).collect()}
    owned = [{s for s, k in kept if k == key} for key in range(len(sets))]
    assert all(owned[a] & owned[b] for a in range(len(sets)) for b in range(a // 10 * 10, a))


def test_quality_counts_equal_brute_force(docs, texts):
    found = measure(pa.array(texts), QualityRules())
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[j : j + 8]) for j in range(len(words) - 7))
        covered = {k for j in range(len(words) - 7) if windows[tuple(words[j : j + 8])] > 1 for k in range(j, j + 8)}
        assert [found[k][i] for k in ("n_words", "word_chars", "n_repeat_words")] == [len(words), sum(map(len, words)), len(covered)]
    assert add_quality(docs).columns.count("kept") == 1
    assert passing_documents(docs).columns == docs.columns


@pytest.mark.parametrize("size", [200, 256, 500, 1000, 1700, 4000, 9000, 16000, 50000, 90000])
def test_encoded_and_random_text_is_rejected(size):
    rng = np.random.default_rng(size)
    encoded = base64.encodebytes(rng.bytes(size)).decode()[:size]
    printable = bytes(rng.integers(33, 127, size, np.uint8)).decode()
    spaced = re.sub("[!-%]", " ", printable)
    clean = prose(rng, size)[:size]
    assert measure(pa.array([encoded, printable, spaced, clean]), QualityRules(min_words=0))["kept"].tolist() == [False] * 3 + [True]


def test_encoded_passage_in_a_long_text_is_found():
    rng = np.random.default_rng(8)
    encoded = base64.encodebytes(rng.bytes(20_000)).decode()[: 6 * 4096]
    clean = prose(rng, 20_000)
    found = measure(pa.array([clean[: 5 * 4096] + encoded + clean[5 * 4096 : 10 * 4096], clean[: 16 * 4096]]), QualityRules())
    assert found["bad_chunks"].tolist() == [6 / 16, 0] and found["kept"].tolist() == [False, True]


def test_licences_are_found_inside_text(spark, texts):
    notice = "Released under the MIT License."
    rows = spark.createDataFrame([(0, f"{texts[20]}\n{notice}\n{texts[21]}"), (1, texts[22]), (2, None)], "doc_id int, text string")
    found = [[m.license for m in r.licenses] for r in add_licenses(rows).orderBy("doc_id").collect()]
    assert found == [["MIT"], [], []]


def test_each_licence_gets_its_own_name(texts):
    known = templates()
    around = [f"{texts[20]}\n{text}\n{texts[21]}" for _, text in known]
    found = scanner(0.8).scan(pa.array(around))
    assert [[m.license for m in ms] for ms in found] == [[name] for name, _ in known]
    bsd = dict(known)["BSD-3-Clause"].replace("the copyright holder nor", "Example Company Ltd. nor")
    gpl = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; either version 2, or (at your option) any later version. This
        program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
        of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."""
    assert [ms[0].license for ms in scanner(0.8).scan(pa.array([bsd, gpl]))] == ["BSD-3-Clause", "GPL-2.0-or-later"]


def test_versions_differ_as_their_passages_do(spark, texts):
    pairs = list(zip(texts, texts[1:] + texts[:1], strict=True)) + [(t, (t or "")[:-40] + "changed") for t in texts]
    long = "\n".join(" ".join(f"{t[:30]} {i}." for t in texts[20:32]) for i in range(7))
    pairs.append((long, long.replace(" 3.", " three.", 1) + "\nOne more line."))
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "id int, a string, b string")
    got = likeness(rows.select("id", passages(F.col("a")).alias("a"), passages(F.col("b")).alias("b")), "a", {"b": "near"})

    def parts(text):
        text = text or ""
        return {p for p in text.split("\n") + re.split(r"\n|(?<=[.!?]) ", text) if p}

    near = {r.id: r.near for r in got.collect()}
    for i, pair in enumerate(pairs):
        a, b = map(parts, pair)
        assert near[i] == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
    assert near[len(pairs) - 1] > 0.9


def test_toxicity_on_held_out_texts():
    rng = np.random.default_rng(1)
    labels = np.arange(400) % 2
    made = [prose(rng, 60) + (" vilebad " if y else " ") + prose(rng, 60) for y in labels]  # an insult made up for the test
    model = toxicity.train(pa.array(made[:300]), labels[:300])
    scores = model.scores(pa.array(made[300:] + ODD))
    assert ((scores[:100] >= toxicity.THRESHOLD) == labels[300:]).mean() > 0.95
    assert ((scores >= 0) & (scores <= 1)).all()


def test_toxicity_is_learned_though_most_toxic_texts_are_long(spark):
    rng = np.random.default_rng(3)
    long = prose(rng, 2000)
    made = [(i, long if i < 200 else prose(rng, 30) + " vilebad", 1) for i in range(208)]  # an insult made up for the test
    made += [(i, prose(rng, 30), 0) for i in range(208, 230)]
    rows = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    assert toxicity.fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"), sample_docs=8) is not None


def test_languages_on_held_out_texts():
    rng = np.random.default_rng(2)
    endings = {"aa": "ung", "bb": "eux"}  # two languages made up for the test
    labels = ["aa", "bb"] * 100
    made = [" ".join(w + endings[y] for w in prose(rng, 40).split()) for y in labels]
    model = language_kernel.train(pa.array(made[:120]), labels[:120])
    assert model.predict(pa.array(made[120:] + ODD))[0][:80] == labels[120:]


def test_every_window_is_read_once_and_alike():
    rng = np.random.default_rng(8)
    texts = [prose(rng, n) for n in (0, 3, 12, 13, 48, 49, 85, 300)]
    read = toxicity.read_words(next(toxicity.text_slices(pa.array(texts))))
    rows, owner, count = toxicity.blocks(read)
    seen = [(o, tuple(row[i : i + toxicity.WINDOW])) for row, o, n in zip(rows, owner, count, strict=True) for i in range(n)]
    expected = []
    for i in range(len(texts)):
        words = read.words[read.bounds[i] : read.bounds[i + 1]].tolist()
        words += [len(read.own)] * (toxicity.WINDOW - len(words))
        expected += [(i, tuple(words[k : k + toxicity.WINDOW])) for k in range(len(words) - toxicity.WINDOW + 1)]
    assert seen == expected


def test_gradients_follow_the_logits():
    rng = np.random.default_rng(9)
    weights = {k: v.astype(float) for k, v in new_weights(4, 3, rng).items()}
    vectors, words, start = rng.normal(size=(20, 4)), rng.integers(0, 20, (5, 9)), np.array([0, 1, 2, 5, 3])

    def total():
        logits, kept = forward(weights, gate_inputs(weights, vectors), words, 4, keep=True)
        return logits[start, np.arange(5)].sum(), kept

    slopes = gradients(weights, vectors, words, total()[1], start, 4, np.ones(5))
    for name, values in weights.items():
        at = tuple(rng.integers(0, n) for n in values.shape)
        before = values[at]
        values[at] = before + 0.05
        up = total()[0]
        values[at] = before - 0.05
        down = total()[0]
        values[at] = before
        assert slopes[name][at] == pytest.approx((up - down) / 0.1, rel=0.05, abs=0.01), name


def test_shards_are_dealt_exactly_from_billions_of_rows():
    rows = np.array([1_500_000_000, 400_000_000, 100_000_001])
    counts = communication_matrix(rows, 8, seed=1)
    assert counts.sum(axis=1).tolist() == rows.tolist()
    assert counts.sum(axis=0).max() - counts.sum(axis=0).min() == 1
    rng = np.random.default_rng(2)
    drawn = np.array([hypergeometric(rng, 30, 50, 20) for _ in range(4000)])
    assert drawn.mean() == pytest.approx(7.5, abs=0.15) and drawn.var() == pytest.approx(20 * 0.375 * 0.625 * 60 / 79, rel=0.1)
    assert [hypergeometric(rng, *x) for x in ((0, 5, 3), (5, 0, 3), (4, 4, 8), (4, 4, 0))] == [0, 3, 4, 0]


def test_mix_keeps_columns_named_like_its_own(docs):
    names = ["key", "docs", "passes", "cut_range", "cut", "rest", "range"]
    clashing = docs.select("doc_id", "text", "source", *(F.lit(i).alias(n) for i, n in enumerate(names)))
    plain = {(r.doc_id, r.copies) for r in mix_sources(docs).collect()}
    rows = mix_sources(clashing).collect()
    assert {(r.doc_id, r.copies) for r in rows} == plain
    assert all([r[n] for n in names] == list(range(len(names))) for r in rows)


def test_blocks_of_large_documents_hold_fewer(docs, monkeypatch):
    expected = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs, 4, (85, 100)).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 512)
    assert {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs, 4, (85, 100)).collect()} == expected
