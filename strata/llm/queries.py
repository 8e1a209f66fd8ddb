"""Ready-to-run queries of (session, folder) over the document tables.

Each applies one operator to the whole table ``documents`` and returns a digest
of what it made.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.compression_bands import add_quality
from strata.llm.frames import shared_folder
from strata.llm.language_kernel import add_language, fit_languages
from strata.llm.license_scan import add_licenses
from strata.llm.near_duplicates import near_duplicate_groups
from strata.llm.near_vectors import near_vector_groups
from strata.llm.sequence_packing import pack_documents
from strata.llm.shards import shuffle_into_shards
from strata.llm.source_mix import mix_sources
from strata.llm.token_records import read_token_records, write_token_records
from strata.llm.toxicity import THRESHOLD, ToxicityModel, add_toxicity, fit_toxicity


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out() -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the verdict of the quality rules for every document."""
    return add_quality(documents(spark, folder).select("doc_id", "text")).drop("text")


def weighted_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    mix = mix_sources(documents(spark, folder).select("doc_id", "text", "source"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def token_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into record files, read them back and tell where each document's ids lie."""
    files = shared_folder(spark, "token-records")
    write_token_records(documents(spark, folder), files, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    records = read_token_records(spark, files)
    return records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def uniform_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document after a uniform shuffle into eight shards of equal row counts."""
    placed = shuffle_into_shards(documents(spark, folder).select("doc_id", "text"), shards=8)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence and offset of every piece of every document, packed to 4096 tokens."""
    pieces = pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), end_id=2)
    columns = ["doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"]
    return pieces.select(*columns)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The licence texts in every document, and the best match's licence."""
    found = add_licenses(documents(spark, folder).select("doc_id", "text"))
    best = F.try_element_at("licenses", F.lit(1))
    return found.select("doc_id", best["license"].alias("license"), best["dice"].alias("dice"), "licenses")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    docs = documents(spark, folder)
    model = fit_languages(docs.where(~held_out()).select("doc_id", "text", "lang"))
    found = add_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel | None:
    """A model learned from the labels of documents that aren't held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return fit_toxicity(documents(spark, folder), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document and whether it counts as toxic."""
    found = add_toxicity(documents(spark, folder).select("doc_id", "text"), toxicity_model(spark, folder))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return found.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document: those whose sets of four-word shingles are 85% equal, directly or through others."""
    return near_duplicate_groups(documents(spark, folder), words=4, least=(85, 100))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every vector: those of its label with a cosine of 0.93 or more, directly or through others."""
    found = near_vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"), least=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
