"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before has kept, and
the folder of the source tables. Its result is written and read again before
the next stage begins, so a stage never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.compression_bands import passing_documents
from strata.llm.frames import stored
from strata.llm.near_duplicates import one_of_each_group
from strata.llm.queries import documents, tokenizer_file, toxicity_model
from strata.llm.sequence_packing import pack_documents
from strata.llm.source_mix import mixed_documents
from strata.llm.toxicity import inoffensive_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity network rejects."""
    return inoffensive_documents(docs, toxicity_model(spark, folder))


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail the word rules or compress too well or too badly."""
    return passing_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: five-word shingles, similar from 0.8 on."""
    return one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that the sources meet their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near_duplicates", drop_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
