"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage is a function of (spark, docs, tables_dir). Its result is written to the cluster's shared folder and read
again as the next stage's ``docs``. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.llm.exact import drop_copies
from almanac.llm.language import keep_identified
from almanac.llm.mixing import mix_documents
from almanac.llm.packing import pack_documents
from almanac.llm.simhash import drop_near_copies
from almanac.llm.texts import read_documents, stored
from almanac.llm.tokens import tokenizer_file


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language can't be told and fills in missing languages."""
    return keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, keeps the newest."""
    return drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents whose fingerprints are linked, keeps the oldest."""
    return drop_near_copies(docs, shingle_words=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and thins out documents until every source has its target share of the words."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes the documents and places their pieces in training sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file(), end_id=2, capacity=1024)


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the placed pieces."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
