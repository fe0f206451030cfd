"""Corpus preparation in stages: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes it as Parquet to the shared checkpoint
folder and reads it back as the next stage's documents. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tracelake.llm import exact_dedup, language, packing, personal_data, simhash
from tracelake.llm.queries import tokenizer_file
from tracelake.session import checkpoint_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language is found."""
    return language.keep_identified(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of several documents with the same text."""
    return exact_dedup.keep_one(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one(docs, words=4, radius=4)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and the words that disclose it, in every text."""
    return personal_data.sanitise(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_fingerprints),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, place = spark.read.parquet(f"{folder}/documents.parquet"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
