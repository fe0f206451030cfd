"""Queries that apply the text operators to the tables of a corpus folder.

Each takes (spark, folder); the folder holds documents, labels and pages as Parquet. Tokenizer files are read from the
folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tracelake.llm import exact_dedup, language, packing, page_text, personal_data, pieces, shingle_join, simhash, toxicity
from tracelake.llm.common import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score(docs, toxicity.train(docs, read_table(spark, folder, "labels")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every web page."""
    return page_text.extract(read_table(spark, folder, "pages"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of every document, encoded with the merge-type vocabulary and decoded again."""
    return pieces.encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"),
                                    with_ids=False)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    return language.predict(docs, language.train(docs))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and which of them stays."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: fingerprints over four words, up to four differing bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), words=4, radius=4).drop("text_key")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 4,096 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with the words that disclose it."""
    return personal_data.report(personal_data.find(read_table(spark, folder, "documents")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by shared word triples: at least nine tenths of all that either text has."""
    return shingle_join.similar_groups(read_table(spark, folder, "documents"), words=3, percent=90)
