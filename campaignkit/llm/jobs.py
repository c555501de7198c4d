"""Jobs over a folder of tables: each applies one operator to its whole table.

Every job takes the session and the folder, and returns one row per document,
piece, vector match or conversation.  Vocabulary files come from the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from campaignkit.llm import (
    language,
    main_text,
    neighbours,
    packing,
    personal_data,
    pieces,
    secret_scan,
    sharding,
    simhash,
    token_alignment,
)


def vocabulary(name: str) -> str:
    """The path of a public vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents tokenized, cut and packed into sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, folder), vocabulary("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, among all."""
    return neighbours.neighbour_report(spark.read.parquet(f"{folder}/embeddings.parquet"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.personal_data_report(_documents(spark, folder))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in every document."""
    return secret_scan.secret_report(_documents(spark, folder))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return pieces.piece_report(_documents(spark, folder), vocabulary("piece_bpe_32k.model"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 40 shards of nearly equal size."""
    return sharding.shard_documents(_documents(spark, folder))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones not held out."""
    return language.language_report(_documents(spark, folder))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, folder))


def extract_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut every document."""
    return token_alignment.align_tokenizers(
        _documents(spark, folder), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
