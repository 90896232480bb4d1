"""Whole jobs over the tables of a training corpus, each taking ``(spark, data_dir)``.

Tokenizer files are read from ``tokenizer_dir``, by default the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.llm.alignment import aligned_tokens
from pressbox.llm.collocations import collocations
from pressbox.llm.embeddings import embedding_links
from pressbox.llm.packing import pack_documents
from pressbox.llm.piece_lattice import encode_pieces
from pressbox.llm.preference import ACCEPTED, quality_scores
from pressbox.llm.quality_rules import quality_rules, trusted_documents
from pressbox.llm.sampling import id_remainder, known_labels, labelled_documents
from pressbox.llm.shards import balanced_shards
from pressbox.llm.simhash import simhash_components
from pressbox.llm.token_counts import token_counts
from pressbox.llm.toxicity import ToxicityModel, toxicity_scores
from pressbox.llm.wrappers import main_texts
from pressbox.sources.tables import read_table

#: Most labelled documents that a classifier is fitted on.
FIT_LIMIT = 10_000

#: The id that ends each packed document.
END_ID = 2


def _tokenizer(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts(read_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "byte_bpe_50k.json"), 512)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in windows of 4,096 tokens, with a checksum in place of their ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "word_bpe_49k.json"), END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.95."""
    return embedding_links(read_table(spark, data_dir, "embeddings"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface measures, likelihood ratio and verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules(docs, trusted_documents(docs, read_table(spark, data_dir, "labels")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_components(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sixteen contiguous shards of nearly equal size."""
    placed = balanced_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_pieces(read_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "piece_bpe_32k.model"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is never learned from (``held_out``)."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel(labelled_documents(docs, read_table(spark, data_dir, "labels"), "toxic", FIT_LIMIT, 5, 0))
    return toxicity_scores(docs, model).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is never learned from (``held_out``)."""
    docs = read_table(spark, data_dir, "documents")
    return quality_scores(docs, known_labels(read_table(spark, data_dir, "labels"), "quality", 4, 2)).select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in every document, with a digest in place of the groups."""
    found = aligned_tokens(read_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir, "byte_bpe_50k.json"),
                           _tokenizer(tokenizer_dir, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return main_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of each language."""
    return collocations(read_table(spark, data_dir, "documents"))
