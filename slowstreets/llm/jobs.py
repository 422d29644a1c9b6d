"""Jobs over the stored tables: each reads a folder of Parquet tables and returns its result.

Token jobs take their tokenizer file from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import checkpoint_root
from . import (conversation_trie, cover_tree, grammar, labelled, language_model, ngram_join, packing, phrase_index, quality,
               sharding, text_register, token_counts, toxicity, whitening)

END_ID = 2
SEQUENCE_IDS = 1024
SHARDS = 24


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def compressed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Store all texts as grammar-compressed token ids and describe each document as read back."""
    path = f"{checkpoint_root(spark).rstrip('/')}/token_ids/{uuid.uuid4().hex}"
    grammar.write_ids(documents(spark, folder), path, tokenizer_file(), END_ID)
    return grammar.read_ids(spark.read.parquet(path)).drop("ids")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all texts into training sequences of at most 1024 token ids."""
    return packing.pack(packing.cut_documents(documents(spark, folder), tokenizer_file(), END_ID, SEQUENCE_IDS), SEQUENCE_IDS)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Connect documents that share at least 90% of their three-word n-grams."""
    return ngram_join.similar_documents(documents(spark, folder), width=3, share=(90, 100))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 24 shards with equal row counts, equal texts together."""
    return sharding.shard_evenly(documents(spark, folder), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all texts with a model fitted on the labelled ones."""
    return quality.quality_scores(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of all texts with dictionaries trained on the labelled ones."""
    return toxicity.toxicity_scores(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of ten words or more that documents share with benchmark items."""
    return phrase_index.benchmark_overlap(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of all texts under a unigram model of a public vocabulary."""
    return token_counts.token_counts(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 highest inner products for every vector whose id is divisible by 20."""
    return cover_tree.highest_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all texts with a language model of those outside the held-out fold."""
    kept_back = labelled.held_out(7, 2)
    return language_model.language_model_scores(documents(spark, folder), ~kept_back).select("doc_id", kept_back.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Describe every shared beginning of the conversations, and what storing it once saves."""
    return conversation_trie.conversation_trie(spark.read.parquet(f"{folder}/conversations.parquet"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Bring all vectors to their 16 leading components, each with a variance of one."""
    return whitening.whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts, by a register that starts empty."""
    state = f"{checkpoint_root(spark).rstrip('/')}/text_register/{uuid.uuid4().hex}"
    return text_register.exact_copies(spark, f"{folder}/documents.parquet", state)
