"""Corpus jobs over the tables in ``base_dir``, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from . import (inner_product, learned_neighbours, license_scan, line_quality, line_runs, mixing,
               pattern_packing, range_graph, similarity_join, suffix_repeats, token_alignment,
               token_matrices)

# Weights that are dealt to the sources in turn, by name.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names, by default the one training uses."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    return mixing.mixed_documents(read_table(spark, base_dir, "documents"), SOURCE_WEIGHTS)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return pattern_packing.packed_pieces(read_table(spark, base_dir, "documents"), tokenizer_path())


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return inner_product.top_inner_products(read_table(spark, base_dir, "embeddings"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    return line_quality.scored_documents(read_table(spark, base_dir, "documents"),
                                         read_table(spark, base_dir, "labels"))


def passages_seen_again(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once in the corpus."""
    return suffix_repeats.repeated_passages(read_table(spark, base_dir, "documents"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word sequences."""
    return similarity_join.similar_groups(read_table(spark, base_dir, "documents"))


def close_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """About the ten nearest embeddings of every hundredth one."""
    return learned_neighbours.nearest_neighbours(read_table(spark, base_dir, "embeddings"))


def training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids."""
    return token_matrices.token_matrices(read_table(spark, base_dir, "documents"), tokenizer_path())


def texts_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the runs of lines that stood in earlier ones."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return line_runs.without_repeated_lines(docs)


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where documents state a public licence."""
    return license_scan.license_notices(read_table(spark, base_dir, "documents"))


def tokenizer_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of the byte-level and of the piece vocabulary meet in each document."""
    return token_alignment.token_alignments(
        read_table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
        tokenizer_path("piece_bpe_32k.model"))


def near_equal_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings of the same label that point almost the same way."""
    return range_graph.near_duplicates(read_table(spark, base_dir, "embeddings"))
