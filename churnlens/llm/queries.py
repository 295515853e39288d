"""Corpus operators applied to the tables stored as ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (embedding_neighbours, importance, language_id, ngram_join, personal_data, quality_rules,
                           sentencepiece_codec, source_mix, token_trees, toxicity, weak_labels)
from churnlens.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.learn_languages(documents.filter("not held_out"))
    found = language_id.identify_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of all words, with sources weighted 3, 1, 2 in turn, takes from each document."""
    return source_mix.mixed_documents(read_table(spark, data_dir, "documents"))


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document before and after masking its personal data."""
    def edits(text):
        done, found = 0, []
        for start, end, kind in sorted((a, b, k) for k, a, b in personal_data.pattern_spans(text)):
            if start >= done:
                found.append((start, end, f"<{personal_data.KINDS[kind]}>"))
                done = end
        return found

    return token_trees.count_tokens(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), edits)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again to check them."""
    return sentencepiece_codec.encode_documents(read_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 75% of their five-word shingles."""
    return ngram_join.similar_documents(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card and phone numbers."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine similarity of 0.9 or more."""
    return embedding_neighbours.near_vectors(read_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from overlapping heuristics."""
    return weak_labels.score_quality(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measurements of every document and the verdict of the current policy."""
    return quality_rules.judged_documents(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    found = toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, labels))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
