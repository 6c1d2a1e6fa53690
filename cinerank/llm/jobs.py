"""Corpus jobs: each reads tables from a data folder and returns one result.

``tokenizer_dir`` is the folder of the tokenizer files; by default the
environment variable ``TOKENIZER_DIR`` names it.  Rows held out from learning
are chosen by the CRC-32 checksum of their id, so the split never changes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import (classifier, codebooks, decontaminate, lattice, packing, polytope, rules, similar,
                          substrings, tokens, toxicity)
from cinerank.llm.words import read_documents

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_json(tokenizer_dir: str | None = None, name: str = TOKENIZER) -> str:
    """Content of a tokenizer file; only the driver needs to reach it."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(folds: int, fold: int) -> str:
    return f"crc32(cast(cast(doc_id as string) as binary)) % {folds} = {fold}"


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return tokens.count_tokens(read_documents(spark, data_dir), tokenizer_json())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in training sequences, with a checksum of each piece's token ids."""
    pieces = packing.pack(read_documents(spark, data_dir), tokenizer_json())
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(*[checksum if name == "ids" else name for name in pieces.columns])


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    return lattice.score_documents(read_documents(spark, data_dir), tokenizer_json(), held_out(10, 0))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar.similar_groups(read_documents(spark, data_dir), size=3, percent=90)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, re-parameterised ones included."""
    return decontaminate.benchmark_matches(read_documents(spark, data_dir),
                                           read_documents(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-first quality rules: statistics and verdict of every document."""
    return rules.judge(read_documents(spark, data_dir)).drop("cleaned_text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    return toxicity.score_toxicity(read_documents(spark, data_dir),
                                   read_documents(spark, data_dir, "labels"), held_out(3, 1))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out."""
    return classifier.score_quality(read_documents(spark, data_dir),
                                    read_documents(spark, data_dir, "labels"), held_out(4, 2))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words every document loses to earlier documents, and a digest of the rest."""
    return substrings.removal_digest(read_documents(spark, data_dir), length=50)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embedding vectors that point almost the same way."""
    return polytope.near_vectors(read_documents(spark, data_dir, "embeddings"), cosine=0.95)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embedding vectors, with their errors and the codebooks' digest."""
    return codebooks.coded_vectors(read_documents(spark, data_dir, "embeddings"))
