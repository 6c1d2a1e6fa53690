"""The corpus pipeline: from raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, passages
that an earlier document holds are cut, documents with benchmark questions go,
and what is left is packed.  Every stage is written as Parquet and read again
by the next one, so a lost executor never costs more than one stage.

All stages take rows as they come: a null or empty text is a document without
words, which no stage but packing changes; a row without ``doc_id`` is never
removed; columns beyond those of the documents table pass through; an empty
table stays empty.  A row that occurs twice is kept once.
"""

from pyspark.sql import DataFrame, SparkSession

from cinerank.llm import decontaminate, packing, similar, substrings, toxicity
from cinerank.llm.jobs import tokenizer_json
from cinerank.llm.words import read_documents, settle, without_ids


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents the toxicity lexicon rejects go; those without an id stay."""
    scores = toxicity.score_toxicity(docs, read_documents(spark, sf_dir, "labels"))
    return without_ids(docs, scores.where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones stays: the one with the smallest id.

    Rows that share an id and their text are one document.  Texts without words
    resemble nothing.
    """
    groups = settle(similar.similar_groups(docs, size=5, percent=80), "groups")
    kept = without_ids(docs, groups.where("component_id < doc_id"))
    again = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    repeated = kept.join(again.select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    return without_ids(kept, again).unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of fifty words and more that an earlier document holds are cut; no row goes."""
    return substrings.without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark question go; questions under eight words remove nothing."""
    return decontaminate.without_benchmark(docs, read_documents(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as training sequences, each source in its share.

    An empty document still takes the place of its closing token.
    """
    return packing.pack(docs, tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
