"""Prepares a corpus for training a language model, stage by stage.

Each stage is a function of (spark, docs, folder): it gets the documents that the stage
before kept and returns those it keeps, with the same columns.  The last one returns the
places of the documents' tokens in training sequences instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm import exact_dedup, mixing, ngram_quality, packing, simhash_dedup
from ordercraft.llm.queries import tokenizer_file
from ordercraft.llm.tables import without
from ordercraft.session import stage_table


def keep_probable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the n-gram model finds unlike trusted text."""
    return ngram_quality.drop_improbable(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    groups = simhash_dedup.near_duplicates(docs, shingle_words=4, radius=4)
    return without(docs, stage_table(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id"), "near-copies"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents of all sources by weight; one taken twice is there twice."""
    return mixing.take_mix(mixing.mix_sources(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the documents' tokens in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_probable),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again, so a lost
    executor repeats one stage at most."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
