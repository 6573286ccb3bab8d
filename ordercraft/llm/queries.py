"""The corpus operators with production parameters over ``<folder>/<table>.parquet``,
each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm import divergence_rules, exact_dedup, license_scan, mixing, ngram_quality, packing, passage_dedup, simhash_dedup, suffix_dedup, url_filter

#: Hosts and paths that are allowed or blocked whatever else their URLs say.
URL_RULES = (
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"),
)
#: Parts of host names that stand for gambling, adult sites, sham pharmacies, spam and trackers.
UNWANTED_HOSTS = (
    "adult", "ads", "adserver", "bet", "bets", "betting", "casino", "escort", "gambling", "payday", "pharmacy", "pills",
    "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "warez", "xxx",
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stays for its text."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_scan.find_licenses(_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its rule counts and the filter's verdict."""
    return divergence_rules.quality_rules(_table(spark, folder, "documents"))


def ngram_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its perplexity and the verdict."""
    return ngram_quality.ngram_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return simhash_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, radius=4)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"), weights=(3, 1, 2), budget_share=1.5, max_repeats=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "times")


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of 100 bytes that occur earlier."""
    found = suffix_dedup.remove_repeated_bytes(_table(spark, folder, "documents"), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without 13-word passages of earlier documents."""
    found = passage_dedup.remove_repeated_passages(_table(spark, folder, "documents"), length=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the verdict on its URL and the rule that decided it."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES, UNWANTED_HOSTS)
