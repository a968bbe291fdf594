"""Jobs over a folder of Parquet tables: documents, benchmark, pages, labels and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundleflat.llm import (
    byte_bpe,
    decontamination,
    embedding_dedup,
    html_extraction,
    lm_scoring,
    merkle_manifest,
    phrase_mining,
    sharding,
    simhash_dedup,
    toxicity,
    url_filter,
    warc,
)

# Which addresses a crawl takes and which it leaves, before any learned judgement.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    return decontamination.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return sharding.shard_documents(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document."""
    return byte_bpe.token_report(table(spark, folder, "documents"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all vectors."""
    return embedding_dedup.link_vectors(table(spark, folder, "embeddings"))


def near_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash_dedup.group_near_documents(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as the archives written from all pages hold it."""
    return warc.archive_round_trip(spark, table(spark, folder, "pages")).drop("payload", "url")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    return toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_extraction.extract_text(table(spark, folder, "pages"))


def manifest_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof against the manifest, for copies of which a fifth has lost its capitals."""
    return merkle_manifest.verify_documents(table(spark, folder, "documents"), merkle_manifest.tampered_text())


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of every language."""
    return phrase_mining.top_phrases(table(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a model that has not seen a seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return lm_scoring.score_documents(table(spark, folder, "documents"), held_out)
