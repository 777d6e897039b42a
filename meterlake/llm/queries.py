"""Jobs over the corpus tables: each applies one operator to its whole table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import (
    bit_sliced,
    decontamination,
    embedding_quality,
    importance,
    mixing,
    personal_data,
    quality_rules,
    repeated_passages,
    simhash_dedup,
    toxicity,
    url_filter,
    warc,
)
from meterlake.session import new_run_folder

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of the kinds with a fixed form, and all spans."""
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    found = personal_data.find_personal_data(_table(spark, sf_dir, "documents"))
    base = F.filter("found", lambda s: s["kind"] < personal_data.BASE_KINDS)
    counts = [personal_data.count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS[: personal_data.BASE_KINDS]]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule or template."""
    return url_filter.judge_urls(_table(spark, sf_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, by subword embeddings learned from the labels."""
    return embedding_quality.score_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page as a WARC record, read the archives back and describe each record."""
    archives = warc.write_archives(_table(spark, sf_dir, "pages"), new_run_folder(spark, "warc"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of each document, by its source's target."""
    return mixing.mix_sources(_table(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return decontamination.find_benchmark_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by its worst window of words."""
    return toxicity.score_toxicity(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return quality_rules.apply_quality_rules(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=3)


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document an earlier one already holds, and the digest of the rest."""
    cleaned = repeated_passages.remove_repeated_passages(_table(spark, sf_dir, "documents"), passage_words=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark, and the twentieth part drawn by it."""
    return importance.resample(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    return bit_sliced.nearest(_table(spark, sf_dir, "embeddings"), every=50)
