"""Each operator applied to a folder of tables, as functions of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import (collocations, decontamination, exact_dedup, language_id, license_scan, ngram_filter, secret_scan,
                           simhash_dedup, source_mixing, substring_dedup, warc_archive, whitening)
from ordermill.llm.shared import table
from ordermill.session import fresh_dir


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every web page from text, markup, host and address suffix; profiles are learned
    from labelled documents."""
    profiles = language_id.learn_profiles(table(spark, base_dir, "documents"))
    html, host = F.col("html"), language_id.host_of(F.col("url"))
    return language_id.identify(
        table(spark, base_dir, "pages"), profiles, "page_id", language_id.visible_text(html), language_id.declared_language(html),
        host, F.substring_index(host, ".", -1)).withColumnRenamed("id", "page_id")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark text in every document; contaminated from 5% of the words on."""
    found = decontamination.contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs = table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = ngram_filter.train(docs.where(~held_out))
    scores = ngram_filter.score_texts(docs, model).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan_licenses(table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and when each document is read so that no source dominates the corpus."""
    return source_mixing.mix_sources(table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with identical text; the newest (largest id) stays."""
    return exact_dedup.exact_copies(table(spark, base_dir, "documents"), keep="largest").withColumnRenamed("id", "doc_id")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page as WARC, then read the archives back."""
    folder = fresh_dir(spark, "warc")
    warc_archive.write_archive(table(spark, base_dir, "pages"), folder)
    return warc_archive.read_archive(spark, folder, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose SimHash fingerprints are linked by steps of at most 4 bits."""
    found = simhash_dedup.near_duplicates(table(spark, base_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without passages of 50 words that an earlier document holds."""
    found = substring_dedup.remove_repeated_passages(table(spark, base_dir, "documents"), passage_words=50)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates of every embedding along the four directions of largest variance, scaled to unit variance."""
    return whitening.whiten(table(spark, base_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts of the three commonest kinds, and where each one stands."""
    found = secret_scan.find_secrets(table(spark, base_dir, "documents"))
    kinds = ["assign", "access", "hex"]
    of_kinds = lambda *names: F.filter("spans", lambda s: s["kind"].isin(*names))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(F.col("id").alias("doc_id"), *[F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds],
                        F.sha2(written(of_kinds(*kinds)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of two or three words that hold together best, per language."""
    return collocations.collocations(table(spark, base_dir, "documents"))
