"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (byte_bpe, divergence, filter_audit, jaccard, main_text, packing, personal_data, quality, substrings,
                        suffixes, token_files, toxicity, vector_pairs)
from strata.session import new_work_dir
from strata.sources.tables import read_table


def repeated_passages_job(spark: SparkSession, base: str) -> DataFrame:
    """Words that each document keeps once passages of 50 words from earlier documents are cut."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return (substrings.remove_repeated_passages(docs)
            .select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256")))


def toxicity_job(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out from training."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return (toxicity.score_documents(docs, read_table(spark, base, "labels"))
            .select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))


def byte_bpe_job(spark: SparkSession, base: str) -> DataFrame:
    """Length and digests of every document's byte-level BPE ids and of the text decoded from them."""
    return byte_bpe.round_trip(read_table(spark, base, "documents"))


def quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_quality(read_table(spark, base, "documents"))


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Group of near-identical documents (nine tenths of their 3-word shingles in common) of every document."""
    return jaccard.near_duplicate_groups(read_table(spark, base, "documents"), n=3, percent=90)


def packing_job(spark: SparkSession, base: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents"))


def token_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as Arrow files of equal-length sequences and read every document's place back."""
    manifest = token_files.write_token_files(read_table(spark, base, "documents"), new_work_dir(spark, "token-files"))
    return token_files.read_token_files(manifest)


def near_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """Links and clusters of embeddings with equal labels and a cosine of 0.93 or more."""
    return vector_pairs.embedding_groups(read_table(spark, base, "embeddings"))


def main_text_job(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(read_table(spark, base, "pages"))


def repeated_bytes_job(spark: SparkSession, base: str) -> DataFrame:
    """Bytes that each document keeps once strings of 100 bytes that start earlier are cut."""
    return suffixes.remove_repeated_bytes(read_table(spark, base, "documents"))


def source_divergence_job(spark: SparkSession, base: str) -> DataFrame:
    """How far the word use of every source lies from each other source and from its language."""
    return divergence.source_divergence(read_table(spark, base, "documents"))


def filter_interaction_job(spark: SparkSession, base: str) -> DataFrame:
    """Effect of five document filters per language, in every order in which they could run."""
    return filter_audit.audit_filters(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts of the basic kinds, and where each find stands."""
    def places(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter(basic, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = F.filter("spans", lambda s: s["basic"])
    counts = [number(kind) for kind in ("email", "ip", "card", "phone")]
    return personal_data.find_personal_data(read_table(spark, base, "documents")).select(
        "doc_id", *counts, F.sha2(places(basic).cast("binary"), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
