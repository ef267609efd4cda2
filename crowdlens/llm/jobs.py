"""One job per operation, each taking a session and a data folder and working on its whole tables.

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars) and
``labels.parquet`` (doc_id, quality, toxic).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm import byte_bpe, fingerprints, importance, mixing, near_duplicates, personal_data, quality_classifier, quality_rules, repeated_bytes, repeated_passages, sharding, token_counts

#: Longest text, in tokens, that fits a model's context.
CONTEXT_TOKENS = 1024
SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined(values: Column) -> Column:
    return F.array_join(values.cast("array<string>"), ",")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, chance of being good and verdict for every document."""
    docs = _table(spark, data_dir, "documents")
    model = quality_rules.fit_quality(docs, _table(spark, data_dir, "labels"))
    return quality_rules.apply_quality_rules(docs.select("doc_id", "text"), model).drop("text")


def token_id_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = byte_bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    digests = F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(_joined(F.col("token_ids")), 256).alias("ids_sha256")
    return byte_bpe.decode(ids, ranks).select("doc_id", *digests, F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document by its id into 8 equal shards, and tell where it would be with a ninth."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(F.col("doc_id"), [1] * SHARDS).alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), [1] * (SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.number_slots(docs, "shard", "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of each group stays."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, whether it exceeds the context, and how much of it fits."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), CONTEXT_TOKENS)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"), "chars_within_limit")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by target weights takes from every document, in the order of the mix."""
    plan = mixing.schedule(_table(spark, data_dir, "documents"))
    return plan.orderBy(F.col("finish").asc_nulls_last(), "doc_id").select("doc_id", "size", "source_size", "target", "taken", "source", "finish")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The co-trained classifiers' chance that each document is good, and whether it stays."""
    docs = _table(spark, data_dir, "documents")
    views = quality_classifier.fit_views(docs, _table(spark, data_dir, "labels"))
    scored = quality_classifier.score_quality(docs.select("doc_id", "text", "lang", "source"), views)
    return scored.select("doc_id", "quality", (F.col("quality") >= quality_classifier.MIN_QUALITY).alias("kept"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts per kind, and all spans."""
    found = personal_data.find_spans(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.FORM_KINDS))
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.FORM_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.fingerprint_edits(_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of what is left."""
    left = repeated_passages.remove_repeats(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and score of every document by how much it looks like the benchmark, and the rank of those drawn."""
    return importance.draw(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_bytes_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document repeat earlier text, and a digest of the bytes left."""
    left = repeated_bytes.remove_repeats(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
