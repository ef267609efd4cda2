"""From raw documents to token ids for training, in five stages.

Each stage is a function of (spark, docs, data folder) whose result is written as Parquet and
read again as the next one's documents.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm import byte_bpe, mixing, near_duplicates, personal_data, quality_classifier
from crowdlens.llm.jobs import tokenizer_file
from crowdlens.llm.shared import sendable, stored

#: Near duplicates share 80% of their runs of so many words.
SHINGLE_WORDS = 5

#: Words whose token ids each Python worker keeps: fewer than by default, since the earlier stages' memory is still held.
REMEMBERED_WORDS = 120_000


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with texts that a stage has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the co-trained quality classifiers reject; a null text is judged as an empty one."""
    views = quality_classifier.fit_views(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = quality_classifier.score_quality(docs, views, "__quality")
    return scored.filter(F.col("__quality") >= quality_classifier.MIN_QUALITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates.

    Rows that share an id are one document, so one of them stays; rows with a null id and texts
    without words all stay.
    """
    groups = near_duplicates.near_duplicates(docs, SHINGLE_WORDS)
    dropped = stored(groups.filter("not kept").select("doc_id"), "dropped-ids")
    left = docs.join(sendable(dropped), "doc_id", "left_anti")
    repeated = stored(docs.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    once = left.join(sendable(repeated), "doc_id").dropDuplicates(["doc_id"])
    return left.join(sendable(repeated), "doc_id", "left_anti").unionByName(once).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; null and empty texts stay as they are."""
    return _measured(personal_data.mask_spans(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights by whole documents, repeating those of small ones up to three times.

    A null source is one of its own.  Documents without words or with a null id are left out.
    """
    return _measured(mixing.mix(docs, whole=True))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts, and decode them again to tell that nothing is lost; a null or empty text has no tokens."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(docs.select("doc_id", "source", "text"), ranks, remembered=REMEMBERED_WORDS, intact="intact")
    return encoded.select("doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "intact")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir.rstrip("/")), name.replace(" ", "-"))
    return docs
