"""From raw documents to token ids: the stages of a training corpus.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that it keeps, with
the same columns; the last one returns token ids. Every result is written as Parquet and read
back before the next stage, so a stage never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab.llm import bpe, mixing, near_texts, privacy, quality, queries
from rosterlab.llm.storage import written


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    machine = queries.fitted_quality(spark, base_dir, docs)
    scored = quality.score(docs, machine, metadata=queries.METADATA, out="_score")
    return scored.filter(F.col("_score") >= queries.QUALITY_THRESHOLD).drop("_score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document of the smallest id in every group of near copies."""
    kept = near_texts.similar_texts(docs).filter("doc_id = class_id").select("doc_id")
    with_id = docs.join(kept, "doc_id").dropDuplicates(["doc_id"]).select(docs.columns)
    return with_id.union(docs.filter("doc_id is null"))


def hide_private_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data and credentials by pseudonyms."""
    return privacy.replace_private(docs, queries.pseudonym_key(), count=None)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Select and repeat documents to the target weights of their sources."""
    return mixing.mix(docs, queries.source_levels(), queries.MIX_WEIGHTS, epoch=None)


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace texts by their token ids."""
    return bpe.encode(docs, queries.vocabulary()).drop("text")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("private data", hide_private_data),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``base_dir``."""
    docs = queries.table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, base_dir))
    return docs
