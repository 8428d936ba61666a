"""The operators of this subpackage applied to the tables of a folder.

Every function takes ``(spark, base_dir)`` and covers the whole tables ``documents``,
``embeddings``, ``labels``, ``conversations`` or ``pages`` under ``base_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab.llm import (
    bpe,
    fill_middle,
    mixing,
    near_texts,
    near_vectors,
    neighbours,
    privacy,
    quality,
    repeats,
    secret_scan,
    whitening,
)
from rosterlab.llm.packaging import share_package

VOCABULARY = "word_bpe_49k.json"
#: A document is of good quality from this score on.
QUALITY_THRESHOLD = 0.3
METADATA = ("n_chars",)
#: Key of the pseudonyms; the environment variable PSEUDONYM_KEY replaces it.
DEFAULT_KEY = "rosterlab"
#: Source groups of the corpus, and the share of tokens that each is to have.
DOMAINS = {
    "crawl": [0],
    "forum": range(1, 7),
    "news": range(7, 13),
    "reference": range(13, 20),
}
LANGUAGES = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
#: Weight of all unlisted or missing sources together, and of all such languages of a domain.
OTHER_WEIGHT = 0.02
MIX_WEIGHTS = {"crawl": 0.4, "forum": 0.15, "news": 0.2, "reference": 0.25, "other": OTHER_WEIGHT}
MIX_WEIGHTS |= {f"{domain}/{lang}": w for domain in [*DOMAINS, "other"] for lang, w in {**LANGUAGES, "other": OTHER_WEIGHT}.items()}


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table, and make sure that tasks find this package."""
    share_package(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def vocabulary(folder: str | None = None) -> str:
    """The tokenizer file in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def pseudonym_key() -> bytes:
    return os.environ.get("PSEUDONYM_KEY", DEFAULT_KEY).encode()


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded: token count and digests of both results."""
    definition = vocabulary()
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, definition).drop("text"), definition)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        bpe.id_digest("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    rows = table(spark, base_dir, "embeddings")
    return neighbours.nearest_vectors(rows, rows.filter("vec_id % 20 = 0"))


def duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, component and keep decision of every embedding."""
    return near_vectors.similar_vectors(table(spark, base_dir, "embeddings"))


def source_levels() -> dict:
    """The levels of the source tree, from the top: domain, language, source."""
    domain = F.lit("other")
    for name, numbers in DOMAINS.items():
        domain = F.when(F.col("source").isin([f"src{n}" for n in numbers]), name).otherwise(domain)
    lang = F.when(F.col("lang").isin([*LANGUAGES]), F.col("lang")).otherwise("other")
    return {"domain": domain, "lang": lang, "source": F.col("source")}


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents selected and repeated to the target weights of their sources."""
    docs = table(spark, base_dir, "documents")
    return mixing.mix(docs, source_levels(), MIX_WEIGHTS)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies of every document: number of links and class."""
    return near_texts.similar_texts(table(spark, base_dir, "documents"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once passages that occur elsewhere are removed."""
    left = repeats.remove_repeats(table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def fitted_quality(spark: SparkSession, base_dir: str, docs: DataFrame) -> quality.FactorisationMachine:
    """The quality classifier, fitted without the held-out fifth of the labels."""
    labels = table(spark, base_dir, "labels").filter(~quality.held_out("doc_id"))
    return quality.fit(docs, labels, "quality", metadata=METADATA)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = table(spark, base_dir, "documents")
    machine = fitted_quality(spark, base_dir, docs)
    scored = quality.score(docs.select("doc_id", "text", *METADATA), machine, metadata=METADATA)
    return scored.select(
        "doc_id",
        quality.held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def private_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal data and credentials under pseudonyms."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return privacy.replace_private(docs, pseudonym_key())


def documents_with_moved_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its cuts, and digests of it and of its source."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return fill_middle.move_middle(docs).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("example", 256).alias("output_sha256"),
        F.sha2(fill_middle.original_text(F.col("example"), F.col("form")), 256).alias("restored_sha256"),
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, one row for each, and the fit's quality."""
    rows = table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    found, fit = whitening.whiten(rows)
    shares, n, error = ([*map(float, fit.explained)], fit.n, fit.identity_error) if fit else ([], 0, 0.0)
    explained = F.array(*map(F.lit, shares)).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("_place", "whitened")).select(
        "vec_id",
        (F.col("_place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("_place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and places of the secrets in every document; the digest covers the three basic kinds."""
    found = secret_scan.find_secrets(table(spark, base_dir, "documents").select("doc_id", "text"))
    basic = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, basic),
        F.sha2(secret_scan.span_list(F.col("secrets"), basic), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
    )
