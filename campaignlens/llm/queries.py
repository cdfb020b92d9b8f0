"""The text operators applied to the tables of a data folder.

Every function takes (spark, data_dir) and returns a DataFrame over the whole
table: small result columns and digests instead of the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm import byte_pair, centroids
from campaignlens.llm import license_scan as license_model
from campaignlens.llm import line_dedup as lines
from campaignlens.llm import mixing
from campaignlens.llm import page_text
from campaignlens.llm import quality_rules as quality
from campaignlens.llm import shingle_join, vector_join, whitening
from campaignlens.llm.text import split_words
from campaignlens.session import materialize


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents labelled as good text without toxic passages."""
    return read(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, against references from labelled good documents."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    references = quality.fit_references(
        read(spark, data_dir, "documents"), good_documents(spark, data_dir))
    return quality.measure_quality(documents, references).drop("text", "lang")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and a digest of the text left without shared lines."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_shared_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def byte_pair_encoding(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; the default is the folder named by TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = byte_pair.Vocabulary.read(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    encoded = byte_pair.encode_texts(read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    tokens = encoded.select("doc_id", "ids")
    return byte_pair.decode_ids(tokens, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_main_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size and component of every document, linked at 80 percent of common five-word shingles."""
    return shingle_join.near_duplicates(read(spark, data_dir, "documents").select("doc_id", "text"))


#: Target shares of the languages in a training mix.
MIX = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language domain of the documents labelled as good text."""
    return read(spark, data_dir, "documents").select("doc_id", F.col("lang").alias("domain")).join(
        good_documents(spark, data_dir), "doc_id", "left_semi")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain posteriors and rate of every document, so that expected words match the target mix.

    With fewer than two labelled domains there is nothing to mix: every rate is 1.
    """
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    domains = mixing.fit_domains(documents, labelled_domains(spark, data_dir))
    if domains is None:
        return documents.select("doc_id", F.size(split_words(F.col("text"))).cast("long").alias("n_words"),
                                F.lit(1.0).alias("rate"))
    measured = materialize(mixing.domain_posteriors(documents, domains).drop("text"), "posteriors")
    steps = mixing.fit_rates(measured, domains.names, MIX)
    return measured.select("doc_id", "n_words", *[F.get("posterior", F.lit(i)).alias(f"share_{name}")
                                                  for i, name in enumerate(domains.names)],
                           mixing.rate(F.col("posterior"), steps, 0.0).alias("rate"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9 or more."""
    return vector_join.near_vectors(read(spark, data_dir, "embeddings"))


def centroid_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding after ten rounds over eight centroids."""
    return centroids.cluster_vectors(read(spark, data_dir, "embeddings"))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading components of every embedding, scaled to unit variance."""
    return whitening.whiten_vectors(read(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families that every document names."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return license_model.scan_licenses(documents, license_model.fit_licenses(documents)).drop("text")
