"""A training corpus from raw documents: filter, clean, thin out, mix and encode.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes
every result as Parquet and hands it to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm import byte_pair, line_dedup, mixing, quality_rules, queries, shingle_join
from campaignlens.llm.text import unused_names
from campaignlens.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    references = quality_rules.fit_references(docs, queries.good_documents(spark, sf_dir))
    return quality_rules.measure_quality(docs, references).where("kept").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more different texts share; ``n_chars`` follows the text.

    Copies are no boilerplate: what they share stays in at least one of them, and the next stage thins them out.
    """
    cleaned = line_dedup.drop_shared_lines(docs, spare_copies=True)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates.

    Rows are told apart by id and text, so a text never goes because of another one with the same id, and of
    repeated rows one stays.  Documents without words stay, repeated ones once.
    """
    (key,) = unused_names(docs.columns, "key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = materialize(shingle_join.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text")), "near-groups")
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias(key))
    repeated = groups.groupBy(F.col("doc_id").alias(key)).count().where("count > 1").select(key)
    kept = keyed.join(copies, key, "left_anti")
    return kept.join(repeated, key, "left_anti").unionByName(
        kept.join(repeated, key, "left_semi").dropDuplicates([key])).select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the languages reach their target shares; no document is lost."""
    domains = mixing.fit_domains(docs, queries.labelled_domains(spark, sf_dir))
    if domains is None:
        return docs
    measured = materialize(mixing.domain_posteriors(docs.select("text"), domains).drop("text"), "posteriors")
    have = mixing.words_by_domain(measured, len(domains.names), F.lit(1.0))
    shares = [queries.MIX.get(name, 0.0) for name in domains.names]
    # The smallest corpus of the target shares in which every domain keeps all it has.
    total = max((h / s * sum(shares) for h, s in zip(have, shares) if s), default=None)
    steps = mixing.fit_rates(measured, domains.names, queries.MIX, total, least=1.0)
    rated = mixing.domain_posteriors(docs, domains)
    return mixing.repeat_by_rate(rated, mixing.rate(F.col("posterior"), steps, 1.0)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed four bytes a token, checked by decoding them."""
    vocabulary = byte_pair.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_pair.decode_ids(byte_pair.encode_texts(docs, vocabulary), vocabulary)
    return encoded.select(
        "doc_id", "lang", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"))


STAGES = [("quality rules", keep_good_text), ("line dedup", drop_boilerplate), ("near duplicates", keep_one_of_each),
          ("language mix", mix_languages), ("byte pair encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
