"""Prepare a text corpus for training: five stages, each on what the last kept.

Documents whose language can't be told go; one document of each group of near
copies stays; secrets are blanked out; sources are mixed by temperature; the
rest is encoded into tokens.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from headway.llm import language, mixing, near_copies, secrets, tokens
from headway.session import checkpoint_root

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def tell_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts of no language (null, or without letters); label the others
    that have no label."""
    found = language.identify_languages(docs.select(*COLUMNS), language.learn_languages(docs))
    return (found.filter(F.col("lang_pred") != language.UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near copies, and one of equal rows."""
    kept = near_copies.near_copies(docs).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(*COLUMNS).join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    again = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("source", "lang"))
    return rows.withColumn("again", again).filter("again = 1 or doc_id is null").select(*COLUMNS)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts that hold any."""
    ledger = f"{checkpoint_root(spark)}/secret-ledger/{uuid.uuid4().hex}"
    text = F.when(F.size("secret_spans") > 0, secrets.redact(F.col("text"))).otherwise(F.col("text"))
    return (secrets.with_secrets(docs.select(*COLUMNS), ledger).withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, each document at most twice."""
    return mixing.mix(docs.select(*COLUMNS), max_repeats=2.0).select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return tokens.encode(docs.select("doc_id", "source", "lang", "text"), ranks).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")).drop("text")


STAGES = [
    ("language", tell_language),
    ("near copies", drop_near_copies),
    ("secrets", blank_secrets),
    ("mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    target = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{place}")
        docs = spark.read.parquet(f"{target}/{place}")
    return docs
