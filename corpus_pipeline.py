"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on every document its
predecessor kept: weak documents go, one document of each group of near copies
stays, secrets are masked, documents are taken as often as the target mixture
asks, and the rest is packed.  ``sf_dir`` holds the tables ``documents`` and
``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import jaccard, mixing, packing, quality, secrets
from marquee.session import materialize, table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jaccard.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.mask_secrets(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.take_mixture(docs, mixing.label_domains(spark.read.parquet(table_path(sf_dir, "labels"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what a stage keeps is written before the next begins."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES) - 1:
            docs = materialize(docs, "corpus-" + name.replace(" ", "-"))
    return docs
