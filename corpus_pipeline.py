"""Prepare a training corpus: filter by quality, remove copies, mask personal data, pack into sequences.

Each stage takes the session, the documents its predecessor kept and the folder
of source tables, and returns a DataFrame. ``run`` writes every stage's result
to the shared checkpoint folder and hands the written table on, so a lost
executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.llm import exact_dedup, packing, personal_data, quality, simhash
from sillon.llm.tokens import tokenizer_file
from sillon.sources.storage import WorkTables


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labelled ones, rejects."""
    model = quality.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.accepted(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id."""
    return exact_dedup.without_copies(docs, WorkTables(spark, "exact-dedup"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the least id."""
    return simhash.without_near_duplicates(docs, WorkTables(spark, "simhash"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = personal_data.without_personal_data(docs, WorkTables(spark, "personal-data"))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, placed in fixed-length training sequences."""
    return packing.packed_tokens(docs, WorkTables(spark, "packing"), tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces with their token ids."""
    work = WorkTables(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
