"""Reports over a folder of corpus tables: one function per operation, each over its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.llm import (embedding_dedup, exact_dedup, language, licenses, line_dedup, packing, personal_data, pieces,
                        quality, simhash)
from sillon.llm.tokens import tokenizer_file
from sillon.sources.storage import WorkTables


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Documents kept from training: those whose id, as text, has this CRC-32 remainder."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines dropped as repeated across documents, and a hash of what stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    left = line_dedup.without_repeated_lines(docs, WorkTables(spark, "line-dedup"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), WorkTables(spark, "simhash"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: a CRC-32 of its token ids and its place in the fixed-length training sequences."""
    packed = packing.packed_tokens(_table(spark, folder, "documents"), WorkTables(spark, "packing"),
                                   tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the equal document that stays, and how many are equal."""
    found = exact_dedup.exact_copies(_table(spark, folder, "documents"), WorkTables(spark, "exact-dedup"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: a quality score learned from the labelled documents that are not held out."""
    docs = _table(spark, folder, "documents")
    model = quality.learn(docs, _table(spark, folder, "labels").where(~held_out("doc_id", 4, 2)))
    return quality.score(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: personal data by kind and place."""
    found = personal_data.personal_data(_table(spark, folder, "documents"), WorkTables(spark, "personal-data"))

    def written(spans: str) -> Column:
        names = F.array(*map(F.lit, personal_data.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(k: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")

    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(written("base"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language, learned from the labelled documents that are not held out."""
    docs = _table(spark, folder, "documents")
    model = language.learn(docs.where(~held_out("doc_id", 3, 1)))
    return language.predict(docs, model).select(F.col("id").alias("doc_id"), held_out("id", 3, 1).alias("held_out"),
                                                "lang_pred", "score")


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: hashes of its SentencePiece ids and their decoding, and the source bytes the pieces span."""
    found = pieces.encode_pieces(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"),
                        F.element_at("ends", -1).cast("long").alias("n_source_bytes"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licences it names or states."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
                        F.array_join("place_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
                        "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: how many others are near duplicates, and its group."""
    found = embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"), WorkTables(spark, "vectors"))
    return found.withColumnRenamed("id", "vec_id")
