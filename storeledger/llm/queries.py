"""Jobs over the text tables: each takes ``(spark, root)`` and reads ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.common import read_table
from storeledger.llm import (
    collocations,
    decontamination,
    embedding_dedup,
    language,
    line_dedup,
    packing,
    personal_data,
    secret_scan,
    simhash,
    token_output,
)
from storeledger.llm.spans import count_of, listing


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, and where."""
    return decontamination.benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the known shapes, a digest of their places, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        *[count_of(kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS],
        F.sha2(listing(secret_scan.BASE_KINDS), 256).alias("base_sha256"),
        listing(secret_scan.KINDS).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the main kinds, a digest of their places, and all spans."""
    found = personal_data.scan_personal_data(read_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        *[count_of(kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS],
        F.sha2(listing(personal_data.BASE_KINDS), 256).alias("base_sha256"),
        listing(personal_data.KINDS).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's number of near copies within its label, and the group it belongs to."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that a third of the documents had no part in."""
    docs = read_table(spark, root, "documents")
    model = language.fit_languages(docs.where(~language.is_held_out()))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", language.is_held_out().alias("held_out"), "lang_pred", "score", "languages")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint, and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def common_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what stays."""
    kept = line_dedup.drop_common_lines(read_table(spark, root, "documents"))
    text = F.coalesce("text", F.lit(""))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def token_matrix(spark: SparkSession, root: str) -> DataFrame:
    """All documents as rows of a token-id matrix, ready to be written for training."""
    return token_output.token_rows(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 ids."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than by chance."""
    return collocations.mine_collocations(read_table(spark, root, "documents"))
