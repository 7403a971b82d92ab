"""Each document operator applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commsettle.llm import exact_dedup, fertility, filter_audit, licenses, near_dedup, packing, piece_encoding, repeated_text, toxicity, whitening, word_table
from commsettle.llm import token_records as records
from commsettle.llm.common import read_table
from commsettle.llm.encoding import tokenizer_path


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids in checksummed record files, read back from them."""
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    return records.round_trip(read_table(spark, data_dir, "documents"), tokenizer, end_id=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into windows of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a public vocabulary finds unlike clean text of their script."""
    return fertility.quality_verdicts(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of one another, and which one of them stays."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages that occur elsewhere are removed."""
    return repeated_text.repeat_report(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def piece_encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded into SentencePiece ids and decoded again."""
    return piece_encoding.piece_report(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in each document."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_severity(docs, toxicity.fit_severity(docs, read_table(spark, data_dir, "labels")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight components of largest variance."""
    return whitening.whiten_embeddings(read_table(spark, data_dir, "embeddings"))


def word_table_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by way of its distinct words and decoded again."""
    return word_table.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove in every order, by source."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
