"""From raw documents to packed training sequences.

Quality rules, exact duplicates, near duplicates and repeated passages take
out what a model should not see, or not see again; packing turns the rest into
sequences of token ids. Each stage works on all that the one before has kept.

Stages judge rows, not ids: each row is known by its text, or by a number of its
own for the time of a stage. So a rejected row takes no other row with the same id along, rows without
an id follow the same rules, and of wholly repeated rows one stays. A null text
is an empty one, which the quality rules reject. Columns besides `text` pass
through unread. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commsettle.llm import exact_dedup, fertility, near_dedup, packing, repeated_text
from commsettle.llm.common import drop_ids, read_table, written
from commsettle.llm.encoding import tokenizer_path

ROW = "row_of_stage"


def kept_rows(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of `docs` that `judge` keeps; it takes the numbered rows and returns doc_id (their number) and kept."""
    numbered = written(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    verdicts = written(judge(numbered).select("doc_id", "kept"), "verdicts")
    return drop_ids(numbered, verdicts.where("not kept"), id_col=ROW).drop(ROW)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept.

    The rules look at nothing but the text, so here its hash stands for a row, and
    the texts need not be written once more. Two different texts share a 64-bit
    hash, and with it a verdict, about once in ten billion documents.
    """
    hashed = docs.withColumn(ROW, F.xxhash64("text"))
    verdicts = written(fertility.quality_verdicts(hashed, tokenizer_path("piece_bpe_32k.model"), id_col=ROW).select("doc_id", "kept"), "verdicts")
    return drop_ids(hashed, verdicts.where("not kept"), id_col=ROW).drop(ROW)


def exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return kept_rows(docs, lambda rows: exact_dedup.exact_duplicates(rows, id_col=ROW))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return kept_rows(docs, lambda rows: near_dedup.near_duplicates(rows, id_col=ROW))


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too; n_chars, where there is one, follows the text."""
    cleaned = repeated_text.without_repeats(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
