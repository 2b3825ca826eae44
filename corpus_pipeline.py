"""Prepares a corpus for training: filter, deduplicate, mix and encode.

Each stage takes the documents that the one before it has kept, as a table that
was written and read again, so that a lost executor costs no more than a stage.
All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcert.llm.bpe import encode_texts, read_ranks, vocabulary_path
from mixcert.llm.jaccard_join import one_of_each_group
from mixcert.llm.mixing import mix_sources
from mixcert.llm.quality import apply_quality_rules, fit_quality_model
from mixcert.llm.repeats import remove_repeats
from mixcert.session import discard, settle, table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; the classifier learns from the labelled ones."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).withColumnRenamed("quality", "label")
    model = fit_quality_model(docs, labels)
    return apply_quality_rules(docs, model).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too, with any character that this splits. Documents
    of which no word is left go."""
    left = remove_repeats(docs, whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    left = left.where((F.col("n_removed") == 0) | (F.col("text").rlike(r"[^\x20\x09-\x0D]")))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop documents so that each source weighs the square root of its size."""
    return mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_texts(docs, read_ranks(vocabulary_path())).select("doc_id", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source weights", mix_by_source),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take all documents of a data folder through the stages. Only the result's table is left behind."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        kept = settle(spark, lambda: stage(spark, docs, data_dir))
        discard(docs)
        docs = kept
    return docs
