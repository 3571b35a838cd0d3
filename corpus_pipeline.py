"""A training corpus from raw documents: the stages in order, each on what the one before kept.

``run`` writes the result of every stage as a table in the shared work folder and reads it
again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife.llm.bpe import with_token_ids
from secondlife.llm.decontaminate import contaminated_passages
from secondlife.llm.exact_dedup import without_duplicates
from secondlife.llm.jobs import default_tokenizer, documents, learnt_languages
from secondlife.llm.language_id import predict_languages
from secondlife.llm.near_dedup import near_duplicate_classes
from secondlife.llm.tables import broadcast_if_small, written


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; rows without id stay."""
    return docs.join(broadcast_if_small(dropped.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language can't be told; a missing language is filled in."""
    told = predict_languages(docs, learnt_languages(docs)).filter("not rejected")
    return told.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of those with the same text."""
    return without_duplicates(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near duplicates."""
    return _without(docs, written(near_duplicate_classes(docs).filter("doc_id <> class_id"), "near-duplicates"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, written(contaminated_passages(docs, benchmark), "leaks"))


def add_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the token ids of every text."""
    return with_token_ids(docs, default_tokenizer())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_one_of_equal_texts),
    ("near deduplication", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", add_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), "corpus")
    return docs
