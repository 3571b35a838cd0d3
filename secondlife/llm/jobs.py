"""Ready-made corpus jobs: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secondlife.llm.bpe import Tokenizer, with_decoded_text, with_token_ids
from secondlife.llm.decontaminate import contaminated_passages
from secondlife.llm.exact_dedup import duplicate_groups
from secondlife.llm.language_id import fit_languages, predict_languages
from secondlife.llm.licence_scan import scan_licences
from secondlife.llm.near_dedup import near_duplicate_classes
from secondlife.llm.passage_dedup import without_repeated_passages
from secondlife.llm.tables import written
from secondlife.llm.toxicity import fit_chain, predict_toxicity
from secondlife.llm.vector_codes import codebooks_digest, vector_codes
from secondlife.llm.warc import archive_pages, find_captures, read_records

TOKENIZER_FILE = "word_bpe_49k.json"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def default_tokenizer(path: str | None = None) -> Tokenizer:
    """The tokenizer at ``path``, else the lower-case BPE file in the folder ``TOKENIZER_DIR``."""
    return Tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def held_out():
    """A fourth of all documents, by a checksum of their id, that no language model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learnt_languages(docs: DataFrame):
    return fit_languages(docs.filter(~held_out() & F.col("doc_id").isNotNull()))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that aren't held out."""
    docs = documents(spark, tables_dir)
    return predict_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), learnt_languages(docs)).drop("text")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return scan_licences(documents(spark, tables_dir).select("doc_id", "text")).drop("text")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return duplicate_groups(documents(spark, tables_dir))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests of ids and decoded text."""
    tokenizer = default_tokenizer(tokenizer_path)
    encoded = with_token_ids(documents(spark, tables_dir).select("doc_id", "text"), tokenizer).drop("text")
    return with_decoded_text(encoded, tokenizer).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of low quality and toxic, learnt from the labelled documents."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = fit_chain(docs.join(labels, "doc_id"), ["low_quality", "toxic"])
    return predict_toxicity(docs, chain).select(
        "doc_id", (F.col("toxic_probability") >= 0.5).alias("toxic"), "toxic_probability", "low_quality_probability")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(documents(spark, tables_dir))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the benchmark that stand in documents."""
    return contaminated_passages(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of the rest."""
    return without_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives, looked up in their index by its URL and read back."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    index, _ = archive_pages(pages)
    return read_records(find_captures(index, pages), with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, how far it is from the vector, and that error summed over each label."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    coded, codebooks = vector_codes(rows)
    coded = written(coded.select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")))
