"""One function per result, (spark, tables folder) -> DataFrame, each over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import (
    archives,
    contamination,
    jaccard,
    language,
    lines,
    packing,
    passages,
    perplexity,
    tokens,
    vectors,
)
from ordermill.llm.tokenizer import default_tokenizer
from ordermill.session import scratch_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(of: int, id_col: str = "doc_id") -> Column:
    """A row's fold, from the checksum of its id as text; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % of, F.lit(0))


def document_jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by 4-word shingles at a Jaccard similarity of 0.85."""
    return jaccard.jaccard_groups(_table(spark, folder, "documents"), n=4, percent=85)


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that an earlier document already holds."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.9."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, by a model of the nine tenths outside fold 0."""
    docs = _table(spark, folder, "documents").withColumn("held_out", fold(10) == 0)
    model = perplexity.train(docs.where("not held_out"))
    return perplexity.score(docs, model, keep=("held_out",))


def document_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of every document's ids in a newly written token store."""
    path = scratch_folder(spark, "tokens")
    tokens.write_tokens(_table(spark, folder, "documents"), path, default_tokenizer(), end_id=2)
    return tokens.token_checksums(tokens.token_index(spark, path)).withColumnRenamed("id", "doc_id")


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of documents that repeat an earlier line up to one edited word."""
    return lines.repeated_lines(_table(spark, folder, "documents"))


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of newly written web archives of all pages, as read back from them."""
    pages = archives.with_revisits(_table(spark, folder, "pages"))
    return archives.read_packages(archives.write_packages(pages, scratch_folder(spark, "archives"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return pack_texts(_table(spark, folder, "documents"))


def pack_texts(docs: DataFrame, size: int = 2048) -> DataFrame:
    """Pieces of ``docs`` with their places in sequences of ``size`` tokens."""
    pieces = packing.document_pieces(docs, default_tokenizer(), end_id=0, size=size)
    return packing.pack(pieces, size).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones outside fold 0 of 5."""
    docs = _table(spark, folder, "documents").withColumn("held_out", fold(5) == 0)
    model = language.train(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return contamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
