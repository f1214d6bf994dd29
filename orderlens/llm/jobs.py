"""One function per corpus job, each taking ``(spark, tables_dir)`` and returning a DataFrame.

``tables_dir`` holds the tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import byte_bpe, collocations, hmm_lm, html_text, id_files, mixture, near_dedup, nearest_vectors, quality, vector_dedup


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(parts: int) -> Column:
    """True for about one document in ``parts``: those kept from training, always the same ones."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2


def encoded_document_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text they decode to."""
    return byte_bpe.round_trip_digests(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from three quarters of the labels."""
    return quality.quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), held_out(4))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles, and which to keep."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), percent=85)


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 chance of each document under a language model of six sevenths of them."""
    return hmm_lm.score_texts(_table(spark, tables_dir, "documents"), held_out(7))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents, written to compact files in id order, as read back from them."""
    return id_files.stored_id_digests(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources to target weights takes."""
    return mixture.mix_sources(_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95, and which to keep."""
    return vector_dedup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one."""
    return nearest_vectors.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than by chance."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
