"""Prepare a training corpus: drop poor texts and near duplicates, mix the sources, encode the rest.

``STAGES`` lists the steps by name. Each takes the documents that the step before it kept; all but
the last return documents again. ``run`` applies them to the table ``documents`` of a folder.

Steps tell documents apart by a key of their own for each row, so that documents without an id, or
with the same one, are judged each by its own text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import byte_bpe, jobs, mixture, near_dedup, quality
from orderlens.session import passing_tables, staged, work_dir
from orderlens.sources.tables import write_version

ROW = "_row"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, written once so that every use sees the same numbers."""
    return staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "pipeline", "zstd")


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the table ``labels``, does not reject."""
    rows = with_row_keys(docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~jobs.held_out(4)).select("doc_id", "quality")
    scores = quality.quality_scores(rows, rows.select("doc_id", ROW).join(labels, "doc_id"), F.lit(False), id_col=ROW)
    return rows.join(scores.where("predicted = 0").select(ROW), ROW, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    rows = with_row_keys(docs)
    found = near_dedup.near_duplicates(rows, id_col=ROW)
    return rows.join(found.where("not kept").select(ROW), ROW, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix; a document that it takes twice comes twice."""
    rows = with_row_keys(docs)
    taken = mixture.mix_sources(rows, id_col=ROW, draw_col="doc_id").where("copies > 0").select(ROW, "copies")
    repeated = rows.join(taken, ROW).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source`` and the byte-level BPE ids of each text."""
    return byte_bpe.encode_documents(docs, keep=("doc_id", "source"))


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus as written; what the stages leave on the way is removed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with passing_tables(spark):
        for _, stage in STAGES[:-1]:
            docs = staged(stage(spark, docs, sf_dir), "pipeline", "zstd")
        _, last = STAGES[-1]
        return write_version(last(spark, docs, sf_dir), f"{work_dir(spark)}/orderlens/encoded_corpus/{uuid.uuid4().hex}")
