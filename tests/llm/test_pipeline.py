"""All stages of the corpus pipeline over documents with null and repeated ids, repeated rows and empty texts."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def _write(spark, folder, rows, labels):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_judge_each_row_by_its_own_text(spark, tmp_path):
    # Made up for the test: good texts are words, poor ones are mostly symbols.
    rng = random.Random(5)

    def good():
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40))

    poor = "$$ ## %% x" * 6
    copied, lone = good(), good()
    rows = [(i, good() if i % 3 else poor + str(i), "en", "ab"[i % 2], 1) for i in range(300)]
    rows += [(None, poor, None, None, None), (None, lone, None, None, None), (None, copied, "en", "a", 1), (7, copied, "en", "a", 1), (7, copied, "en", "a", 1), (8, poor, "en", "a", 1)]
    folder = str(tmp_path / "tables")
    _write(spark, folder, rows, [(i, int(i % 3 > 0), 0) for i in range(300) if i not in (7, 8)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    kept = corpus_pipeline.drop_poor_texts(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(t for _, t, *_ in rows if "$" not in t)
    single = corpus_pipeline.drop_near_duplicates(spark, kept, folder)
    assert sorted(r.text for r in single.collect()) == sorted({t for _, t, *_ in rows if "$" not in t})
    mixed = corpus_pipeline.mix_sources(spark, single, folder)
    assert mixed.columns == docs.columns and 1.4 < mixed.count() / single.count() < 1.6
    assert mixed.where(F.col("text") == lone).count() in (1, 2)
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.columns[:2] == ["doc_id", "source"] and encoded.count() == mixed.count()


def test_empty_corpus(spark, tmp_path):
    _write(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
