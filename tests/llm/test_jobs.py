"""The corpus jobs and the pipeline on whole folders of tables: empty ones, and small ones with known answers."""

import os
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from railbird.llm import jobs

TABLES = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


def _write(spark, folder, **rows):
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(os.path.join(folder, name + ".parquet"))
    return folder


@pytest.fixture()
def empty_tables(spark, scratch_dir):
    return _write(spark, scratch_dir)


def test_empty_tables_give_empty_results(spark, empty_tables):
    for job in (jobs.document_quality, jobs.document_toxicity, jobs.document_languages, corpus_pipeline.run):
        assert job(spark, empty_tables).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, scratch_dir):
    # Made-up texts: word lists of two invented languages, a copy, a toxic text and one without letters.
    words = {"en": "river stone window garden morning letter yellow kitchen summer bridge".split(),
             "de": "fluss stein fenster garten morgen brief gelb kueche sommer bruecke".split()}
    text = lambda i, lang: " ".join(words[lang][(i * k + k * k // 3) % 10] + " " + words[lang][(i + k) % 10] for k in range(1, 40))
    docs = [(i, text(i, lang) + f" {i}", lang, "web") for i, lang in enumerate(["en", "de"] * 60)]
    toxic = [(200 + i, text(i, "en") + " zonkalot quorx" * 4, "en", "web") for i in range(10)]
    odd = [(300, docs[0][1], "en", "web"), (301, "123 !?", None, "web"), (302, None, None, None)]
    labels = [(i, 1, 0) for i in range(120)] + [(200 + i, 1, 1) for i in range(9)]
    tables = _write(spark, scratch_dir, documents=docs + toxic + odd, labels=labels)
    stage = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    known = corpus_pipeline.known_language(spark, stage, tables)
    assert known.columns == stage.columns
    assert {301, 302}.isdisjoint(r["doc_id"] for r in known.collect()) and known.count() >= 120
    clean = {r["doc_id"] for r in corpus_pipeline.without_toxic(spark, stage, tables).collect()}
    assert clean == {*range(120), 300, 301, 302}
    held_out = {r["doc_id"]: r["held_out"] for r in jobs.document_languages(spark, tables).collect()}
    assert held_out == {i: crc32(str(i).encode()) % 5 == 0 for i in held_out} and len(held_out) == 133
    result = corpus_pipeline.run(spark, tables)
    used = Counter(r["doc_id"] for r in result.collect())
    assert used.keys() <= set(range(120)) | {300} and not {0, 300} <= used.keys() and max(used.values()) <= 2
    assert result.where(F.size("token_ids") != F.col("n_tokens")).count() == 0
