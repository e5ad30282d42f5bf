"""From raw documents to an encoded training corpus, in stages.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of input tables; its result is written as Parquet and
read again for the next. All stages but the last return documents with their
columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbird.llm import bpe, jobs, language, near_duplicates, toxicity
from railbird.schemas import read_table
from railbird.session import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones have; fills in a missing language."""
    found = language.predict_languages(docs, language.fit_languages(docs)).where(~F.col("lang_rejected"))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity chain doesn't find toxic."""
    model = jobs.toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where(F.col("p_toxic") < jobs.TOXIC_FROM).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with 80 percent of their five-word shingles in common."""
    return near_duplicates.keep_one_of_each(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the wanted proportions of kinds and languages; scarce ones come up to twice."""
    return jobs.mix_documents(docs).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document."""
    found = bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_BPE_FILE), keep=["doc_id", "lang", "source"])
    return found.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language identification", known_language),
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("mixture", mixed_to_weights),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole pipeline over the documents of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
