"""The corpus operators applied to the whole tables of a folder, with production settings.

Each job takes a session and the folder holding ``<table>.parquet`` and
returns a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railbird.llm import bpe, language, pivot_search, projected_neighbours, quality, site_tree, toxicity
from railbird.llm.filter_audit import audit_filters, count_combinations
from railbird.llm.hard_negatives import mine_hard_negatives
from railbird.llm.host_trust import Rule, judge_urls
from railbird.llm.mixture import mix_to_weights, word_count
from railbird.llm.near_duplicates import group_near_duplicates
from railbird.llm.packing import pack_documents
from railbird.llm.samples import id_remainder, labelled_sample
from railbird.llm.vectors import usable_vectors
from railbird.schemas import read_table

WORD_BPE_FILE = "word_bpe_49k.json"
BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
BYTE_BPE_SPECIAL = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 1
TOXIC_FROM = 0.4
URL_RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]
# The share of each kind of text, and of each language within every kind.
KIND_WEIGHTS = {"note": 1.0, "article": 5.0, "long read": 4.0}
LANGUAGE_WEIGHTS = {"en": 6.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_BPE_FILE)
    encoded = bpe.encode_texts(read_table(spark, tables_dir, "documents"), path, keep=["doc_id"])
    return bpe.decode_ids(encoded, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, searched through stable projections."""
    rows = usable_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", allow_zero=False)
    queries = rows.where(F.col("id") % 100 == 0)
    found = projected_neighbours.nearest_neighbours(rows, queries, k=10)
    return found.withColumnRenamed("id", "vec_id")


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth embedding, on components scaled to whole numbers."""
    rows = (usable_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", allow_zero=True)
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double"))))
    found = pivot_search.top_inner_products(rows, rows.where(F.col("id") % 50 == 0), k=5)
    return found.withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = site_tree.extract_main_text(read_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page, by the rules or else by the trust in its host."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    found = language.predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_rejected").alias("rejected"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(id_remainder(F.col("doc_id"), 3) != 1)
    model = quality.fit_quality(labelled_sample(docs, labels, "quality", quality.MOST_PER_LABEL))
    score = F.col("quality_score")
    return quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(id_remainder(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"),
        score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A chain over the labels that texts have: first whether one is junk, then whether it is toxic."""
    sample = labelled_sample(docs, labels, "toxic", toxicity.MOST_PER_LABEL, more={"junk": (F.col("quality") == 0).cast("int")})
    return toxicity.fit_toxicity(sample.withColumnRenamed("label", "toxic"), ["junk", "toxic"])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of each toxicity category, and the verdict, for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    found = toxicity.score_toxicity(docs, model).drop("text")
    return found.withColumn("toxic", F.col("p_toxic") >= TOXIC_FROM)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, at 85 percent common five-word shingles."""
    found = group_near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def kind_of_text(text: Column) -> Column:
    """Texts below 500 characters are notes, below 5,000 articles, the others long reads."""
    length = F.coalesce(F.length(text), F.lit(0))
    return F.when(length < 500, "note").when(length < 5000, "article").otherwise("long read")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents mixed by kind of text, language and source, sources alike, in all as many tokens as there are."""
    weights = {(kind,): weight for kind, weight in KIND_WEIGHTS.items()}
    weights |= {(kind, lang): weight for kind in KIND_WEIGHTS for lang, weight in LANGUAGE_WEIGHTS.items()}
    return mix_to_weights(docs, [kind_of_text(F.col("text")), F.col("lang"), F.col("source")], weights)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a mixture to the target weights uses, and how often."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_documents(docs).select("doc_id", kind_of_text(F.col("text")).alias("kind"), "lang", "source", "epoch",
                                      word_count(F.col("text")).alias("n_tokens"))


def relabelled_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, after every seventh row has moved on to the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    embeddings = read_table(spark, tables_dir, "embeddings").withColumn("label", label)
    rows = (usable_vectors(embeddings, "vec_id", "embedding", allow_zero=True, keep=("label",))
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double"))))
    return mine_hard_negatives(rows, rows.where(F.col("id") % 100 == 0))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in full training sequences of up to 2,048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE)
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), path, BYTE_BPE_SPECIAL, END_OF_DOCUMENT)
    return pieces.select("doc_id", "start", (F.octet_length("token_bytes") / 4).cast("long").alias("length"),
                         F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                         "sequence_tokens", "step_group")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove from each source, in every order.

    A: under 50 words; B: few distinct words; C: many capitals; D: symbols of
    markup and code; E: a copy of an earlier document.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    conditions = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    combinations = count_combinations(read_table(spark, tables_dir, "documents"), conditions, F.col("source"), labels)
    return audit_filters(combinations, "ABCDE", ["good", "toxic"])
