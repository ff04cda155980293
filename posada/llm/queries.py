"""Queries that apply the corpus operators to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.llm import boilerplate, bpe, contamination, language, licenses, packing, quality, simhash, toxicity

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

def held_out(parts: int, part: int) -> Column:
    """Whether the CRC-32 of doc_id, as text, leaves ``part`` when divided by
    ``parts``. Such documents stay out of training. A NULL id never does."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A file in the folder of tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    profiles = quality.text_profiles(table(spark, folder, "documents").select("doc_id", "text", "lang"))
    profiles = profiles.withColumn("row", F.col("row").dropFields("text")).checkpoint()
    return quality.judge(profiles, quality.language_references(profiles), lang="lang").select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", "character_distance", "word_distance")


def drop_site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page without the lines that its host
    repeats on more than a twentieth of its pages."""
    pages = table(spark, folder, "pages").select(
        "page_id", F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)).alias("host"),
        boilerplate.visible_lines(F.col("html")).alias("text"))
    return boilerplate.drop_boilerplate(pages, "host", "text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents").select("doc_id", "text"), with_text=False)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def pack_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents").select("doc_id", "text"),
                                  tokenizer_path("word_bpe_49k.json"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.SubwordClassifier:
    """The classifier, fitted to labelled documents whose id's CRC-32 is not a
    multiple of five; the others stay out for measuring it."""
    return toxicity.train(*toxicity.training_sample(docs, labels.filter(~held_out(5, 0))))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, and the decision at one half."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def encode_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's byte-pair encoding."""
    return bpe.encode_documents(table(spark, folder, "documents").select("doc_id", "text"),
                                tokenizer_path("byte_bpe_50k.json")).drop("text")


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a network fitted to two thirds of
    the documents whose language is known."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(*language.training_sample(docs.filter(~held_out(3, 1))))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def find_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Known license notices in every document."""
    return licenses.find_licenses(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "license", "containment")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and a digest
    of the items that they come from."""
    found = contamination.find_contamination(table(spark, folder, "documents").select("doc_id", "text"),
                                             table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
