"""Turns the raw documents of a folder into packed training sequences.

Each stage takes (spark, docs, folder) and returns a table, which is written
and read again as the next stage's docs. All but the last return documents:
doc_id, text, lang, source, n_chars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.llm import boilerplate, packing, quality, simhash, toxicity
from posada.llm.queries import table, tokenizer_path, toxicity_model
from posada.session import scratch_folder

# A source is no web site with a menu on each page: a line in so small a share of
# its documents is already a repeat.
REPEATED_SHARE = 0.01
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.quality_rules(docs).filter("kept").select(*COLUMNS)


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic, by a model fitted to the labelled ones."""
    model = toxicity_model(docs, table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).filter("toxicity < 0.5").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats; none is lost."""
    cleaned = boilerplate.drop_boilerplate(docs, "source", "text", REPEATED_SHARE, copies_once=True)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id from each group of near duplicates."""
    return simhash.one_of_each(docs).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", keep_prose),
    ("toxicity", keep_civil),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        written = scratch_folder(spark, name)
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
