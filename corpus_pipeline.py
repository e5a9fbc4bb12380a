"""The corpus pipeline: from raw documents to a weighted training mix.

Each stage takes (spark, documents, folder of the tables) and returns a
DataFrame; ``run`` writes what a stage returns and gives it to the next one.
All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook.llm import decontamination, language, mixing, near_duplicates, privacy
from landbook.llm.tables import read_table
from landbook.session import run_dir


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letters, and fill in languages that are missing."""
    kept = docs.where(F.col("text").rlike(r"\p{L}")).select("text", F.struct("*").alias("document"))
    found = language.identify_languages(kept, language.train(docs))
    named = F.coalesce("document.lang", F.when(F.col("lang_pred") != "und", F.col("lang_pred")))
    return found.select("document.*", named.alias("_named")).withColumn("lang", F.col("_named")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, folder, "benchmark")).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and words that reveal it, by their kind."""
    redacted = privacy.redact(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.mix(docs)


STAGES = [
    ("language identification", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return the mix."""
    docs, into = read_table(spark, folder, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{into}/{number}")
        docs = spark.read.parquet(f"{into}/{number}")
    return docs
