"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and, but for the
last, returns the same columns.  Stages are stored in the session's shared
folder, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import decontaminate, languages, near_dedup, pseudonyms, token_ids, variable_packing
from riskloom.llm.tables import read_table
from riskloom.session import run_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, as they have no letters; ``lang`` gets the language found."""
    model = languages.train(docs, languages.vocabulary_path())
    found = languages.label(docs, model).where(F.col("lang_pred") != languages.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    return decontaminate.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    own = pseudonyms.pseudonymise_texts(docs, pseudonyms.DEFAULT_KEY)
    return own.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of several lengths."""
    return variable_packing.pack_variable(docs, token_ids.vocabulary_path())


STAGES = [
    ("language", known_language),
    ("near_dedup", distinct_documents),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
