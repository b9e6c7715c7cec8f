"""Prepare a document table for language-model training, stage by stage.

Each stage takes all documents that the stage before it kept, is written as Parquet to the shared
folder and is read from there by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import decontamination, near_duplicates, privacy, tokenization, toxicity
from tripcast.plans.tables import table_path
from tripcast.workspace import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model of the folder's labels."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    scored = toxicity.score_documents(docs, toxicity.fit(docs, labels))
    return scored.where(F.col("toxicity") < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal or nearly equal texts."""
    return near_duplicates.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that give it away replaced by their kind."""
    return privacy.sanitise(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token ids and the text that these decode to."""
    return tokenization.encode_documents(docs, tokenization.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", remove_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = f"{new_work_dir(spark, 'corpus')}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
