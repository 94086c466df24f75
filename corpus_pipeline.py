"""From raw documents to training sequences: filter, remove copies and benchmark text, and pack.

Each stage takes (spark, documents, source folder) and returns what it keeps; ``run`` stores each
stage's result and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.llm.decontaminate import benchmark_overlap
from wardhouse.llm.exact_dedup import mark_duplicates
from wardhouse.llm.near_dedup import drop_near_duplicates
from wardhouse.llm.pack import pack_documents
from wardhouse.llm.toxicity import fit_severity, score_severity
from wardhouse.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are not likely toxic, judged by a model of the labelled ones."""
    model = fit_severity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score_severity(docs, model).where("not toxic").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text, compared without white space."""
    return mark_duplicates(docs).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return benchmark_overlap(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")).where("not contaminated").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a source folder."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
