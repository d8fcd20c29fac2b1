"""From raw documents to training batches: quality, near-duplicates, repeated passages, benchmark leaks, packing.

Each stage takes the documents that the stage before it kept. All but the last
return the columns of ``documents``, whatever they are; ``doc_id`` (unique, rows
without one are left out) and ``text`` are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.decontamination import find_benchmark_passages
from dunning.llm.near_duplicates import near_duplicates
from dunning.llm.packing import pack_by_length
from dunning.llm.quality_classifier import ACCEPT_FROM, quality_score, train_quality_model
from dunning.llm.repeated_passages import remove_repeated_passages
from dunning.llm.tables import read_table
from dunning.llm.training import fold
from dunning.operators.scan import stable


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from the labels outside fold 0 of five."""
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0)
    model = train_quality_model(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return docs.where(F.col("doc_id").isNotNull()).where(quality_score(model, F.col("text")) >= ACCEPT_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and all others."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; ``n_chars`` follows where it exists."""
    cut = remove_repeated_passages(docs).select("doc_id", "text")
    changed = docs.drop("text").join(cut, "doc_id")
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return docs.where("doc_id is not null").join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents into batches of similar length."""
    return pack_by_length(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, each on the written result of the one before."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stable(stage(spark, docs, folder), "stage")
    return docs
