"""From raw documents to token files: the stages of a training corpus.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last one writes token files and returns
what they hold. ``run`` writes every stage's result as a table and reads it
again, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.llm import jobs
from storylens.llm.decontamination import find_benchmark_items
from storylens.llm.jaccard_join import similar_documents
from storylens.llm.mixing import take_mixture
from storylens.llm.quality import score_quality, train_quality
from storylens.llm.tables import load, new_name, saved, without
from storylens.llm.token_files import read_token_files, write_token_files
from storylens.sources.workspace import new_folder


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = load(spark, sf_dir, "labels").where(jobs.fold(5) != 0)
    model = train_quality(docs, labels)
    name = new_name(docs, "score")
    return score_quality(docs, model, name).where(F.col(name) >= jobs.GOOD).select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    groups = similar_documents(docs.select("doc_id", "text"), n=5, percent=80)
    return without(docs, groups.where("doc_id <> component_id").select("doc_id"), "doc_id")


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    leaks = find_benchmark_items(docs, load(spark, sf_dir, "benchmark"))
    return without(docs, leaks.select("doc_id").distinct(), "doc_id")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return take_mixture(docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and report every document in them."""
    folder = new_folder(spark, "corpus-tokens")
    return read_token_files(write_token_files(docs, folder, jobs.tokenizer_path()), folder)


STAGES = [
    ("quality", good_quality),
    ("near_copies", distinct_texts),
    ("benchmarks", free_of_benchmarks),
    ("mixture", mixed_sources),
    ("tokens", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
