"""Prepare a document table for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes all documents that the one before it kept.  ``run`` writes every stage's result
as Parquet under the folder named by ``spark.checkpoint.dir`` and reads it again, so a stage
that fails can be repeated without those before it and no plan grows from stage to stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.bpe import read_vocabulary, token_table
from tidewater.llm.contamination import drop_contaminated
from tidewater.llm.language import keep_known_languages
from tidewater.llm.near_duplicates import keep_one_of_each_group
from tidewater.llm.quality import keep_good_documents
from tidewater.session import scratch_path, table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the plain limits or are far from others of their language and source."""
    return keep_good_documents(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages."""
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return token_table(docs, read_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_id),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
