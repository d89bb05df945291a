"""Turn a document table into training data, stage by stage.

Every stage takes (spark, docs, folder), where ``folder`` holds the tables that
stages read besides the documents, and works on all that the one before it
kept. Stages are written to the shared work folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagerlake.llm import decontamination, near_duplicates, quality, subwords, surrogates
from wagerlake.llm.components import staged
from wagerlake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines."""
    return quality.keep_good_documents(spark, docs, folder)


def near_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_duplicates.keep_one_per_class(spark, docs, folder)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark from the texts."""
    return decontamination.remove_contamination(spark, docs, folder)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return surrogates.replace_with_surrogates(spark, docs, folder)


def subword_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of every text."""
    return subwords.add_piece_ids(spark, docs, folder)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data),
    ("subword encoding", subword_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
