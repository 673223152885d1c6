"""From raw documents to a training mix, in five stages.

Toxic documents, copies, near copies and documents with benchmark text go;
the rest is mixed to the target weights of the sources.  Every stage takes
``(spark, docs, tables_dir)`` and all its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.llm.decontamination import without_benchmark_text
from shoppulse.llm.exact_dedup import without_copies
from shoppulse.llm.mixing import mixed
from shoppulse.llm.similarity_join import without_near_copies
from shoppulse.llm.tables import materialise, read_table, temporary_tables
from shoppulse.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The last stage adds ``copies``: how often the mix takes a document."""
    return mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next.

    A stage's input is deleted once its output is stored, so that only the
    final result stays.
    """
    docs = read_table(spark, tables_dir, "documents")
    previous: list[str] = []
    for name, stage in STAGES:
        with temporary_tables(spark) as made:
            made.extend(previous)
            docs = materialise(stage(spark, docs, tables_dir), f"pipeline-{name}")
            previous = [made.pop()]
    return docs
