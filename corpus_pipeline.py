"""From raw documents to packed training sequences.

Each stage reads the whole table that the one before it wrote, so a run that loses
executors, or the whole application, repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from signalframe.llm.exact import drop_exact_duplicates
from signalframe.llm.mixing import mix_documents
from signalframe.llm.near import drop_near_duplicates
from signalframe.llm.packing import packed_documents
from signalframe.llm.quality import drop_low_quality
from signalframe.llm.tables import remove_stored, temporary_tables
from signalframe.session import fresh_dir
from signalframe.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs certified on the labelled ones."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return packed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality),
    ("exact deduplication", exact_copies),
    ("near deduplication", near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; returns the places in the packed sequences.

    A stage's intermediate tables, and the result it read, are deleted once its own result is written.
    """
    docs, last = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        if last:
            remove_stored(spark, last)
        docs, last = spark.read.parquet(path), path
    return docs
