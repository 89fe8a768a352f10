"""Upserts into Parquet tables from streaming micro-batches.

Without a transactional table format, an upsert rewrites only the partitions a
batch touches: the touched partitions are read, merged with the batch,
checkpointed (so the write does not read the files it replaces) and written
back with dynamic partition overwrite. Merges are idempotent, so a micro-batch
replayed after a restart leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from signalframe.session import materialize
from signalframe.sources.storage import write_features


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def upsert_partitions(
    updates: DataFrame,
    path: str,
    partition_col: str,
    touched: Sequence,
    merge: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
) -> None:
    """Merge ``updates`` into the table at ``path``, reading and rewriting only the partitions they touch.

    ``touched`` lists the values of ``partition_col`` that the updates belong to, so that the files of all other
    partitions are left out when the read is planned. ``merge`` receives the union of the touched partitions'
    rows and the updates, with ``columns``, and returns the new content of those partitions.
    """
    spark = updates.sparkSession
    existing = read_if_exists(spark, path)
    combined = updates.select(*columns)
    if existing is not None:
        combined = existing.where(F.col(partition_col).isin(list(touched))).select(*columns).unionByName(combined)
    write_features(materialize(merge(combined)), path, split_col=partition_col)
