"""Writing and reading stored tables.

Feature tables are written partitioned by split with dynamic partition
overwrite: Spark writes the new files into a staging folder and moves each
partition into place only when the job commits, so a rerun replaces a split
without duplicates and a failed job leaves the previous partitions visible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_features(df: DataFrame, path: str, split_col: str | Sequence[str] = "split") -> None:
    """Store a feature table by its split label, replacing only the splits present in ``df``.

    ``split_col`` may also list several partition columns; only the partition
    value combinations present in ``df`` are then replaced.
    """
    cols = [split_col] if isinstance(split_col, str) else list(split_col)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def read_features(
    spark: SparkSession,
    path: str,
    split: str | Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
    split_col: str = "split",
) -> DataFrame:
    """Load a stored feature table: optionally one or more splits, optionally selected columns.

    The split filter prunes partitions and the column list prunes the Parquet
    scan; the split column is kept so that results stay self-describing.
    """
    df = spark.read.parquet(path)
    if split is not None:
        splits = [split] if isinstance(split, str) else list(split)
        df = df.where(F.col(split_col).isin(splits))
    if columns is not None:
        wanted = [c for c in columns if c != split_col]
        missing = [c for c in wanted if c not in df.columns]
        if missing:
            raise ValueError(f"columns not in the stored table: {missing}")
        df = df.select(*wanted, split_col)
    return df
