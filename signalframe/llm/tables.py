"""Row identity and stored intermediate tables shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.session import fresh_dir

#: Column that identifies an input row, also where document ids are NULL or repeated.
ROW = "_row"
#: Struct of all columns of an input row, so that none of them can clash with an operator's own.
HELD = "_held"

_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the shared folder and read it back.

    Later jobs start from these files, so a lost executor costs no more than its running tasks.
    """
    path = fresh_dir(df.sparkSession, name)
    if (paths := _temporary.get()) is not None:
        paths.append(path)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(spark: SparkSession, path: str) -> None:
    """Delete a table that this run has written to a folder of its own."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete every table that ``stored`` writes inside the block when it ends; write the result elsewhere first."""
    paths: list[str] = []
    token = _temporary.set(paths)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in paths:
            remove_stored(spark, path)


def with_row(df: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of ``df`` and a number for each row.

    The numbers hold for one reading of ``df`` only: Spark cuts files by the cores it has at that moment. Store
    the result before it is used twice, or take ``numbered``.
    """
    return df.select(F.monotonically_increasing_id().alias(ROW), *columns)


def numbered(df: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of ``df`` and a number for each row, stored, so that a row keeps its number for good."""
    return stored(with_row(df, *columns), "numbered-rows", "zstd")


def held_rows(df: DataFrame) -> DataFrame:
    """The rows of ``df``, numbered and stored, with their columns inside the struct ``_held``."""
    return numbered(df, F.struct("*").alias(HELD))


def opened(rows: DataFrame, *columns: str) -> DataFrame:
    """Number and some ``columns`` of ``held_rows``; only these are read from the files."""
    return rows.select(ROW, *[F.col(HELD)[c].alias(c) for c in columns])


def keep_rows(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Those of ``held_rows`` whose numbers are in ``kept``, with their own columns."""
    return rows.join(kept.select(ROW), ROW, "left_semi").select(f"{HELD}.*")
