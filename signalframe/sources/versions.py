"""Stored tables that are built again only when their input files have changed.

A derived table is written completely to a folder of its own. Only then a small pointer file appears, in a folder named by the state
of the input files (path, size and time of change of each), and later runs with the same input follow it. A run
that dies half-way leaves no pointer, and versions in use are never touched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe import __version__
from signalframe.session import fresh_dir, job_dir


def input_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of every file below ``paths``; none is opened."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return listing.select("path", "length", "modificationTime")


def input_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short name for the present state of all files below ``paths``."""
    seen = F.xxhash64("path", "length", "modificationTime")
    n, size, mixed = input_files(spark, paths).agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0)), F.coalesce(F.bit_xor(seen), F.lit(0))).first()
    return f"{n}-{size}-{mixed & (2**64 - 1):016x}"


def current_version(spark: SparkSession, name: str, inputs: Sequence[str], build: Callable[[], str]) -> str:
    """Path of the stored table ``name`` for the ``inputs`` as they are now.

    ``build`` writes the table to a new folder and returns its path; it runs only if no complete table is known for this state
    of the input and this release of the package. ``name`` must tell tables with different parameters apart.
    If the input changes while the table is built, the result is returned but not kept for others.
    """
    state = input_state(spark, inputs)
    path = spark._jvm.org.apache.hadoop.fs.Path
    pointers = path(f"{job_dir(spark, name)}/current/{__version__}-{state}")
    files = pointers.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(pointers):
        for row in spark.read.text(pointers.toString()).sort("value").collect():  # one for each build of this state
            if files.exists(path(row["value"])):
                return row["value"]
    table = build()
    if input_state(spark, inputs) == state:
        written = path(fresh_dir(spark, name))
        out = files.create(written)
        out.write(bytearray(table.encode()))
        out.close()
        files.mkdirs(pointers)
        files.rename(written, path(pointers, written.getName()))
    return table
