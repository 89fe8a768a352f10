"""Repeated lines: three consecutive lines that stand in the corpus more than once are kept once.

Windows of three lines overlap, so a repeated passage of any length from three
lines on is a run of repeated windows, whatever stands around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.tables import ROW, numbered
from signalframe.sources.tables import read_table

WINDOW = 3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _inked(lines: Column) -> Column:
    """Places and fingerprints of the lines with a visible character; white space at their ends doesn't count."""
    placed = F.transform(lines, lambda line, i: F.struct(F.btrim(line, F.lit(" \t\r\x0b\x0c")).alias("line"), i.alias("at")))
    inked = F.filter(placed, lambda x: x["line"].rlike(r"\S"))
    return F.transform(inked, lambda x: F.struct(F.xxhash64(x["line"]).alias("a"), F.xxhash64(x["line"], F.lit(1)).alias("b"), x["at"].alias("at")))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The text of every document without the later occurrences of repeated windows.

    Returns ``doc_id``, ``text`` (cleaned), ``n_lines`` and ``n_removed``. Of equal windows the first stays: that with the smallest
    ``doc_id`` (NULL before all), then the first row read, then the earliest in the text. Every line under a later
    window goes, blank lines stay where they are. Blank lines are skipped when windows are formed; texts with
    fewer than three other lines are left alone. A NULL text comes back as empty. Extra columns are ignored.
    """
    source = numbered(documents, "doc_id", "text")
    windows = (
        source.select(ROW, "doc_id", _inked(_lines(F.col("text"))).alias("x"))
        .where(F.size("x") >= WINDOW)
        .select(ROW, "doc_id", "x", F.explode(F.sequence(F.lit(0), F.size("x") - WINDOW)).alias("first"))
    )

    def part(name: str) -> Column:
        return F.xxhash64(*[F.get(F.col("x"), F.col("first") + k)[name] for k in range(WINDOW)])

    keyed = windows.select(part("a").alias("a"), part("b").alias("b"), "doc_id", ROW, F.get(F.col("x"), F.col("first"))["at"].alias("at"), F.get(F.col("x"), F.col("first") + 1)["at"].alias("at2"), F.get(F.col("x"), F.col("first") + 2)["at"].alias("at3"))
    place = F.struct("doc_id", ROW, "at")
    repeated = keyed.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("kept")).where("n > 1").drop("n")
    later = keyed.join(repeated, ["a", "b"]).where(place != F.col("kept"))
    # At most a document's own lines come together here.
    covered = later.groupBy(ROW).agg(F.array_distinct(F.flatten(F.collect_list(F.array("at", "at2", "at3")))).alias("gone"))
    joined = source.join(covered, ROW, "left").select("doc_id", _lines(F.col("text")).alias("lines"), F.coalesce("gone", F.array().cast("array<int>")).alias("gone"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    return joined.select(
        "doc_id",
        F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("gone").cast("long").alias("n_removed"),
    )


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of three or more lines that stand earlier in the corpus."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents"))
