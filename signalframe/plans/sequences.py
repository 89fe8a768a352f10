"""Training rows and sequences over clean candles with vendor direction labels.

Training rows are clean bars whose horizon-1 label is present and whose volume
is not NULL; features are ``open, high, low, close, volume``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators import sequences as sq
from signalframe.operators.broadcast import broadcast_if_small
from signalframe.operators.joins import join_null_safe
from signalframe.operators.positions import day_bucket, with_positions
from signalframe.sources.candles import read_clean_candles
from signalframe.sources.tables import read_table

FEATURES = ["open", "high", "low", "close", "volume"]
SEQ_LENGTH = 16


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = read_clean_candles(spark, tables_dir).where(F.col("volume").isNotNull())
    labels = read_table(spark, tables_dir, "direction_labels").where(
        (F.col("horizon") == 1) & F.col("label").isNotNull()
    ).select("series_id", "open_time", "label")
    return clean.join(labels, ["series_id", "open_time"]).select("series_id", "open_time", *FEATURES, "label")


def with_split(spark: SparkSession, tables_dir: str, df: DataFrame, time_col: str) -> DataFrame:
    """Attach the split whose half-open ``[start_time, end_time)`` holds ``time_col``.

    Each range is exploded into the days it covers; rows join on their day and the exact bounds. Rows outside
    every range keep a NULL split.
    """
    ranges = read_table(spark, tables_dir, "split_ranges")
    days = ranges.select(
        "split", "start_time", "end_time",
        F.explode(F.sequence(F.to_date("start_time"), F.to_date("end_time"))).alias("_day"),
    )
    day = F.to_date(time_col) == F.col("_day")
    inside = (F.col(time_col) >= F.col("start_time")) & (F.col(time_col) < F.col("end_time"))
    return df.join(broadcast_if_small(days), day & inside, "left").drop("_day", "start_time", "end_time")


def sequence_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every overlapping 16-row sequence per series, labelled at its last row."""
    rows = training_rows(spark, tables_dir)
    return sq.sequence_samples(
        rows, ["series_id"], ["open_time"], FEATURES, "label", SEQ_LENGTH, bucket=day_bucket("open_time")
    )


def sequence_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows and 16-row samples of every series present in the delivered candles."""
    counts = sq.sequence_count(training_rows(spark, tables_dir), ["series_id"], SEQ_LENGTH)
    series = read_table(spark, tables_dir, "candles").select("series_id").distinct()
    return series.join(counts, ["series_id"], "left").select(
        "series_id",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"),
    )


def split_sequence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """16-row sequence counts per series and split, sequences never crossing a split boundary."""
    rows = with_split(spark, tables_dir, training_rows(spark, tables_dir), "open_time").where(
        F.col("split").isNotNull()
    )
    positioned = with_positions(rows, ["series_id", "split"], ["open_time"], day_bucket("open_time"))
    return positioned.groupBy("series_id", "split").agg(
        F.max("series_rows").alias("n_rows"),
        F.max(F.when(F.col("pos") == SEQ_LENGTH - 1, F.col("open_time"))).alias("_row15"),
    ).select(
        "series_id",
        "split",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.greatest(F.col("n_rows") - SEQ_LENGTH, F.lit(0)).cast("long").alias("n_samples"),
        F.when(F.col("n_rows") > SEQ_LENGTH, F.col("_row15")).alias("first_end_time"),
    )


def _scoped(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """Each row twice: in its series' whole scope (``split`` NULL) and in its split's scope."""
    split_rows = with_split(spark, tables_dir, rows, "open_time").where(F.col("split").isNotNull())
    return rows.withColumn("split", F.lit(None).cast("string")).unionByName(split_rows)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sample_requests")


def sequence_lookup(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """The sequence for each in-range request; out-of-range requests give no row."""
    rows = _scoped(spark, tables_dir, training_rows(spark, tables_dir))
    out = sq.sequence_lookup(
        rows, _requests(spark, tables_dir), ["series_id", "split"], ["open_time"], FEATURES, "label",
        strict=strict, bucket=day_bucket("open_time"),
    )
    return out.select("request_id", "series_id", "idx", "sequence", "label")


def sequence_lookup_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the lenient lookup, but any out-of-range request fails the job and names its id."""
    return sequence_lookup(spark, tables_dir, strict=True)


def sample_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request checked against its series length (in its split when given) and for repeats."""
    clean = read_clean_candles(spark, tables_dir).select("series_id", "open_time")
    scoped = _scoped(spark, tables_dir, clean)
    counts = scoped.groupBy("series_id", "split").agg(F.count(F.lit(1)).alias("n_rows"))
    req = _requests(spark, tables_dir)
    checked = join_null_safe(req, counts, ["series_id", "split"], "left").withColumn(
        "n_rows", F.coalesce("n_rows", F.lit(0)).cast("long")
    )
    repeat_keys = ["series_id", "split", "idx", "seq_length"]
    first = req.groupBy(*repeat_keys).agg(F.min("request_id").alias("first_request"))
    out = join_null_safe(checked, first, repeat_keys, "left")
    n_samples = F.greatest(F.col("n_rows") - F.col("seq_length"), F.lit(0)).cast("long")
    return out.select(
        "request_id", "series_id", "split", "idx", "seq_length", "n_rows",
        n_samples.alias("n_samples"),
        ((F.col("idx") >= 0) & (F.col("idx") < F.col("n_rows") - F.col("seq_length"))).alias("valid"),
        "first_request",
    )
