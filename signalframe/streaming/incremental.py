"""Incremental maintenance of candle-window ACF features, batch by batch.

Each delivered batch is applied once: its candles are upserted into the
latest-record table, the windows of the series it touches are rebuilt and
compared with the stored ones, the change rows are stored under the batch
number before the window table is rewritten, and a marker records the batch as
applied. Rerunning after a stop skips applied batches and reuses changes that were
already stored, so no batch is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.sources.storage import write_features, write_table
from signalframe.streaming.candles import (
    ACF_COLUMNS, merge_candle_batch, read_window_acf, refresh_window_acf,
)
from signalframe.streaming.tables import read_if_exists


def _paths(state_dir: str) -> dict[str, str]:
    return {
        "candles": f"{state_dir}/candles",
        "windows": f"{state_dir}/windows",
        "changes": f"{state_dir}/changes",
        "applied": f"{state_dir}/applied",
    }


def applied_batches(spark: SparkSession, state_dir: str) -> set[int]:
    markers = read_if_exists(spark, _paths(state_dir)["applied"])
    if markers is None:
        return set()
    return {r["batch"] for r in markers.select("batch").distinct().collect()}


def apply_batch(spark: SparkSession, state_dir: str, batch_no: int, candles: DataFrame) -> bool:
    """Apply one batch of delivered candles unless it was applied before; True when applied now."""
    if batch_no in applied_batches(spark, state_dir):
        return False
    p = _paths(state_dir)
    updates = merge_candle_batch(candles, p["candles"])

    def save(changes: DataFrame) -> None:
        write_features(changes.withColumn("batch", F.lit(batch_no)), p["changes"], "batch")

    saved = read_if_exists(spark, p["changes"])
    known = saved is not None and not saved.where(F.col("batch") == batch_no).isEmpty()
    refresh_window_acf(
        spark, p["candles"], p["windows"], updates.select("series_id", "open_time"), None if known else save
    )
    marker = spark.range(1).select(F.lit(batch_no).alias("batch"), F.current_timestamp().alias("applied_at"))
    write_table(marker, p["applied"], ["batch"], mode="append")
    return True


def batch_changes(spark: SparkSession, state_dir: str, batch_no: int) -> DataFrame:
    """Every window in either state around ``batch_no``, with its change label.

    Windows the batch did not rewrite are ``unchanged``.
    """
    p = _paths(state_dir)
    changes = spark.read.parquet(p["changes"]).where(F.col("batch") == batch_no).drop("batch")
    current = read_window_acf(spark, p["windows"])
    untouched = current.join(changes.select("series_id", "window_id"), ["series_id", "window_id"], "left_anti")
    unchanged = untouched.select(
        "series_id", "window_id", "window_end", F.lit("unchanged").alias("change"), *ACF_COLUMNS
    )
    return changes.select("series_id", "window_id", "window_end", "change", *ACF_COLUMNS).unionByName(unchanged)


def run_batches(spark: SparkSession, state_dir: str, batches: Sequence[DataFrame]) -> DataFrame:
    """Apply ``batches`` in order (skipping applied ones) and return the last batch's changes."""
    for number, batch in enumerate(batches, start=1):
        apply_batch(spark, state_dir, number, batch)
    return batch_changes(spark, state_dir, len(batches))
