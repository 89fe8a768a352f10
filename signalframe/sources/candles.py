"""Cleaning of delivered candles.

Delivered candles contain exact re-deliveries (same ``candle_id``) and
revisions (a new ``candle_id`` for the same series and bar, received later).
The clean table keeps, per ``(series_id, open_time)``, the record with the
latest ``received_at`` (ties: larger ``candle_id``), and drops that bar when it
is invalid; an invalid latest revision is never replaced by an older one.

Both steps run in one aggregation by bar key, with map-side partial
aggregation, so re-deliveries never cross the shuffle more than once per map
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions.arrays import is_finite
from signalframe.sources.tables import read_table

CANDLE_COLUMNS = [
    "candle_id", "series_id", "symbol", "venue", "interval_s", "open_time", "open", "high", "low",
    "close", "volume", "quote_volume", "trade_count", "received_at",
]

PRICE_COLUMNS = ["open", "high", "low", "close"]


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def latest_revisions(candles: DataFrame) -> DataFrame:
    """One row per ``(series_id, open_time)``: the latest record and the revision count."""
    others = [c for c in CANDLE_COLUMNS if c not in ("received_at", "candle_id", "series_id", "open_time")]
    latest = F.max(F.struct("received_at", "candle_id", *others)).alias("_latest")
    return candles.groupBy("series_id", "open_time").agg(
        latest, F.size(F.collect_set("candle_id")).alias("revisions")
    ).select(
        *[
            F.col(f"_latest.{c}").alias(c) if c not in ("series_id", "open_time") else F.col(c)
            for c in CANDLE_COLUMNS
        ],
        "revisions",
    )


def invalid_reason(df: DataFrame | None = None) -> Column:
    """The first rule a candle breaks, or NULL for a valid bar."""
    bad_price = None
    for c in PRICE_COLUMNS:
        cond = ~is_finite(F.col(c)) | (F.col(c) <= 0)
        bad_price = cond if bad_price is None else bad_price | cond
    off_grid = F.pmod(epoch_micros("open_time"), F.col("interval_s").cast("long") * 1_000_000) != 0
    return (
        F.when(bad_price, F.lit("bad_price"))
        .when(F.col("high") < F.col("low"), F.lit("high_below_low"))
        .when(F.col("interval_s").isNull() | (F.col("interval_s") <= 0) | off_grid, F.lit("off_grid"))
    )


def classified_candles(candles: DataFrame) -> DataFrame:
    """Latest revision per bar with a ``reason`` column (NULL when valid)."""
    return latest_revisions(candles).withColumn("reason", invalid_reason())


def clean_candles(candles: DataFrame) -> DataFrame:
    """The clean candle table: latest valid revision per bar, candle columns only."""
    return classified_candles(candles).where(F.col("reason").isNull()).select(*CANDLE_COLUMNS)


def read_clean_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_candles(read_table(spark, tables_dir, "candles"))
