"""One-minute trade bars from a trade stream.

Trades later than ``max_delay_s`` after execution (by ``received_at``) are
too late: they are excluded from bars and written to a side table. Bars are
event-time windows on ``trade_time`` with a watermark of ``max_delay_s``, so a
bar is closed and appended once the stream has moved an hour past its end;
while the stream arrives in ``received_at`` order the watermark never drops a
trade the lateness rule keeps. Re-delivered trades are dropped within the
watermark. The file sink and the checkpoint make a restart resume without
double counting.

Rows with a NULL ``trade_id`` are heartbeats: they carry only a
``trade_time``, advance the watermark (closing the last bars at the end of
the input) and are then discarded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalframe.functions.arrays import is_finite
from signalframe.sources.schemas import SCHEMAS

MAX_DELAY_S = 3600
BAR_COLUMNS = ["symbol", "venue", "bar_start", "open", "high", "low", "close", "volume", "trade_count"]


def trade_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS["trades"]).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    )


def _is_valid() -> F.Column:
    ok = F.col("trade_id").isNotNull() & is_finite(F.col("price")) & (F.col("price") > 0)
    return ok & is_finite(F.col("qty")) & (F.col("qty") > 0)


def _valid(df: DataFrame) -> DataFrame:
    return df.where(_is_valid())


def _delay_s() -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col("trade_time"), F.col("received_at")) / F.lit(1e6)


def too_late(trades: DataFrame, max_delay_s: int = MAX_DELAY_S) -> DataFrame:
    """Valid trades that arrived more than ``max_delay_s`` after execution."""
    return _valid(trades).where(_delay_s() > max_delay_s)


def closed_bars(trades: DataFrame, max_delay_s: int = MAX_DELAY_S) -> DataFrame:
    """Streaming one-minute bars per symbol and venue, emitted once closed."""
    watermarked = trades.withColumn("_event", F.col("trade_time").cast("timestamp")).withWatermark(
        "_event", f"{max_delay_s} seconds"
    )
    # One predicate over the event-time column: the optimizer may not push it
    # below the watermark, so heartbeat rows still move the watermark.
    keep = F.when(F.col("_event").isNotNull(), _is_valid() & (_delay_s() <= max_delay_s)).otherwise(F.lit(False))
    included = watermarked.where(keep)
    unique = included.dropDuplicatesWithinWatermark(["trade_id"])
    bars = unique.groupBy(F.window("_event", "1 minute").alias("_bar"), "symbol", "venue").agg(
        F.min(F.struct("trade_time", "trade_id", "price")).alias("_first"),
        F.max(F.struct("trade_time", "trade_id", "price")).alias("_last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("qty").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )
    return bars.select(
        "symbol", "venue", F.col("_bar.start").cast("timestamp_ntz").alias("bar_start"),
        F.col("_first.price").alias("open"), "high", "low", F.col("_last.price").alias("close"),
        "volume", "trade_count",
    )


def start_trade_bars(
    stream: DataFrame, bars_path: str, late_path: str, checkpoint_dir: str, max_delay_s: int = MAX_DELAY_S
) -> list[StreamingQuery]:
    """Append closed bars to ``bars_path`` and too-late trades to ``late_path``."""
    bars = (
        closed_bars(stream, max_delay_s).writeStream.outputMode("append").format("parquet")
        .option("path", bars_path).option("checkpointLocation", f"{checkpoint_dir}/bars").start()
    )
    late = (
        too_late(stream, max_delay_s).writeStream.outputMode("append").format("parquet")
        .option("path", late_path).option("checkpointLocation", f"{checkpoint_dir}/late").start()
    )
    return [bars, late]


def read_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    return spark.read.parquet(bars_path).select(*BAR_COLUMNS)
