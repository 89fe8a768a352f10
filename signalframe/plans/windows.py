"""Windows over the clean candle, event and order-book series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators.asof import as_of_join
from signalframe.operators.features import acf_features
from signalframe.operators.positions import day_bucket, hour_bucket, with_positions
from signalframe.operators.windows import signal_windows, window_rows
from signalframe.session import fresh_dir
from signalframe.sources.books import valid_mids
from signalframe.sources.candles import read_clean_candles
from signalframe.sources.tables import read_table

SIZE = 64
STRIDE = 16
NLAGS = 10


def close_windows(clean: DataFrame, size: int = SIZE, stride: int = STRIDE) -> DataFrame:
    """Windows of ``size`` consecutive clean closes per series; gaps in time do not break a series."""
    return signal_windows(
        clean, ["series_id"], ["open_time"], "close", size, stride, bucket=day_bucket("open_time")
    )


def return_windows(clean: DataFrame, size: int = SIZE, stride: int = STRIDE) -> DataFrame:
    """Windows of ``size`` log returns ``ln(close_t / close_(t-1))`` per series.

    Return ``t`` belongs to bar ``t + 1``; a window of returns ``[s, s + size)``
    is the bar window ``[s, s + size]``, so it is formed as a bar window one
    longer and differenced inside the row.
    """
    positioned = with_positions(clean, ["series_id"], ["open_time"], day_bucket("open_time"))
    w = window_rows(positioned, ["series_id"], size + 1, stride, {"v": "close", "t": "open_time"})
    closes = F.transform("rows", lambda r: r["v"])
    return w.select(
        "series_id",
        "window_id",
        "start_pos",
        (F.col("end_pos") - 1).alias("end_pos"),
        F.col("rows")[1]["t"].alias("window_start"),
        F.col("rows")[size]["t"].alias("window_end"),
        F.transform(F.slice(closes, 2, size), lambda v, i: F.log(v / F.get(closes, i))).alias("signal"),
    )


def candle_close_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete 64-close window (stride 16) of every clean candle series."""
    return close_windows(read_clean_candles(spark, tables_dir))


def candle_return_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete 64-return window (stride 16) of every clean candle series."""
    return return_windows(read_clean_candles(spark, tables_dir))


#: A live forecast runs so many seconds after a window's last bar has closed.
DECISION_DELAY_S = 5


def decision_time(window_end: str, interval_s: str) -> Column:
    """When a live forecast on the window that ends with the bar at ``window_end`` is made."""
    return F.expr(f"{window_end} + make_dt_interval(0, 0, 0, {interval_s} + {DECISION_DELAY_S})")


def window_lookahead_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose closes a live forecast could not have known: bars that came late, or were revised later.

    Every bar of a window is compared with the record of that bar that was the latest received when the forecast had to be made.
    ``usable_live`` marks windows whose closes were all there and are still the same.
    """
    positioned = with_positions(read_clean_candles(spark, tables_dir), ["series_id"], ["open_time"], day_bucket("open_time"))
    fields = {"open_time": "open_time", "close": "close", "interval_s": "interval_s"}
    last = F.col("rows")[SIZE - 1]
    windows = window_rows(positioned, ["series_id"], SIZE, STRIDE, fields).select(
        "series_id", "window_id", last["open_time"].alias("window_end"), last["interval_s"].alias("_interval"), "rows"
    )
    bars = windows.select("series_id", "window_id", "window_end", decision_time("window_end", "_interval").alias("decision_time"), F.explode("rows").alias("_bar")).select(
        "series_id", "window_id", "window_end", "decision_time", F.col("_bar.open_time").alias("open_time"), F.col("_bar.close").alias("close")
    )
    records = read_table(spark, tables_dir, "candles").select("series_id", "open_time", "received_at", "candle_id", "close")
    # A bar has a handful of records and is in four windows, so its rows are few.
    found = as_of_join(bars, records, ["series_id", "open_time"], "decision_time", "received_at", ["candle_id"], long_keys=False)
    missing = F.col("known").isNull()
    counted = found.groupBy("series_id", "window_id", "window_end", "decision_time").agg(
        F.count_if(missing).cast("int").alias("missing_bars"),
        F.count_if(~missing & ~F.col("known.close").eqNullSafe(F.col("close"))).cast("int").alias("changed_bars"),
    )
    return counted.withColumn("usable_live", (F.col("missing_bars") == 0) & (F.col("changed_bars") == 0))


def return_window_acf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autocorrelation at lags 1-10 of log returns over 64-return windows."""
    w = candle_return_windows(spark, tables_dir)
    return acf_features(w, NLAGS, id_cols=["series_id", "window_id", "window_end"])


def event_windows(spark: SparkSession, tables_dir: str, size: int = SIZE, stride: int = STRIDE) -> DataFrame:
    """Windows of each event type's values, ordered by ``(ts, event_id, value)``.

    Exact repeated rows count once; rows without a time or value are left out.
    A NULL event type is a series of its own.
    """
    events = read_table(spark, tables_dir, "events").where(F.col("ts").isNotNull() & F.col("value").isNotNull())
    # Copies are dropped inside the numbering shuffle rather than by a shuffle of their own.
    return signal_windows(
        events, ["event_type"], ["ts", "event_id", "value"], "value", size, stride, bucket=hour_bucket("ts"),
        distinct_rows=True,
    )


def event_window_acf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How autocorrelated is each event type's value over its last 64 events (stride 16)."""
    return acf_features(event_windows(spark, tables_dir), NLAGS, id_cols=["event_type", "window_id", "window_end"])


def book_mid_acf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autocorrelation of order-book mid prices over 64-snapshot windows per market and venue."""
    mids = valid_mids(read_table(spark, tables_dir, "book_snapshots"))
    w = signal_windows(
        mids, ["symbol", "venue"], ["snapshot_time", "update_seq"], "mid", SIZE, STRIDE,
        bucket=hour_bucket("snapshot_time"),
    )
    return acf_features(w, NLAGS, id_cols=["symbol", "venue", "window_id", "window_end"])


def incremental_window_features(
    spark: SparkSession, tables_dir: str, cutoff: str = "2024-06-01 00:00:00", state_dir: str | None = None
) -> DataFrame:
    """Window ACF features built from candles received before ``cutoff``, then updated with the rest.

    Returns every window in either state with ``inserted``, ``updated``,
    ``deleted`` or ``unchanged``; the stored tables live in ``state_dir``
    (a fresh folder below the shared folder by default), and rerunning with the
    same ``state_dir`` resumes without repeating a batch.
    """
    from signalframe.streaming.incremental import run_batches

    candles = read_table(spark, tables_dir, "candles")
    limit = F.lit(cutoff).cast("timestamp_ntz")
    batches = [candles.where(F.col("received_at") < limit), candles.where(F.col("received_at") >= limit)]
    return run_batches(spark, state_dir or fresh_dir(spark, "incremental_window_features"), batches)
