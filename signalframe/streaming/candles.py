"""Streaming maintenance of the clean candle table and of candle-window features.

The latest-record table keeps, per ``(series_id, open_time)``, the record with
the latest ``received_at`` (ties: larger ``candle_id``) together with its
``reason`` (NULL when valid). Keeping invalid latest records means an invalid
revision is never replaced by an older one that arrives later; the clean table
is the valid subset. The table is partitioned by the bar's date, so a batch of
late or revised bars rewrites only the days it touches.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalframe.operators.features import acf_features
from signalframe.operators.positions import day_bucket, with_positions
from signalframe.operators.windows import window_rows
from signalframe.plans.windows import NLAGS, SIZE as WINDOW_SIZE, STRIDE as WINDOW_STRIDE
from signalframe.sources.candles import CANDLE_COLUMNS, invalid_reason
from signalframe.sources.schemas import SCHEMAS
from signalframe.sources.storage import write_features
from signalframe.session import materialize
from signalframe.streaming.tables import read_if_exists, upsert_partitions

DATE_COL = "open_date"


def latest_per_bar(candles: DataFrame) -> DataFrame:
    """Latest record per bar (all candle columns) with its invalid reason."""
    others = [c for c in CANDLE_COLUMNS if c not in ("received_at", "candle_id", "series_id", "open_time")]
    latest = candles.groupBy("series_id", "open_time").agg(
        F.max(F.struct("received_at", "candle_id", *others)).alias("_r")
    )
    flat = latest.select(
        *[F.col(f"_r.{c}").alias(c) if c not in ("series_id", "open_time") else F.col(c) for c in CANDLE_COLUMNS]
    )
    return flat.withColumn("reason", invalid_reason()).withColumn(DATE_COL, F.to_date("open_time"))


def merge_candle_batch(batch: DataFrame, table_path: str) -> DataFrame:
    """Upsert one batch of delivered candles; returns the earliest ``open_time`` it delivered for each series and day."""
    days = batch.groupBy("series_id", F.to_date("open_time").alias(DATE_COL))
    changed = materialize(days.agg(F.min("open_time").alias("open_time")))
    touched = [r[DATE_COL] for r in changed.select(DATE_COL).distinct().collect()]
    upsert_partitions(batch, table_path, DATE_COL, touched, latest_per_bar_merge, CANDLE_COLUMNS)
    return changed


def latest_per_bar_merge(rows: DataFrame) -> DataFrame:
    return latest_per_bar(rows.select(*CANDLE_COLUMNS))


def read_clean_table(spark: SparkSession, table_path: str, since: date | None = None) -> DataFrame:
    """The clean candle table: valid latest records only, candle columns; with ``since`` only the days from then on are read."""
    df = read_if_exists(spark, table_path)
    if df is None:
        return spark.createDataFrame([], SCHEMAS["candles"])
    if since is not None:
        df = df.where(F.col(DATE_COL) >= F.lit(since))
    return df.where(F.col("reason").isNull()).select(*CANDLE_COLUMNS)


def candle_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Delivered candle files of ``source_dir`` as a stream, read with the declared schema."""
    return (
        spark.readStream.schema(SCHEMAS["candles"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def start_candle_dedupe(stream: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Maintain the clean candle table from a stream of delivered candles."""
    return (
        stream.writeStream.foreachBatch(lambda batch, _epoch: merge_candle_batch(batch, table_path))
        .option("checkpointLocation", checkpoint_path)
        .start()
    )


# The window table is partitioned by series and by block of window ids, so a
# late or revised bar rewrites only the blocks from its first affected window
# on, not the whole history of a long series.
WINDOW_BLOCK_COL = "window_block"
WINDOW_BLOCK = 4096
WINDOW_PARTITION = ["series_id", WINDOW_BLOCK_COL]


def window_block(window_id: Column) -> Column:
    return F.floor(window_id / F.lit(WINDOW_BLOCK)).cast("long")


ACF_COLUMNS = [f"ACF_lag_{k}" for k in range(1, NLAGS + 1)]
WINDOW_COLUMNS = ["series_id", "window_id", "window_end", *ACF_COLUMNS]


def first_changed_windows(starts: DataFrame, windows: DataFrame | None) -> DataFrame:
    """From which window on each series must be rebuilt, and after which bar its numbering can resume.

    ``starts`` has the earliest changed bar ``_t_min`` of each series, and ``windows`` the stored windows. Windows that
    end before that bar stay as they are; ``_w_first`` is the next one. The stored window that ends before
    ``_w_first`` begins tells a position: ``_known`` bars lie up to ``_after``, its last one. Without such a window
    ``_known`` is 0 and ``_after`` NULL.
    """
    if windows is None:
        return starts.select(
            "series_id", F.lit(0).cast("long").alias("_w_first"),
            F.lit(None).cast("timestamp_ntz").alias("_after"), F.lit(0).cast("long").alias("_known"),
        )
    ends = windows.select(F.col("series_id").cast("long").alias("series_id"), "window_id", "window_end")
    kept = ends.join(starts, ["series_id"]).where(F.col("window_end") < F.col("_t_min"))
    first = starts.select("series_id").join(
        kept.groupBy("series_id").agg((F.max("window_id") + 1).alias("_w_first")), ["series_id"], "left"
    ).fillna(0, ["_w_first"])
    before = F.col("_w_first") - math.ceil(WINDOW_SIZE / WINDOW_STRIDE)
    last = ends.select("series_id", F.col("window_id").alias("_w_last"), F.col("window_end").alias("_after"))
    found = first.withColumn("_w_last", before).join(last, ["series_id", "_w_last"], "left")
    known = F.when(F.col("_after").isNotNull(), F.col("_w_last") * WINDOW_STRIDE + WINDOW_SIZE).otherwise(0)
    return found.select("series_id", "_w_first", "_after", known.alias("_known"))


def refresh_window_acf(
    spark: SparkSession, table_path: str, windows_path: str, changed: DataFrame,
    save_changes: Callable[[DataFrame], None] | None = None,
) -> None:
    """Rebuild the ACF windows that the changed bars can affect and merge them into the window table.

    ``changed`` holds ``series_id, open_time`` of bars whose latest record was
    written (new, revised or now invalid), at least the earliest of each series.
    Positions of a series only shift from its earliest changed bar on, so windows
    ending before it keep their values. Their stored ends also tell the position
    of a bar shortly before the first window that can change: only the bars after
    it are read, numbered and formed into windows, not the series' history. Only the
    window blocks from that window's block on are rewritten: each keeps its
    windows before the first changed one and takes the rebuilt ones. With
    ``save_changes`` the rebuilt windows are compared with the stored ones and
    every window of a rewritten block is passed to it with a ``change`` of
    ``inserted``, ``updated``, ``deleted`` or ``unchanged``, before the window table is touched.
    """
    existing = read_if_exists(spark, windows_path)
    # A bar without a time comes before all others and shifts every window, so it counts as the earliest.
    timed = F.count("open_time") == F.count(F.lit(1))
    starts = materialize(changed.groupBy("series_id").agg(F.when(timed, F.min("open_time")).alias("_t_min")))
    first_window = materialize(first_changed_windows(starts, existing))
    whole, since = first_window.agg(F.count_if(F.col("_after").isNull()), F.to_date(F.min("_after"))).first()
    recent = read_clean_table(spark, table_path, None if whole else since).join(first_window, ["series_id"]).where(
        F.col("_after").isNull() | (F.col("open_time") > F.col("_after"))
    )
    positioned = with_positions(
        recent.select("series_id", "open_time", "close", "_w_first", "_known"), ["series_id"], ["open_time"], day_bucket("open_time")
    )
    tail = positioned.withColumns(
        {"pos": F.col("pos") + F.col("_known"), "series_rows": F.col("series_rows") + F.col("_known")}
    ).where(F.col("pos") >= F.col("_w_first") * WINDOW_STRIDE)
    w = window_rows(
        tail, ["series_id"], WINDOW_SIZE, WINDOW_STRIDE, {"v": "close", "t": "open_time"},
        first_window_col="_w_first",
    ).select(
        "series_id", "window_id",
        F.col("rows")[WINDOW_SIZE - 1]["t"].alias("window_end"),
        F.transform("rows", lambda r: r["v"]).alias("signal"),
    )
    rebuilt = materialize(acf_features(w, NLAGS, id_cols=["series_id", "window_id", "window_end"]))

    if existing is not None:
        # Blocks before the first changed window's block are neither read nor rewritten.
        old_blocks = existing.join(first_window, ["series_id"]).where(
            F.col(WINDOW_BLOCK_COL) >= window_block(F.col("_w_first"))
        )
        old = old_blocks.where(F.col("window_id").isNotNull()).select(*WINDOW_COLUMNS, "_w_first")
        kept = old.where(F.col("window_id") < F.col("_w_first")).select(*WINDOW_COLUMNS)
        old_tail = old.where(F.col("window_id") >= F.col("_w_first")).select(*WINDOW_COLUMNS)
        touched_blocks = old_blocks.select("series_id", WINDOW_BLOCK_COL)
    else:
        kept = old_tail = spark.createDataFrame([], rebuilt.schema)
        touched_blocks = None
    if save_changes:
        unchanged = kept.select("series_id", "window_id", "window_end", F.lit("unchanged").alias("change"), *ACF_COLUMNS)
        save_changes(classify_changes(old_tail, rebuilt).unionByName(unchanged))
    # One tombstone row per rewritten block (every stored block from the first
    # changed one on, and that block itself), so a block left without windows
    # is still replaced; readers skip rows without a window id.
    blocks = first_window.select("series_id", window_block(F.col("_w_first")).alias(WINDOW_BLOCK_COL))
    if touched_blocks is not None:
        blocks = blocks.unionByName(touched_blocks)
    tombstones = blocks.distinct().select(
        "series_id",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in rebuilt.schema.fields if f.name != "series_id"],
        WINDOW_BLOCK_COL,
    )
    windows = kept.unionByName(rebuilt).withColumn(WINDOW_BLOCK_COL, window_block(F.col("window_id")))
    merged = materialize(windows.unionByName(tombstones))
    write_features(merged, windows_path, split_col=WINDOW_PARTITION)


def classify_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join of two window states on ``(series_id, window_id)`` with a change label."""
    o = old.select("series_id", "window_id", *[F.col(c).alias(f"_old_{c}") for c in ["window_end", *ACF_COLUMNS]])
    n = new.select("series_id", "window_id", *[F.col(c).alias(f"_new_{c}") for c in ["window_end", *ACF_COLUMNS]])
    j = o.join(n, ["series_id", "window_id"], "full")
    same = None
    for c in ["window_end", *ACF_COLUMNS]:
        eq = F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))
        same = eq if same is None else same & eq
    in_old = F.col("_old_window_end").isNotNull()
    in_new = F.col("_new_window_end").isNotNull()
    change = (
        F.when(~in_old, F.lit("inserted")).when(~in_new, F.lit("deleted"))
        .when(same, F.lit("unchanged")).otherwise(F.lit("updated"))
    )
    return j.select(
        "series_id", "window_id", F.col("_new_window_end").alias("window_end"), change.alias("change"),
        *[F.col(f"_new_{c}").alias(c) for c in ACF_COLUMNS],
    )


def start_window_acf(stream: DataFrame, table_path: str, windows_path: str, checkpoint_path: str) -> StreamingQuery:
    """Keep 64-close window ACF features current as candles stream in."""
    def on_batch(batch: DataFrame, _epoch: int) -> None:
        updates = merge_candle_batch(batch, table_path)
        refresh_window_acf(batch.sparkSession, table_path, windows_path, updates.select("series_id", "open_time"))

    return (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_path)
        .start()
    )


def read_window_acf(spark: SparkSession, windows_path: str) -> DataFrame:
    df = read_if_exists(spark, windows_path)
    cols = ["series_id", "window_id", "window_end", *[f"ACF_lag_{k}" for k in range(1, NLAGS + 1)]]
    if df is None:
        raise ValueError(f"no window table at {windows_path}")
    # The series id is a partition column; its type is inferred from folder names.
    df = df.withColumn("series_id", F.col("series_id").cast("long"))
    return df.where(F.col("window_id").isNotNull()).select(*cols)
