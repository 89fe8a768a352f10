"""Sliding windows over ordered series and signal flattening.

A window ``w`` of a series covers positions ``[w * stride, w * stride + size)``;
only complete windows are emitted. Windows are formed per *block* of
``block_rows`` consecutive positions: each block also receives the last
``size - 1`` rows of the block before it, is collected in order, and emits the
windows that end inside it. Work per group is bounded by
``block_rows + size - 1`` rows whatever the length of the series, and the extra
shuffle volume is ``(size - 1) / block_rows``. Results do not depend on
``block_rows``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.functions.arrays import flatten_2d
from signalframe.operators.positions import with_positions

DEFAULT_BLOCK_ROWS = 8192


def work_partitions(spark) -> int:
    """Partition count for CPU-bound stages: the session's shuffle partition setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``partitions`` tasks (by default ``work_partitions``).

    Row-wise feature work is CPU-bound; a table stored as a few large row
    groups would otherwise run it in a few tasks.
    """
    return df.repartition(partitions or work_partitions(df.sparkSession))


def _check(size: int, stride: int) -> None:
    if size < 1:
        raise ValueError("window size must be at least 1")
    if stride < 1:
        raise ValueError("window stride must be at least 1")


def window_rows(
    positioned: DataFrame,
    keys: Sequence[str],
    size: int,
    stride: int,
    fields: Mapping[str, Column | str],
    pos_col: str = "pos",
    count_col: str = "series_rows",
    drop_last: int = 0,
    block_rows: int | None = None,
    first_window_col: str | None = None,
) -> DataFrame:
    """Complete windows over a table that already has positions.

    Returns ``keys…, window_id, start_pos, end_pos, rows`` where ``rows`` is the
    window's ``struct(pos, fields…)`` array in position order. ``drop_last``
    excludes windows ending in the last ``drop_last`` rows of a series.
    ``first_window_col`` names a per-series column with the first window to
    emit; the table then only needs the rows from that window's start on.
    """
    _check(size, stride)
    keys = list(keys)
    block = int(block_rows or max(DEFAULT_BLOCK_ROWS, 4 * size))
    block = max(block, size)
    overlap = size - 1
    entry = F.struct(
        F.col(pos_col).alias("pos"),
        *[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()],
    )
    own = F.floor(F.col(pos_col) / F.lit(block)).cast("long")
    blocks = F.when(
        F.lit(overlap > 0) & (F.pmod(F.col(pos_col), F.lit(block)) >= F.lit(block - overlap)),
        F.array(own, own + 1),
    ).otherwise(F.array(own))
    # An explicit partition count: AQE would coalesce this shuffle by bytes,
    # but the windows formed from it carry CPU-heavy feature work.
    first = F.col(first_window_col) if first_window_col else F.lit(0).cast("long")
    grouped = (
        positioned.select(
            *keys, F.col(count_col).alias("_n"), first.alias("_first"), entry.alias("_e"),
            F.explode(blocks).alias("_block"),
        )
        .repartition(work_partitions(positioned.sparkSession), *keys, "_block")
        .groupBy(*keys, "_block")
        .agg(F.array_sort(F.collect_list("_e")).alias("_rows"), F.max("_n").alias("_n"), F.max("_first").alias("_first"))
    )
    first_end = F.col("_block") * block
    last_end = F.least((F.col("_block") + 1) * block - 1, F.col("_n") - 1 - drop_last)
    w_lo = F.greatest(F.col("_first"), F.ceil((first_end - overlap) / F.lit(stride))).cast("long")
    w_hi = F.floor((last_end - overlap) / F.lit(stride)).cast("long")
    p0 = F.col("_rows")[0]["pos"]
    windows = F.when(
        w_hi >= w_lo,
        F.transform(
            F.sequence(w_lo, w_hi),
            lambda w: F.struct(
                w.alias("window_id"),
                F.slice(F.col("_rows"), (w * stride - p0 + 1).cast("int"), size).alias("rows"),
            ),
        ),
    ).otherwise(F.array())
    return grouped.select(*keys, F.explode(windows).alias("_w")).select(
        *keys,
        F.col("_w.window_id").alias("window_id"),
        (F.col("_w.window_id") * stride).alias("start_pos"),
        (F.col("_w.window_id") * stride + size - 1).alias("end_pos"),
        F.col("_w.rows").alias("rows"),
    )


def signal_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str | Column,
    size: int,
    stride: int = 1,
    bucket: Column | None = None,
    time_col: str | None = None,
    block_rows: int | None = None,
    distinct_rows: bool = False,
) -> DataFrame:
    """Complete sliding windows by row count; tumbling when ``stride == size``.

    Returns ``keys…, window_id, start_pos, end_pos, window_start, window_end,
    signal``. ``window_start`` and ``window_end`` are ``time_col`` (default: the
    first order column) of the first and last row, so features computed from a
    window never look past its last row. ``order`` must be unique within a key;
    ``bucket`` (a non-decreasing function of the order, such as the day) spreads
    the numbering of one long series over many tasks; without one, a timestamp
    or date first order column is bucketed by hour or day. With ``distinct_rows``
    exact repeated rows of ``df`` count once (see ``with_positions``).
    """
    _check(size, stride)
    time_col = time_col or order[0]
    positioned = with_positions(df, keys, order, bucket, distinct_rows=distinct_rows)
    w = window_rows(
        positioned, keys, size, stride, {"v": value, "t": time_col}, block_rows=block_rows
    )
    out = w.select(
        *keys,
        "window_id",
        "start_pos",
        "end_pos",
        F.col("rows")[0]["t"].alias("window_start"),
        F.col("rows")[size - 1]["t"].alias("window_end"),
        F.transform("rows", lambda r: r["v"]).cast("array<double>").alias("signal"),
    )
    return out.withMetadata("signal", {"window_size": size})


def flatten_signal(df: DataFrame, signal: str = "signal_2d", out: str = "signal") -> DataFrame:
    """Replace a nested numeric array column by its row-major 1-D ``array<double>``."""
    return df.withColumn(out, flatten_2d(F.col(signal)))
