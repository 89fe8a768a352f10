"""Series as they were known at an earlier time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.operators.positions import day_bucket, with_positions
from signalframe.session import materialize
from signalframe.sources.candles import invalid_reason

#: A window is first looked for in so many pieces of its series, each as long as the window.
PIECES = 3


def live_windows(records: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The latest ``size`` clean closes of a series up to ``window_end``, from the candle records received by ``decision_time``.

    ``wanted`` has ``series_id``, ``window_end`` (the time of a bar with at least one record), ``decision_time`` and columns that tell its
    rows apart; each is returned with ``signal``, which is NULL where fewer bars were known. Of a bar's records the latest known one counts,
    and the bar is left out if that one is invalid.

    Each series is stored in pieces of ``size`` bars with all their records. Windows that the nearest pieces can't fill, because many
    bars came late or are invalid, look further back, four times as far each time.
    """
    record = F.struct("received_at", "candle_id", F.when(invalid_reason().isNull(), F.col("close")).alias("close"))
    bars = records.groupBy("series_id", "open_time").agg(F.collect_set(record).alias("records"))
    placed = with_positions(bars, ["series_id"], ["open_time"], day_bucket("open_time"))
    pieces = materialize(
        placed.groupBy("series_id", F.floor(F.col("pos") / size).alias("_piece")).agg(F.collect_list(F.struct("open_time", "records")).alias("_bars"))
    )
    columns = wanted.columns
    ends = pieces.select("series_id", F.col("_piece").alias("_last"), F.explode("_bars.open_time").alias("window_end"))
    pending = wanted.join(ends, ["series_id", "window_end"])

    def known_close(bar):
        known = F.filter(bar["records"], lambda r: r["received_at"] <= F.col("decision_time"))
        return F.struct(bar["open_time"].alias("open_time"), F.array_max(known)["close"].alias("close"))

    known = F.filter(F.transform("_bars", known_close), lambda b: b["close"].isNotNull() & (b["open_time"] <= F.col("window_end")))
    latest = F.slice(F.reverse(F.array_sort(F.flatten(F.collect_list("_known")))), 1, size)
    found, depth = [], PIECES
    while True:
        reached = F.greatest(F.col("_last") - depth + 1, F.lit(0))
        searched = pending.withColumn("_piece", F.explode(F.sequence(reached, F.col("_last")))).join(pieces, ["series_id", "_piece"])
        tried = materialize(searched.select(*columns, "_last", known.alias("_known")).groupBy(*columns, "_last").agg(latest.alias("_latest")))
        full = F.size("_latest") == size
        ended = full | (F.col("_last") < depth)
        found.append(tried.where(ended).select(*columns, F.when(full, F.reverse("_latest.close")).alias("signal")))
        pending = tried.where(~ended).select(*columns, "_last")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, found)
        depth *= 4
