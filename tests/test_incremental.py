"""Incremental window maintenance against two full batch computations."""

from __future__ import annotations

import re
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.operators.features import acf_features
from signalframe.operators.positions import with_positions
from signalframe.plans.windows import close_windows, incremental_window_features
from signalframe.sources.candles import clean_candles
from signalframe.sources.schemas import SCHEMAS
from signalframe.sources.tables import read_table
from signalframe.streaming import candles as streaming_candles
from signalframe.streaming import incremental
from tests.conftest import close, data_dir

CUTOFF = "2024-06-01 00:00:00"
ACF = [f"ACF_lag_{k}" for k in range(1, 11)]


def batch_state(candles):
    w = close_windows(clean_candles(candles))
    feats = acf_features(w, 10, id_cols=["series_id", "window_id", "window_end"])
    return {(r.series_id, r.window_id): (r.window_end, [r[c] for c in ACF]) for r in feats.collect()}


@pytest.mark.parametrize("scale,block", [("sf0.01", None), ("odd", None), ("sf0.01", 3)])
def test_changes_match_two_batch_states(spark, scale, block, tmp_path, monkeypatch):
    if block is not None:
        # Tiny window blocks, so that revisions rewrite some blocks of a series and keep others.
        monkeypatch.setattr(streaming_candles, "WINDOW_BLOCK", block)
    folder = data_dir(scale)
    candles = read_table(spark, folder, "candles")
    limit = F.lit(CUTOFF).cast("timestamp_ntz")
    before = batch_state(candles.where(F.col("received_at") < limit))
    after = batch_state(candles)
    got = {
        (r.series_id, r.window_id): r
        for r in incremental_window_features(spark, folder, CUTOFF, state_dir=str(tmp_path / "state")).collect()
    }
    assert set(got) == set(before) | set(after)
    for key, r in got.items():
        if key not in before:
            assert r.change == "inserted"
        elif key not in after:
            assert r.change == "deleted" and r.window_end is None
            continue
        else:
            same = before[key][0] == after[key][0] and close(before[key][1], after[key][1], 0, 0)
            assert r.change == ("unchanged" if same else "updated"), key
        assert r.window_end == after[key][0]
        assert close([r[c] for c in ACF], after[key][1], 1e-12, 1e-12)


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_a_stopped_batch_is_neither_lost_nor_repeated(spark, tmp_path, monkeypatch, writes):
    """Stop the second batch at each of its writes (candles, changes, windows, marker), then run again."""
    from signalframe.streaming import tables

    candles = read_table(spark, data_dir("sf0.001"), "candles")
    limit = F.lit(CUTOFF).cast("timestamp_ntz")
    batches = [candles.where(F.col("received_at") < limit), candles.where(F.col("received_at") >= limit)]
    expected = sorted(map(str, incremental.run_batches(spark, str(tmp_path / "whole"), batches).collect()))
    state = str(tmp_path / "stopped")
    incremental.apply_batch(spark, state, 1, batches[0])
    done = []

    def stopping(write):
        def run(*args, **kwargs):
            done.append(write)
            if len(done) == writes:
                raise InterruptedError
            return write(*args, **kwargs)

        return run

    with monkeypatch.context() as m:
        for module, name in [(incremental, "write_features"), (incremental, "write_table"), (streaming_candles, "write_features"), (tables, "write_features")]:
            m.setattr(module, name, stopping(getattr(module, name)))
        with pytest.raises(InterruptedError):
            incremental.apply_batch(spark, state, 2, batches[1])
    assert sorted(map(str, incremental.run_batches(spark, state, batches).collect())) == expected


def hourly_bars(spark, hours, series=(1, 2), closes="20 + sin(h)", delay=1, first_id=0):
    """Made-up hourly candles of ``series``; ``hours`` count from the start of 2024 and may be NULL."""
    rows = spark.createDataFrame([(s, h) for s in series for h in hours], "series_id long, h int")
    made = rows.withColumn("close", F.expr(closes)).withColumn("open_time", F.expr("timestamp_ntz'2024-01-01' + make_dt_interval(0, h)"))
    schema = {f.name: f.dataType for f in SCHEMAS["candles"].fields}
    values = {
        "candle_id": F.expr(f"coalesce(series_id, 0) * 100000 + coalesce(h, 9999) + {first_id}"), "interval_s": F.lit(3600),
        "received_at": F.expr(f"coalesce(open_time, timestamp_ntz'2024-01-01') + make_dt_interval(0, {delay})"),
        "open": F.col("close"), "high": F.col("close"), "low": F.col("close"), "close": F.col("close"),
        "series_id": F.col("series_id"), "open_time": F.col("open_time"),
    }
    return made.select(*[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in schema.items()])


def stored_windows(spark, state):
    rows = streaming_candles.read_window_acf(spark, f"{state}/windows").collect()
    return {(r.series_id, r.window_id): (r.window_end, [r[c] for c in ACF]) for r in rows}


def test_only_bars_near_the_changes_are_numbered_again(spark, tmp_path, monkeypatch):
    numbered = []

    def counting(bars, *args, **kwargs):
        numbered.append(bars.count())
        return with_positions(bars, *args, **kwargs)

    monkeypatch.setattr(streaming_candles, "with_positions", counting)
    batches = [
        hourly_bars(spark, range(1000)),
        hourly_bars(spark, range(1000, 1020)),
        hourly_bars(spark, [990], series=[2], closes="-1", delay=99, first_id=50000),  # an invalid revision takes a bar away
        hourly_bars(spark, [1020], series=[3]),
    ]
    state = str(tmp_path)
    for number, batch in enumerate(batches, 1):
        incremental.apply_batch(spark, state, number, batch)
    assert numbered[0] == 2000
    assert max(numbered[1:]) <= 2 * (64 + 16 + 20)
    assert stored_windows(spark, state) == batch_state(reduce(DataFrame.unionByName, batches))


def test_bars_without_a_time_or_series_and_repeated_candles(spark, tmp_path):
    """A bar without a time comes first in its series and shifts every window; bars without a series have no windows."""
    batches = [
        hourly_bars(spark, range(200)),
        hourly_bars(spark, [None, *range(200, 220)], series=[1]),
        hourly_bars(spark, range(210, 240), series=[1, None]),
        hourly_bars(spark, range(230, 240), series=[1]),
        hourly_bars(spark, []),
    ]
    for number, batch in enumerate(batches, 1):
        incremental.apply_batch(spark, str(tmp_path), number, batch)
    whole = reduce(DataFrame.unionByName, batches).where("series_id IS NOT NULL")
    assert stored_windows(spark, str(tmp_path)) == batch_state(whole)


def test_a_merge_reads_only_the_days_it_touches(spark, tmp_path, monkeypatch):
    plans = []

    def noting(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return latest_per_bar(rows)

    latest_per_bar = streaming_candles.latest_per_bar
    monkeypatch.setattr(streaming_candles, "latest_per_bar", noting)
    path = str(tmp_path / "table")
    for hours in (range(100), range(90, 110)):
        streaming_candles.merge_candle_batch(hourly_bars(spark, hours), path)
    filters = re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", plans[-1], re.S)[1]
    assert "open_date" in filters and "IN" in filters, plans[-1]
    assert streaming_candles.read_clean_table(spark, path).count() == 220
