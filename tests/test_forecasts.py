"""Forecasts from history, against direct evaluations of their definitions with NumPy."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from signalframe.operators import neighbours
from signalframe.operators.replay import live_windows
from signalframe.plans import forecasts, training, windows
from signalframe.sources.candles import invalid_reason
from signalframe.sources.tables import read_table
from tests.conftest import close, data_dir


def _similarities(query, history):
    """Correlations rounded to 9 decimals."""
    a = np.asarray(history, float) - np.mean(history, axis=1, keepdims=True)
    b = np.asarray(query, float) - np.mean(query)
    return np.round(a @ b / np.sqrt((a**2).sum(axis=1) * (b**2).sum()), 9)


@pytest.mark.parametrize("block, cells", [(2048, 4096), (7, 4096), (40, 1)])
def test_similar_windows_equal_a_full_search(spark, monkeypatch, block, cells):
    """Copies at other scales tie; constant and broken windows are similar to none."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
    monkeypatch.setattr(neighbours, "MAX_CELLS", cells)
    rng = np.random.default_rng(5)
    walks = [np.cumsum(rng.normal(size=16)).tolist() for _ in range(300)]
    walks += [[4 * v for v in w] for w in walks[:60]] + [walks[0]] * 40
    odd = [[2.5] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0, 2.0, 4.0] * 5, None]
    history = [(i % 7, i, f"w{i}", w) for i, w in enumerate(walks + odd)]
    asked = [(i, w) for i, w in enumerate([*walks[:25], *[np.cumsum(rng.normal(size=16)).tolist() for _ in range(40)], *odd])]
    found = neighbours.similar_windows(
        spark.createDataFrame(asked, "q long, signal array<double>").repartition(3),
        spark.createDataFrame(history, "s int, w int, name string, signal array<double>").repartition(4),
        ["q"], ["s", "w"], 5, keep=["name"],
    )
    assert found.columns == ["q", "rank", "similarity", "similar_s", "similar_w", "similar_name"]
    got = {(r["q"], r["rank"]): tuple(r)[2:] for r in found.collect()}
    usable = sorted(history[: len(walks)])
    expected = {}
    for q, signal in asked[: -len(odd)]:
        sims = _similarities(signal, [h[3] for h in usable])
        for rank, at in enumerate(np.argsort(-sims, kind="stable")[:5], 1):
            expected[q, rank] = (sims[at], *usable[at][:3])
    assert {k: v[1:] for k, v in got.items()} == {k: v[1:] for k, v in expected.items()}
    assert all(close(got[k][0], v[0], abs_=2e-9) for k, v in expected.items())


def test_a_query_is_sent_once_however_many_cells_it_is_compared_with(spark, monkeypatch):
    sent, compared = [], neighbours._compared

    def counted(asked, *rest):
        sent.append(asked.count())
        return compared(asked, *rest)

    monkeypatch.setattr(neighbours, "_compared", counted)
    noise = np.random.default_rng(5).normal(size=(430, 16)).tolist()
    windows = spark.createDataFrame(list(enumerate(noise)), "w int, signal array<double>")
    assert neighbours.similar_windows(windows.where("w < 30"), windows.where("w >= 30"), ["w"], ["w"], 5).count() == 150
    assert len(sent) == 2 and max(sent) <= 30


def test_similar_windows_of_short_and_empty_histories(spark):
    schema = "w int, signal array<double>"
    asked = spark.createDataFrame([(1, [1.0, 2.0, 4.0])], schema)
    short = spark.createDataFrame([(1, [2.0, 1.0, 0.0]), (2, [1.0, 2.0, 3.0])], schema)
    assert [r["similar_w"] for r in neighbours.similar_windows(asked, short, ["w"], ["w"], 5).sort("rank").collect()] == [2, 1]
    assert neighbours.similar_windows(asked, short.where("w > 2"), ["w"], ["w"], 5).count() == 0
    assert neighbours.similar_windows(asked.where("w > 2"), short, ["w"], ["w"], 5).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_analog_direction_forecast(spark, scale):
    tables = data_dir(scale)
    labels = {(r["series_id"], r["open_time"]): r["label"] for r in read_table(spark, tables, "direction_labels").where("horizon = 1").collect()}
    ranges = read_table(spark, tables, "split_ranges").collect()
    rows = []
    for w in windows.candle_close_windows(spark, tables).collect():
        split = next((r["split"] for r in ranges if r["start_time"] <= w["window_end"] < r["end_time"]), None)
        rows.append((w["series_id"], w["window_id"], split, labels.get((w["series_id"], w["window_end"])), w["signal"]))
    train = sorted(r for r in rows if r[2] == "train" and r[3] is not None and len(set(r[4])) > 1)
    result = forecasts.analog_direction_forecast(spark, tables)
    got = {(r["series_id"], r["window_id"]): tuple(r)[2:] for r in result.collect()}
    asked = [r for r in rows if r[2] in ("val", "test")]
    assert len(got) == len(asked) > 0
    for *key, split, label, signal in asked:
        sims = _similarities(signal, [t[4] for t in train])
        best = np.argsort(-sims, kind="stable")[:10]
        assert close(got[tuple(key)], (split, label, 10, float(np.mean([train[i][3] for i in best])), float(sims[best[0]])), abs_=2e-9)
    for split in ("val", "test"):
        up, down = ([got[tuple(r[:2])][3] for r in asked if r[2] == split and r[3] == label] for label in (1, 0))
        wins = np.mean([(a > b) + (a == b) / 2 for a in up for b in down])
        assert close(result.schema["up_share"].metadata[f"auc_{split}"], float(wins))


def _known_closes(records, end, decision, size):
    """``records`` of one series as (open_time, received_at, candle_id, close or None)."""
    latest: dict = {}
    for at, received, candle, close_ in records:
        if at <= end and received <= decision:
            latest[at] = max(latest.get(at, (datetime.min, 0, None)), (received, candle, close_), key=lambda r: r[:2])
    closes = [latest[at][2] for at in sorted(latest) if latest[at][2] is not None][-size:]
    return closes if len(closes) == size else None


def test_live_windows_look_back_past_late_and_invalid_bars(spark):
    """A long stretch of bars came late, and another has an invalid revision."""
    start, minute = datetime(2024, 5, 1), timedelta(minutes=1)
    rows = []
    for i in range(400):
        received = start + i * minute + (timedelta(days=1) if 100 <= i < 250 else minute)
        rows.append((i, start + i * minute, received, 5.0 + i))
        if 300 <= i < 320:
            rows.append((1000 + i, start + i * minute, start + 330 * minute, -1.0))
    records = spark.createDataFrame(rows, "candle_id long, open_time timestamp_ntz, received_at timestamp_ntz, close double").selectExpr(
        "1L AS series_id", "60 AS interval_s", "*", "close AS open", "close AS high", "close AS low"
    )
    asked = [(i, start + i * minute, start + (i + 1) * minute + timedelta(seconds=5)) for i in (5, 12, 99, 260, 310, 329, 399)]
    found = live_windows(records, spark.createDataFrame(asked, "id int, window_end timestamp_ntz, decision_time timestamp_ntz").selectExpr("1L AS series_id", "*"), 12)
    known = [(at, received, candle, c if c > 0 else None) for candle, at, received, c in rows]
    assert {r["id"]: r["signal"] for r in found.collect()} == {i: _known_closes(known, end, at, 12) for i, end, at in asked}


def test_live_forecast_replay(spark):
    tables = data_dir("sf0.01")
    replay = {(r["series_id"], r["window_id"]): r for r in forecasts.live_forecast_replay(spark, tables).collect()}
    scored = {(r["series_id"], r["window_id"]): r for r in training.direction_classifier(spark, tables).collect()}
    assert replay.keys() == scored.keys() and replay
    records: dict = {}
    for r in read_table(spark, tables, "candles").withColumn("reason", invalid_reason()).collect():
        records.setdefault(r["series_id"], []).append((r["open_time"], r["received_at"], r["candle_id"], None if r["reason"] else r["close"]))
    final = {(r["series_id"], r["window_id"]): r["signal"] for r in windows.candle_close_windows(spark, tables).collect()}
    decisions = {(r["series_id"], r["window_id"]): r["decision_time"] for r in windows.window_lookahead_audit(spark, tables).collect()}
    for key, row in replay.items():
        live = _known_closes(records[key[0]], scored[key]["window_end"], decisions[key], 64)
        assert row["decision_time"] == decisions[key] and row["label"] == scored[key]["label"]
        assert row["same_closes"] == (live == final[key])
        assert (row["live_score"] is None) == (live is None)
        assert close(row["final_score"], scored[key]["probability_up"], abs_=1e-6)
        assert not row["same_closes"] or row["live_score"] == row["final_score"]
