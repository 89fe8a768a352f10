"""Candle jobs without reference SQL against direct pandas/NumPy evaluations.

Clean candles and training rows come from the DuckDB reference SQL (itself
checked against the Spark cleaning in ``test_reference_sql``); windows,
wavelets, periods and sequences are then rebuilt with plain loops.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from signalframe.plans import sequences, training
from tests.conftest import close, data_dir

SCALE = "sf0.01"


def dwt_level(y, h):
    m = len(y)
    out = []
    for o in range((m + len(h) - 1) // 2):
        total = 0.0
        for j, tap in enumerate(h):
            r = (2 * o + 1 - j) % (2 * m)
            total += tap * y[min(r, 2 * m - 1 - r)]
        out.append(total)
    return np.array(out)


FEATURES = ["open", "high", "low", "close", "volume"]


def test_feature_table_round_trip_and_normalisation(spark):
    folder = data_dir(SCALE)
    path = training.store_feature_table(spark, folder)
    stored = spark.read.parquet(path)
    built = training.candle_feature_table(spark, folder).where(F.col("split").isNotNull())
    cols = ["series_id", "window_id", "split", "ACF_lag_1", "D1_energy", "RecurrenceRate", "IMF_1_energy"]
    assert sorted(tuple(r) for r in stored.select(*cols).collect()) == sorted(tuple(r) for r in built.select(*cols).collect())
    counts = {r.split: r.windows for r in training.feature_table_write(spark, folder).collect()}
    assert set(counts) == {"train", "val", "test"} and sum(counts.values()) == spark.read.parquet(path).count()
    scaled = training.feature_normalization(spark, folder).where(F.col("split") == "train")
    stats = scaled.agg(F.avg("ACF_lag_1").alias("m"), F.stddev_pop("ACF_lag_1").alias("s")).first()
    assert abs(stats.m) < 1e-9 and abs(stats.s - 1) < 1e-9


def test_direction_classifier_scores_test_split(spark):
    out = training.direction_classifier(spark, data_dir(SCALE))
    rows = out.collect()
    assert rows and all(0.0 <= r.probability_up <= 1.0 and r.prediction in (0, 1) for r in rows)
    assert len({r.reg_param for r in rows}) == 1
    assert all(not math.isnan(r.val_auc) for r in rows[:1])


def test_book_mid_acf(spark, tmp_path):
    # Made-up order books for the test: two markets on one venue, with
    # invalid levels, empty sides and crossed books mixed in.
    from datetime import datetime, timedelta

    from signalframe.plans import windows
    from signalframe.sources.schemas import SCHEMAS

    rng = np.random.default_rng(11)
    rows, sid = [], 0
    for symbol in ("AAA-USDT", "BBB-USDT"):
        mid = 100.0
        for i in range(170):
            mid *= math.exp(rng.normal(scale=0.001))
            bids = [{"price": mid - 0.01 * (k + 1), "qty": float(rng.uniform(0.1, 2))} for k in range(6)]
            asks = [{"price": mid + 0.01 * (k + 1), "qty": float(rng.uniform(0.1, 2))} for k in range(6)]
            if i % 17 == 0:
                bids[0]["qty"] = None
            if i % 23 == 0:
                asks = []
            if i % 29 == 0:
                bids[1]["price"] = mid + 1.0
            sid += 1
            rows.append((sid, symbol, "v1", datetime(2024, 3, 1) + timedelta(seconds=i // 2), i, bids, asks))
    folder = str(tmp_path)
    spark.createDataFrame(rows, SCHEMAS["book_snapshots"]).write.parquet(f"{folder}/book_snapshots.parquet")

    def kept(levels):
        return [lv["price"] for lv in levels
                if lv["price"] is not None and lv["qty"] is not None and lv["price"] > 0 and lv["qty"] > 0]

    series = {}
    for r in rows:
        b, a_ = kept(r[5]), kept(r[6])
        if b and a_ and max(b) < min(a_):
            series.setdefault((r[1], r[2]), []).append((r[3], r[4], (max(b) + min(a_)) / 2))
    want = {}
    for key, pts in series.items():
        pts.sort(key=lambda p: (p[0], p[1]))
        x_all = np.array([p[2] for p in pts])
        w = 0
        while 16 * w + 64 <= len(pts):
            x = x_all[16 * w: 16 * w + 64]
            d = x - x.mean()
            s0 = float(np.sum(d * d))
            want[(*key, w)] = (pts[16 * w + 63][0], [float(np.sum(d[: 64 - k] * d[k:])) / s0 for k in range(1, 11)])
            w += 1
    got = {(r.symbol, r.venue, r.window_id): r for r in windows.book_mid_acf(spark, folder).collect()}
    assert set(got) == set(want) and want
    for k, (end, acf) in want.items():
        assert got[k].window_end == end
        assert close([got[k][f"ACF_lag_{i}"] for i in range(1, 11)], acf, 1e-9, 1e-12)
