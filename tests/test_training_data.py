"""Jobs that prepare and question training data, against direct evaluations of their definitions with pandas and NumPy."""

from __future__ import annotations

import bisect
import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from signalframe.operators.asof import as_of_join
from signalframe.operators.distributions import distribution_distances
from signalframe.plans import training, windows
from signalframe.sources.candles import read_clean_candles
from signalframe.sources.tables import read_table
from tests.conftest import close, data_dir


@pytest.mark.parametrize("long_keys", [True, False])
def test_as_of_join_finds_the_latest_record(spark, long_keys):
    """One key holds most rows; times repeat, and some rows have no key or time."""
    rng = random.Random(4)
    key = lambda: rng.choice(["busy"] * 8 + ["rare", None])
    left = [(i, key(), rng.choice([None, *range(300)])) for i in range(900)] + [(900, "alone", 5)]
    right = [(key(), rng.choice([None, *range(10, 300, 3)]), n, n % 11 or None) for n in range(400)]
    found = as_of_join(
        spark.createDataFrame(left, "id int, k string, at int").repartition(4),
        spark.createDataFrame(right, "k string, seen int, n int, value int").repartition(3),
        ["k"], "at", "seen", ["n"], long_keys=long_keys,
    )
    assert found.columns == ["id", "k", "at", "known"]
    got = {r["id"]: r["known"] and tuple(r["known"]) for r in found.collect()}
    expected = {}
    for i, k, at in left:
        old = [r for r in right if r[0] == k and r[1] is not None and at is not None and r[1] <= at]
        expected[i] = max(old, key=lambda r: (r[1], r[2]), default=None)
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lookahead_audit(spark, scale):
    columns = ["series_id", "open_time", "received_at", "candle_id", "interval_s", "close"]
    records: dict = {}
    for r in read_table(spark, data_dir(scale), "candles").select(*columns).collect():
        records.setdefault((r["series_id"], r["open_time"]), []).append((r["received_at"], r["candle_id"], r["close"]))
    series: dict = {}
    for r in read_clean_candles(spark, data_dir(scale)).select(*columns).collect():
        series.setdefault(r["series_id"], []).append((r["open_time"], r["interval_s"], r["close"]))
    expected = {}
    for sid, bars in series.items():
        bars.sort()
        for w in range((len(bars) - 64) // 16 + 1):
            own = bars[16 * w : 16 * w + 64]
            end = own[-1][0]
            decision, missing, changed = end + timedelta(seconds=own[-1][1] + 5), 0, 0
            for at, _, final in own:
                known = [r for r in records[sid, at] if r[0] <= decision]
                missing += not known
                changed += bool(known) and max(known, key=lambda r: r[:2])[2] != final
            expected[sid, w] = (end, decision, missing, changed, not missing and not changed)
    got = {(r["series_id"], r["window_id"]): tuple(r)[2:] for r in windows.window_lookahead_audit(spark, data_dir(scale)).collect()}
    assert got == expected and any(r[2] for r in got.values())


def test_distances_equal_those_of_sorted_values(spark):
    """Ties, missing values, a group without values and a name whose values are all equal."""
    rng = random.Random(2)
    rows = [(name, group, rng.choice([None, *range(40)]) if name == "a" else 1) for name in "ab" for group in ("x", "y", "other") for _ in range(300)]
    rows = [(n, g, None if v is None else v + (g == "y") * 5.0) for n, g, v in rows]
    found = distribution_distances(spark.createDataFrame(rows, "name string, part string, v double"), "name", "v", "part", "x", ["y", "z"])
    got = {(r["name"], r["part"]): r["ks"] for r in found.collect()}
    for name in "ab":
        x, y = (sorted(v for n, p, v in rows if n == name and p == part and v is not None) for part in "xy")
        ks = max(abs(bisect.bisect_right(x, v) / len(x) - bisect.bisect_right(y, v) / len(y)) for v in x + y)
        assert got[name, "y"] == pytest.approx(ks) and got[name, "z"] is None


@pytest.fixture(scope="module")
def feature_table(spark):
    """The stored feature table, built once for all tests."""
    path = training.store_feature_table(spark, data_dir("sf0.01"))
    patch = pytest.MonkeyPatch()
    patch.setattr(training, "current_feature_table", lambda *_: path)
    yield path
    patch.undo()


def test_drift_report(spark, feature_table):
    table = spark.read.parquet(feature_table).toPandas()
    report = {(r["feature"], r["split"]): r for r in training.feature_drift_report(spark, data_dir("sf0.01")).collect()}
    assert len(report) == 74 * 2
    for (feature, split), r in report.items():
        values = pd.to_numeric(table[feature])
        train, own = values[table["split"] == "train"], values[table["split"] == split]
        shift = ks = None
        if train.notna().any() and own.notna().any():
            std = train.std(ddof=0)
            shift = (own.mean() - train.mean()) / std if std else None
            a, b = np.sort(train.dropna().round(9)), np.sort(own.dropna().round(9))
            at = np.concatenate((a, b))
            ks = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        expected = (feature, split, train.notna().sum(), own.notna().sum(), own.isna().mean(), shift, ks)
        assert close(tuple(r), tuple(x.item() if isinstance(x, np.generic) else x for x in expected), 1e-6, 1e-9), expected


def test_training_sequences(spark, feature_table):
    labels = read_table(spark, data_dir("sf0.01"), "direction_labels").where("horizon = 1").toPandas().drop_duplicates(["series_id", "open_time"])
    table = spark.read.parquet(feature_table).toPandas().merge(labels, "left", left_on=["series_id", "window_end"], right_on=["series_id", "open_time"])
    numeric = training.scalar_feature_columns(spark.read.parquet(feature_table), training.ID_COLUMNS)
    table[numeric] = table[numeric].apply(pd.to_numeric)
    train = table[table["split"] == "train"]
    known = train[train["label"].notna()]
    spread = [c for c in numeric if known[c].std(ddof=0) > 0 and known.loc[known[c].notna(), "label"].std(ddof=0) > 0]
    strength = {c: abs(known[c].corr(known["label"].astype(float))) for c in spread}
    chosen = sorted(strength, key=lambda c: (-round(strength[c], 9), c))[: training.SELECTED_FEATURES]
    mean, std = train[chosen].mean(), train[chosen].std(ddof=0)
    expected = {}
    for (series, split), rows in table[table["label"].notna()].groupby(["series_id", "split"]):
        rows = rows.sort_values("window_end")
        values = ((rows[chosen] - mean) / std).fillna(0.0).to_numpy()
        for i in range(len(rows) - 8):
            expected[series, split, i] = (rows["window_end"].iloc[i + 7].to_pydatetime(), values[i : i + 8], float(rows["label"].iloc[i + 7]))
    found = training.training_sequence_dataset(spark, data_dir("sf0.01")).collect()
    assert len(found) == len(expected) > 0
    for r in found:
        end, values, label = expected[r["series_id"], r["split"], r["idx"]]
        assert (r["end_time"], r["label"]) == (end, label)
        assert np.allclose(r["sequence"], values, rtol=1e-4, atol=1e-4)


def test_train_sequences_follow_from_train_rows_alone(spark, feature_table, monkeypatch, tmp_path):
    """The altered table is made up: features of val and test are multiplied, and half of those rows is missing."""
    table = spark.read.parquet(feature_table)
    numeric = training.scalar_feature_columns(table, training.ID_COLUMNS)
    other = F.col("split") != "train"
    altered = table.where(~other | (F.col("window_id") % 2 == 0)).withColumns({c: F.when(other, F.col(c) * 100).otherwise(F.col(c)) for c in numeric})
    altered.write.parquet(str(tmp_path / "altered"))

    def train_samples() -> list:
        found = training.training_sequence_dataset(spark, data_dir("sf0.01")).where("split = 'train'")
        return sorted(map(str, found.collect()))

    before = train_samples()
    monkeypatch.setattr(training, "current_feature_table", lambda *_: str(tmp_path / "altered"))
    assert train_samples() == before != []


def test_a_stored_scaling_is_used_again(spark, feature_table):
    scaling = training.store_feature_scaling(spark, training.labelled_feature_table(spark, data_dir("sf0.01")))
    first, again = (training.training_sequence_dataset(spark, data_dir("sf0.01"), p) for p in (None, scaling))
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    fitted = spark.read.parquet(scaling).orderBy("rank").collect()
    selected = training.feature_selection(spark, data_dir("sf0.01"))
    assert [r["feature"] for r in fitted] == [c for c in selected.columns if c not in (*training.ID_COLUMNS, "label_h1", "split")]
