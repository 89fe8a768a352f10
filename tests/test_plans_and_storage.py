"""Plan shape and storage behaviour."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from signalframe.operators.positions import day_bucket, hour_bucket, with_positions
from signalframe.operators.windows import signal_windows
from signalframe.plans import training, windows
from signalframe.session import fresh_dir
from signalframe.sources.storage import read_features, write_features
from signalframe.sources.tables import read_table
from signalframe.sources.versions import current_version
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_window_partitioned_by_series_alone(spark):
    df = windows.candle_close_windows(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.splitlines():
        if "Window [" in line and "row_number()" in line:
            assert "_bucket" in line, line


def test_scan_prunes_columns_and_pushes_filters(spark):
    candles = read_table(spark, data_dir("sf0.01"), "candles")
    df = candles.where(F.col("series_id") == 1).select("series_id", "close")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(series_id), EqualTo(series_id,1)]" in text
    assert "ReadSchema: struct<series_id:bigint,close:double>" in text


def test_windows_do_not_look_ahead(spark):
    rows = [("a", i, float(i % 7)) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    edited = spark.createDataFrame(rows[:80] + [("a", i, 99.0) for i in range(80, 100)], "k string, t long, v double")
    a = {r.window_id: r.signal for r in signal_windows(df, ["k"], ["t"], "v", 10, 5).collect()}
    b = {r.window_id: r.signal for r in signal_windows(edited, ["k"], ["t"], "v", 10, 5).collect()}
    for w, sig in a.items():
        if 5 * w + 9 < 80:
            assert b[w] == sig


def test_feature_store_round_trip_and_rerun(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "features")
    df = spark.createDataFrame(
        [(1, 0.5, "train"), (2, 0.7, "train"), (3, 0.1, "val"), (4, 0.2, "test")], "id long, f double, split string"
    )
    write_features(df, path)
    write_features(df.where("split = 'train'"), path)
    back = read_features(spark, path)
    assert sorted((r.id, r.f, r.split) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    train = read_features(spark, path, split="train", columns=["id"])
    assert train.columns == ["id", "split"] and train.count() == 2
    with pytest.raises(ValueError):
        read_features(spark, path, columns=["missing"])


def test_positions_with_null_keys_and_ties_broken_by_order(spark):
    rows = [(None, 2, 1.0), (None, 1, 2.0), ("x", 1, 3.0), ("x", 1, 4.0)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    got = signal_windows(df, ["k"], ["t", "v"], "v", 2, 1, bucket=day_bucket(F.lit("2024-01-01"))).collect()
    assert sorted((r.k or "", r.signal) for r in got) == [("", [2.0, 1.0]), ("x", [3.0, 4.0])]


def test_times_outside_every_range_keep_a_null_split(spark, tmp_path):
    from datetime import datetime

    from signalframe.plans import sequences

    ranges = [("train", datetime(2024, 3, 1, 12), datetime(2024, 3, 2, 6)), ("val", datetime(2024, 3, 2, 6), datetime(2024, 3, 4))]
    spark.createDataFrame(ranges, "split string, start_time timestamp_ntz, end_time timestamp_ntz").write.parquet(f"{tmp_path}/split_ranges.parquet")
    times = [(datetime(2024, 3, 1, 5),), (datetime(2024, 3, 1, 12),), (datetime(2024, 3, 2, 6),), (datetime(2024, 3, 4),), (None,)]
    rows = sequences.with_split(spark, str(tmp_path), spark.createDataFrame(times, "t timestamp_ntz"), "t").collect()
    assert {r.t: r.split for r in rows} == dict(zip([t for t, in times], [None, "train", "val", None, None]))
    assert len(rows) == 5


def test_hot_series_numbered_exactly_across_hour_buckets(spark):
    # Made-up series: key "hot" holds half of all rows over many hours, with
    # repeated timestamps broken by the second order column, and a NULL key.
    rows = []
    for i in range(3000):
        rows.append(("hot", i // 7, i))
    for k in ("a", "b", None):
        for i in range(1000):
            rows.append((k, (i * 13) % 1000, i))
    df = spark.createDataFrame(rows, "k string, sec long, id long").withColumn(
        "ts", F.timestamp_seconds(F.col("sec") * 97)
    )
    got = with_positions(df, ["k"], ["ts", "id"], hour_bucket("ts")).select("k", "ts", "id", "pos", "series_rows")
    expected = {}
    for k in {r[0] for r in rows}:
        ordered = sorted((sec, i) for key, sec, i in rows if key == k)
        for pos, (sec, i) in enumerate(ordered):
            expected[(k, i)] = (pos, len(ordered))
    seen = {(r.k, r.id): (r.pos, r.series_rows) for r in got.collect()}
    assert seen == expected
    by_default = with_positions(df, ["k"], ["ts", "id"])
    assert {(r.k, r.id): (r.pos, r.series_rows) for r in by_default.collect()} == expected
    hours = df.select(hour_bucket("ts").alias("h")).where(F.col("h").isNotNull()).distinct().count()
    assert hours > 20


def test_recurrence_summary_adds_no_shuffle(spark):
    from signalframe.operators import recurrence as rq

    w = read_table(spark, data_dir("sf0.01"), "raw_windows").select("window_id", "signal")
    fast = rq.rqa_features(w, id_cols=["window_id"], columns=["RecurrenceRate", "Determinism", "Laminarity"])
    assert "Exchange" not in plan_text(fast)
    assert "Exchange" in plan_text(rq.rqa_features(w, id_cols=["window_id"], method="join"))


def test_arrow_recurrence_measures_shuffle_by_no_key(spark):
    from signalframe.operators import recurrence as rq

    w = read_table(spark, data_dir("sf0.01"), "raw_windows").select("window_id", "signal")
    # A table scanned in fewer tasks than cores may be spread round-robin; nothing is hashed by window.
    plan = plan_text(rq.rqa_features(w, id_cols=["window_id"]))
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_numbering_reads_and_shuffles_rows_once(spark):
    # Without broadcasts the offsets join must reuse the rows' own shuffle.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = read_table(spark, data_dir("sf0.01"), "events").where(F.col("ts").isNotNull())
        df = with_positions(events, ["event_type"], ["ts", "event_id"], hour_bucket("ts"), distinct_rows=True)
        plan = plan_text(df)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert plan.count("FileScan") == 1, plan
    assert "ReusedExchange" in plan
    assert "SortMergeJoin" in plan


def test_a_stored_table_is_built_again_only_for_changed_input(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.range(5).write.parquet(source)
    built = []

    def build() -> str:
        built.append(fresh_dir(spark, "doubled"))
        spark.read.parquet(source).selectExpr("2 * id AS id").write.parquet(built[-1])
        return built[-1]

    first = current_version(spark, f"doubled_{tmp_path.name}", [source], build)
    assert current_version(spark, f"doubled_{tmp_path.name}", [source], build) == first and len(built) == 1
    spark.range(5, 7).write.mode("append").parquet(source)
    second = current_version(spark, f"doubled_{tmp_path.name}", [source], build)
    assert built == [first, second]
    assert spark.read.parquet(first).count() == 5 and spark.read.parquet(second).count() == 7


def test_a_failed_build_leaves_no_version(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.range(3).write.parquet(source)

    def fail() -> str:
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError, match="lost"):
        current_version(spark, f"failed_{tmp_path.name}", [source], fail)
    assert current_version(spark, f"failed_{tmp_path.name}", [source], lambda: source) == source


def test_jobs_share_the_stored_feature_table(spark, monkeypatch):
    path = training.current_feature_table(spark, data_dir("sf0.001"))
    monkeypatch.setattr(training, "store_feature_table", lambda *_: pytest.fail("built again"))
    assert training.current_feature_table(spark, data_dir("sf0.001")) == path
    table = training.feature_table_read(spark, data_dir("sf0.001"))
    assert table.where("split <> 'train'").count() == 0
