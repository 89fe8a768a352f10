"""Numbering of series whose order has no natural buckets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from signalframe.operators.positions import ranged_positions, with_positions
from signalframe.operators.windows import signal_windows


def _rows() -> list[tuple]:
    rng = random.Random(6)
    rows = [("busy", n, n % 7) for n in rng.sample(range(-5000, 5000), 4000)]
    rows += [(None, n, 0) for n in range(30)] + [("short", 5, 1), ("short", None, 2)]
    rng.shuffle(rows)
    return rows


def test_positions_of_series_ordered_by_an_integer(spark):
    rows = _rows()
    series = defaultdict(list)
    for key, n, _ in rows:
        series[key].append(n)
    expected = {(k, n, i, len(v)) for k, v in series.items() for i, n in enumerate(sorted(v, key=lambda n: (n is not None, n or 0)))}
    df = spark.createDataFrame(rows, "k string, n long, v long").repartition(5)
    found = with_positions(df, ["k"], ["n"])
    assert found.columns == ["k", "n", "v", "series_rows", "pos"]
    assert {(r["k"], r["n"], r["pos"], r["series_rows"]) for r in found.collect()} == expected
    twice = with_positions(df.unionByName(df), ["k"], ["n"], distinct_rows=True)
    assert {(r["k"], r["n"], r["pos"], r["series_rows"]) for r in twice.collect()} == expected
    assert with_positions(df.limit(0), ["k"], ["n"]).count() == 0


def test_a_long_series_is_numbered_by_many_tasks(spark):
    """The ranges hold about equal shares, also of a series with all its rows in one hour."""
    df = spark.createDataFrame(_rows(), "k string, n long, v long").withColumn("t", F.lit("2024-01-01").cast("timestamp"))
    spread = ranged_positions(df, ["k"], ["t", "n"], partitions=8).withColumn("task", F.spark_partition_id())
    tasks = Counter(r["task"] for r in spread.where("k = 'busy'").collect())
    assert len(tasks) >= 6 and max(tasks.values()) < 1200


def test_windows_of_an_integer_order_equal_those_of_buckets(spark):
    df = spark.createDataFrame(_rows(), "k string, n long, v long").where("n IS NOT NULL")
    sampled = signal_windows(df, ["k"], ["n"], "v", 16, 4)
    bucketed = signal_windows(df, ["k"], ["n"], "v", 16, 4, bucket=F.floor(F.col("n") / 100))
    assert sorted(map(str, sampled.collect())) == sorted(map(str, bucketed.collect()))
    assert sampled.count() > 900
