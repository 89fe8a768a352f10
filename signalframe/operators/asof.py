"""As-of join: for every row the latest record that was known at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.operators.broadcast import broadcast_if_small
from signalframe.session import materialize


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    ties: Sequence[str] = (),
    known: str = "known",
    long_keys: bool = True,
) -> DataFrame:
    """Every row of ``left`` with the latest row of ``right`` at or before its time, as the struct ``known``.

    Rows match where all columns ``on`` are equal (NULL equals NULL); ``known`` is NULL where no record is old
    enough. Of records with equal times the one with the largest ``ties`` counts as latest; records without a time are never known.

    Both tables are sorted together and each row takes the last record before it, so the work is that of a sort, however many
    records a row could match. With ``long_keys`` the sorted table is cut into sampled ranges: a key with a third of all
    rows is read by many tasks, and each range starts from the last record of those before it. Where
    keys have few rows each, ``long_keys=False`` saves storing the ranges.
    """
    record = F.struct("*")
    none = F.lit(None).cast(right.select(record.alias(known)).schema[known].dataType)
    held = F.lit(None).cast(left.select(record.alias("_row")).schema["_row"].dataType)
    key = F.struct(*[F.col(c) for c in on])
    tie_names = [f"_tie{i}" for i in range(len(ties))]
    records = right.where(F.col(right_time).isNotNull()).select(
        key.alias("_key"), F.col(right_time).alias("_time"), F.lit(0).alias("_side"),
        *[F.col(c).alias(n) for c, n in zip(ties, tie_names)], held.alias("_row"), record.alias(known),
    )
    rows = left.select(
        key.alias("_key"), F.col(left_time).alias("_time"), F.lit(1).alias("_side"),
        *[F.lit(None).cast(right.schema[c].dataType).alias(n) for c, n in zip(ties, tie_names)], record.alias("_row"), none.alias(known),
    )
    both = records.unionByName(rows)
    order = ["_time", "_side", *tie_names]
    latest = F.last(known, ignorenulls=True)

    if not long_keys:
        before = Window.partitionBy("_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return both.withColumn(known, latest.over(before)).where("_side = 1").select("_row.*", known)

    ranges = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(both.repartitionByRange(ranges, "_key", *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy("_key", "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = placed.groupBy("_key", "_range").agg(F.max_by(known, F.when(F.col("_side") == 0, F.struct("_time", *tie_names))).alias("_end"))
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_key", "_range", F.last("_end", ignorenulls=True).over(earlier).alias("_carried")).where("_carried IS NOT NULL")
    found = placed.withColumn(known, latest.over(before)).where("_side = 1").join(broadcast_if_small(carried), ["_key", "_range"], "left")
    return found.select("_row.*", F.coalesce(known, "_carried").alias(known))
