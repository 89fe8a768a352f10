"""Comparing distributions without gathering their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.operators.broadcast import broadcast_if_small
from signalframe.session import materialize


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``<c>_upto`` (sum of ``c`` up to and with the row) and ``<c>_total`` for every column, per key.

    ``order`` must be unique within a key. The table is sorted in sampled ranges, so a long key is summed by many tasks; only
    one row of sums for each key and range is brought together.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = df.withColumn("_key", F.struct(*keys) if keys else F.lit(0))
    placed = materialize(staged.repartitionByRange(ranges, "_key", *order).withColumn("_range", F.spark_partition_id()))
    sums = placed.groupBy("_key", "_range").agg(*[F.sum(c).alias(c) for c in columns])
    own = Window.partitionBy("_key")
    earlier = own.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "_key", "_range",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in columns],
        *[F.sum(c).over(own).alias(f"{c}_total") for c in columns],
    )
    upto = Window.partitionBy("_key", "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed.select("*", *[F.sum(c).over(upto).alias(f"_local_{c}") for c in columns])
    joined = local.join(broadcast_if_small(offsets), ["_key", "_range"])
    return joined.select(
        *df.columns, *[(F.col(f"_local_{c}") + F.col(f"_before_{c}")).alias(f"{c}_upto") for c in columns], *[f"{c}_total" for c in columns]
    )


def distribution_distances(values: DataFrame, name: str, value: str, group: str, base: str, others: Sequence[str]) -> DataFrame:
    """Kolmogorov-Smirnov distance of each name's values in every other group from those in ``base``.

    Returns ``name``, ``group`` and ``ks``: the largest difference, over all values, of the groups' shares of values up to
    it. NULL values don't count; ``ks`` is NULL where a side has none, and names without any value are
    missing. Exact: equal values are counted together, and the counts are summed in order of value.
    """
    groups = [base, *others]
    present = values.where(F.col(value).isNotNull() & F.col(group).isin(groups))
    counts = present.groupBy(name, value).agg(*[F.count_if(F.col(group) == g).alias(f"n{i}") for i, g in enumerate(groups)])
    summed = running_totals(counts, [name], [value], [f"n{i}" for i in range(len(groups))])

    def share(i: int):
        return F.try_divide(F.col(f"n{i}_upto"), F.col(f"n{i}_total"))

    widest = summed.groupBy(name).agg(*[F.max(F.abs(share(0) - share(i))).alias(f"ks{i}") for i in range(1, len(groups))])
    pairs = F.array(*[F.struct(F.lit(g).alias(group), F.col(f"ks{i}").alias("ks")) for i, g in enumerate(others, 1)])
    return widest.select(name, F.inline(pairs))
