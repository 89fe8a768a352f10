"""Row positions within ordered series, computed without one task per series.

``Window.partitionBy(keys).orderBy(order)`` sends every row of a series to one
task; a series that holds a third of a table would then serialise the job.
Instead the rows are cut into ordered buckets (for example days), the small
table of per-bucket counts is prefix-summed, and each row's position is its
bucket offset plus its row number within the bucket. Only the bucket counts
are ever grouped by series.

Where the order has no natural buckets, Spark samples it and cuts the sorted
table into ranges of about equal size (``ranged_positions``), so a series of any
order column, or with one very busy hour, is numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.operators.broadcast import broadcast_if_small
from signalframe.session import materialize


def day_bucket(c: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp or date; monotone in wall-clock time."""
    c = F.col(c) if isinstance(c, str) else c
    return F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")


def hour_bucket(c: Column | str) -> Column:
    """Hours since the epoch of a timestamp; monotone in wall-clock time.

    For high-rate series (events, book snapshots) an hour bounds the rows one
    task numbers far tighter than a day, while the per-series table of bucket
    counts that is prefix-summed stays small (under 90,000 rows per decade).
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(3_600_000_000)).cast("long")


def default_bucket(df: DataFrame, order: Sequence[str | Column]) -> Column | None:
    """The hour of the first order column when it is a timestamp, its day when it is a date, else none."""
    first = order[0] if order else None
    if isinstance(first, str) and first in df.columns:
        kind = df.schema[first].dataType
        if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
            return hour_bucket(first)
        if isinstance(kind, T.DateType):
            return day_bucket(first)
    return None


def ranged_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    pos_col: str = "pos",
    count_col: str = "series_rows",
    partitions: int | None = None,
) -> DataFrame:
    """``with_positions`` for any order columns: the table is sorted in sampled ranges of series and order.

    A series spreads over as many ranges as its share of the rows. The sorted rows are stored once; a row's
    position is its place in its range, plus the rows of its series in earlier ranges. That
    takes one row for each range and series, which is all that is grouped by series.
    """
    series = F.struct(*keys) if keys else F.lit(0)
    staged = df.withColumn("_series", series)
    order_cols = ["_series", *[F.col(o) if isinstance(o, str) else o for o in order]]
    ranges = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(
        staged.repartitionByRange(ranges, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_range", F.expr("shiftright(_at, 33)"))
    )
    parts = placed.groupBy("_series", "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    own = Window.partitionBy("_series")
    before = F.sum("_n").over(own.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select(
        "_series", "_range", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_offset"), F.sum("_n").over(own).alias(count_col)
    )
    joined = placed.join(broadcast_if_small(offsets), ["_series", "_range"])
    return joined.withColumn(pos_col, F.col("_at") + F.col("_offset")).drop("_series", "_range", "_at", "_offset")


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column | None = None,
    pos_col: str = "pos",
    count_col: str = "series_rows",
    distinct_rows: bool = False,
) -> DataFrame:
    """Add ``pos`` (0-based rank by ``order`` within ``keys``) and the series row count.

    ``bucket`` must be non-decreasing in ``order`` within a series (a NULL
    bucket sorts first); by default it is ``default_bucket``, and ``ranged_positions`` does the work where that
    has none. The order must be total within a series, otherwise positions of tied rows are arbitrary.
    Rows are shuffled once, by series and bucket, and numbered there; the
    per-bucket counts come from the numbered rows, so the input is read once.

    With ``distinct_rows`` exact repeated rows count once. Copies share their
    series and bucket, so they meet in the same numbering task, sorted next to
    each other, and all but one are dropped there: no separate shuffle of the
    full rows is needed. All columns must then be of comparable types.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    if bucket is None:
        bucket = default_bucket(df, order)
    if bucket is None:
        return ranged_positions(df.dropDuplicates() if distinct_rows else df, keys, order, pos_col, count_col)
    columns = list(df.columns)
    # The series is keyed by a struct of its keys: struct equality treats NULL
    # fields as equal, so NULL keys form a series without a null-safe join,
    # and the offsets join uses the very keys the rows were shuffled by.
    staged = df.withColumn("_series", F.struct(*keys) if keys else F.lit(0)).withColumn(
        "_bucket", F.coalesce(bucket.cast("long"), F.lit(-(2**63)))
    )
    within = Window.partitionBy("_series", "_bucket")
    if distinct_rows:
        ordered = within.orderBy(*order_cols, *[F.col(c) for c in columns if c not in keys])
        same = F.lag(F.lit(True)).over(ordered).isNotNull()
        for c in columns:
            same = same & F.col(c).eqNullSafe(F.lag(c).over(ordered))
        staged = staged.withColumn("_same", same).where(~F.col("_same")).drop("_same")
    else:
        ordered = within.orderBy(*order_cols)
    local = staged.withColumn("_rn", F.row_number().over(ordered))
    counts = local.groupBy("_series", "_bucket").agg(F.max("_rn").alias("_n"))
    series = Window.partitionBy("_series")
    before = series.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_series",
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(series).alias(count_col),
    )
    joined = local.join(offsets, ["_series", "_bucket"])
    return joined.withColumn(pos_col, F.col("_offset") + F.col("_rn") - 1).drop(
        "_offset", "_bucket", "_rn", "_series"
    )
