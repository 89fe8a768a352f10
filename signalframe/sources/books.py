"""Order-book snapshot validation.

A level is kept when its price and quantity are non-null, finite and positive.
Best prices, level counts, mid, spread and depth imbalance are array
expressions on the snapshot row, so validation never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.functions.arrays import is_finite


def kept_levels(levels: Column) -> Column:
    return F.filter(
        F.coalesce(levels, F.array().cast("array<struct<price:double,qty:double>>")),
        lambda lv: is_finite(lv["price"]) & (lv["price"] > 0) & is_finite(lv["qty"]) & (lv["qty"] > 0),
    )


def with_best_prices(books: DataFrame) -> DataFrame:
    """Add kept bid/ask arrays, level counts, best prices and the crossed flag."""
    staged = books.withColumn("_bids", kept_levels(F.col("bids"))).withColumn("_asks", kept_levels(F.col("asks")))
    best_bid = F.array_max(F.transform("_bids", lambda lv: lv["price"]))
    best_ask = F.array_min(F.transform("_asks", lambda lv: lv["price"]))
    return (
        staged.withColumn("bid_levels", F.size("_bids"))
        .withColumn("ask_levels", F.size("_asks"))
        .withColumn("best_bid", best_bid)
        .withColumn("best_ask", best_ask)
        .withColumn("crossed", F.col("best_bid") >= F.col("best_ask"))
    )


def top_depth(levels: Column, n: int, descending: bool) -> Column:
    """Quantity summed over the ``n`` best-priced kept levels."""
    keyed = F.transform(
        levels, lambda lv: F.struct((-lv["price"] if descending else lv["price"]).alias("k"), lv["qty"].alias("q"))
    )
    best = F.slice(F.array_sort(keyed), 1, n)
    return F.aggregate(best, F.lit(0.0), lambda acc, lv: acc + lv["q"])


def valid_mids(books: DataFrame, depth: int = 5) -> DataFrame:
    """Snapshots with both sides present and not crossed, with mid, spread and imbalance."""
    b = with_best_prices(books).where(F.col("crossed") == F.lit(False))
    mid = (F.col("best_bid") + F.col("best_ask")) / 2
    bid_depth = top_depth(F.col("_bids"), depth, descending=True)
    ask_depth = top_depth(F.col("_asks"), depth, descending=False)
    return b.select(
        "snapshot_id", "symbol", "venue", "snapshot_time", "update_seq",
        mid.alias("mid"),
        ((F.col("best_ask") - F.col("best_bid")) / mid * 10000).alias("spread_bps"),
        F.try_divide(bid_depth - ask_depth, bid_depth + ask_depth).alias("imbalance"),
    )
