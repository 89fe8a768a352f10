"""Declared schemas of the tables the jobs read.

Files are always read with these schemas, so a file with a drifted type fails
at the scan instead of producing silently different features.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()
D = T.DoubleType()
L = T.LongType()
S = T.StringType()
I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LEVEL = _struct(("price", D), ("qty", D))

SCHEMAS: dict[str, T.StructType] = {
    "markets": _struct(
        ("symbol", S), ("base_asset", S), ("quote_asset", S), ("tick_size", D), ("lot_size", D),
        ("status", S), ("listed_at", TS), ("delisted_at", TS),
    ),
    "split_ranges": _struct(("split", S), ("start_time", TS), ("end_time", TS)),
    "trades": _struct(
        ("trade_id", L), ("symbol", S), ("venue", S), ("trade_time", TS), ("received_at", TS),
        ("price", D), ("qty", D), ("side", S), ("is_maker", T.BooleanType()), ("note", S),
    ),
    "candles": _struct(
        ("candle_id", L), ("series_id", L), ("symbol", S), ("venue", S), ("interval_s", I),
        ("open_time", TS), ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D),
        ("quote_volume", D), ("trade_count", L), ("received_at", TS),
    ),
    "direction_labels": _struct(
        ("series_id", L), ("open_time", TS), ("horizon", I), ("label", I), ("labelled_at", TS),
    ),
    "sample_requests": _struct(
        ("request_id", L), ("series_id", L), ("split", S), ("idx", L), ("seq_length", I),
    ),
    "raw_windows": _struct(
        ("window_id", L), ("symbol", S), ("source", S), ("window_end", TS),
        ("signal", T.ArrayType(D)), ("signal_2d", T.ArrayType(T.ArrayType(D))),
    ),
    "book_snapshots": _struct(
        ("snapshot_id", L), ("symbol", S), ("venue", S), ("snapshot_time", TS), ("update_seq", L),
        ("bids", T.ArrayType(LEVEL)), ("asks", T.ArrayType(LEVEL)),
    ),
    "events": _struct(
        ("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", D), ("props", S),
    ),
    "lineitem": _struct(
        ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
        ("l_quantity", D), ("l_extendedprice", D), ("l_discount", D), ("l_tax", D),
        ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", TS),
    ),
}
