"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each file reads the tables as views named after them (``candles``,
``trades``, …) and returns the same columns as its job. The statements are
written independently of the Spark plans (rows and joins instead of array
folds) so that they can serve as tests of the jobs.
"""

from __future__ import annotations

from importlib import resources

REFERENCE_SQL = {
    "raw_window_ingest": "window_status",
    "acf_features": "window_acf",
    "event_window_acf": "event_window_acf",
    "return_window_acf": "return_window_acf",
    "candle_close_windows": "candle_close_windows",
    "sequence_count": "sequence_counts",
    "split_sequence_counts": "split_sequence_counts",
    "sample_request_validation": "sample_request_checks",
}


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
