"""Arrow-batched recurrence quantification, one window per row.

The relational plan in ``signalframe.operators.recurrence`` explodes every
recurrent pair to a row and shuffles the pair table, so a window of ``M``
delay vectors can move up to ``M^2`` rows. Here each window stays one row: a
pandas UDF builds the window's recurrence matrix with NumPy inside the task
that already holds the window and reduces it to the thirteen measures, so the
job has no shuffle at all. The default radius (a tenth of the population
standard deviation, 0 for a constant window) is summed sequentially, in the
order Spark's array aggregate uses, so both plans test distances against the
same value.

Line runs are read off boolean matrices: vertical lines are the runs down the
columns of ``R``, white vertical lines the runs down the columns of ``not R``
(a column without a recurrent cell is one white run of length ``M``), and the
diagonal lines the runs down the columns of ``R`` sheared so that diagonal
``k`` becomes column ``k``. Only a band of columns exists at a time, and runs
are counted by length, so memory grows with ``M`` and not with its square. The
main diagonal is left out of diagonal lines only and lines shorter than 2 do
not count as lines. The module is pickled by
value, so Python workers need only NumPy and pandas.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LINE = 2
#: Cells of the recurrence matrix held at once.
BAND_CELLS = 1 << 20

MEASURES = [
    ("RecurrenceRate", "double"),
    ("Determinism", "double"),
    ("AverageDiagonalLineLength", "double"),
    ("LongestDiagonalLineLength", "bigint"),
    ("Divergence", "double"),
    ("EntropyDiagonalLines", "double"),
    ("Laminarity", "double"),
    ("TrappingTime", "double"),
    ("LongestVerticalLineLength", "bigint"),
    ("EntropyVerticalLines", "double"),
    ("AverageWhiteVerticalLineLength", "double"),
    ("LongestWhiteVerticalLineLength", "bigint"),
    ("EntropyWhiteVerticalLines", "double"),
]


def _column_runs(mat: np.ndarray) -> np.ndarray:
    """Lengths of the runs of True down every column of a boolean matrix."""
    rows, cols = mat.shape
    padded = np.zeros((rows + 2, cols), dtype=np.int8)
    padded[1:-1] = mat
    step = np.diff(padded, axis=0).T
    starts = np.nonzero(step == 1)[1]
    ends = np.nonzero(step == -1)[1]
    return ends - starts


def line_histograms(x: np.ndarray, radius: float, embedding_dimension: int, time_delay: int) -> tuple[np.ndarray, ...]:
    """Numbers of diagonal, vertical and white vertical runs, each indexed by their length."""
    m = x.size - (embedding_dimension - 1) * time_delay
    coords = [x[d * time_delay : d * time_delay + m] for d in range(embedding_dimension)]
    # shifted[i, k] = coordinate i + k, NaN past the end, which never recurs.
    shifted = [np.lib.stride_tricks.sliding_window_view(np.append(c, np.full(m, np.nan)), m)[:m] for c in coords]
    limit = radius * radius if radius > 0 else 0.0

    def recurrent(others: list[np.ndarray]) -> np.ndarray:
        return sum((c[:, None] - o) ** 2 for c, o in zip(coords, others)) < limit

    diagonal, vertical, white = (np.zeros(m + 1, dtype=np.int64) for _ in range(3))
    width = max(1, BAND_CELLS // m)
    for lo in range(0, m, width):
        band = recurrent([c[None, lo : lo + width] for c in coords])
        vertical += np.bincount(_column_runs(band), minlength=m + 1)
        white += np.bincount(_column_runs(~band), minlength=m + 1)
        # Diagonals above the main one; those below mirror them and count as well.
        above = recurrent([s[:, max(lo, 1) : lo + width] for s in shifted])
        diagonal += 2 * np.bincount(_column_runs(above), minlength=m + 1)
    return diagonal, vertical, white


def _line_stats(counts: np.ndarray):
    """Points, long points, long lines, longest and entropy of a run histogram."""
    lengths = np.flatnonzero(counts)
    points = int((lengths * counts[lengths]).sum())
    longest = int(lengths.max()) if lengths.size else 0
    lengths = lengths[lengths >= MIN_LINE]
    long_points, long_lines = int((lengths * counts[lengths]).sum()), int(counts[lengths].sum())
    held = counts[lengths].astype(float)
    entropy = math.log(long_lines) - float(np.sum(held * np.log(held))) / long_lines if long_lines else 0.0
    return points, long_points, long_lines, longest, entropy


def _ratio(num: float, den: float):
    return num / den if den > 0 else None


def window_measures(x, radius: float, embedding_dimension: int, time_delay: int) -> list:
    """The thirteen measures of one usable window, in ``MEASURES`` order."""
    histograms = line_histograms(np.asarray(x, dtype=float), radius, embedding_dimension, time_delay)
    (d_pts, d_long_pts, d_long, d_max, d_ent), (v_pts, v_long_pts, v_long, v_max, v_ent), white = map(_line_stats, histograms)
    _, w_long_pts, w_long, w_max, w_ent = white
    m = len(histograms[0]) - 1
    return [
        v_pts / float(m * m),
        _ratio(d_long_pts, d_pts),
        _ratio(d_long_pts, d_long),
        d_max,
        _ratio(1.0, d_max),
        d_ent,
        _ratio(v_long_pts, v_pts),
        _ratio(v_long_pts, v_long),
        v_max,
        v_ent,
        _ratio(w_long_pts, w_long),
        w_max,
        w_ent,
    ]


def default_radius(x: np.ndarray) -> float:
    """A tenth of the population standard deviation; 0 for a constant window."""
    if x.min() == x.max():
        return 0.0
    mean = np.cumsum(x)[-1] / x.size
    dev = x - mean
    return 0.1 * math.sqrt(np.cumsum(dev * dev)[-1] / x.size)


def _measurable(x, embedding_dimension: int, time_delay: int):
    """The window as floats, or None if it has NULLs, non-finite values, fewer than 2 samples or no vector."""
    if x is None or len(x) < 2 or any(v is None for v in x):
        return None
    arr = np.asarray(x, dtype=float)
    if not np.all(np.isfinite(arr)) or arr.size - (embedding_dimension - 1) * time_delay < 1:
        return None
    return arr


def _histogram_batch(embedding_dimension: int, time_delay: int, radius: float | None):
    def count(signals: pd.Series) -> pd.Series:
        out = []
        for x in signals:
            arr = _measurable(x, embedding_dimension, time_delay)
            if arr is None:
                out.append(None)
                continue
            r = default_radius(arr) if radius is None else float(radius)
            found = zip(("diagonal", "vertical", "white_vertical"), line_histograms(arr, r, embedding_dimension, time_delay))
            out.append([{"kind": kind, "length": n, "count": int(h[n])} for kind, h in found for n in np.flatnonzero(h).tolist()])
        return pd.Series(out, dtype=object)

    return count


def _batch(embedding_dimension: int, time_delay: int, radius: float | None):
    names = [n for n, _ in MEASURES]

    def measure(signals: pd.Series) -> pd.DataFrame:
        rows = []
        for x in signals:
            arr = _measurable(x, embedding_dimension, time_delay)
            if arr is None:
                rows.append([None] * len(names))
            else:
                r = default_radius(arr) if radius is None else float(radius)
                rows.append(window_measures(arr, r, embedding_dimension, time_delay))
        return pd.DataFrame(rows, columns=names, dtype=object)

    return measure


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def line_counts(x: Column, embedding_dimension: int, time_delay: int, radius: float | None = None) -> Column:
    """``array<struct<kind, length, count>>`` of each window's runs; NULL where it cannot be measured."""
    run = _histogram_batch(embedding_dimension, time_delay, radius)
    return F.pandas_udf(run, "array<struct<kind string, length bigint, count bigint>>")(x)


def rqa_struct(x: Column, embedding_dimension: int, time_delay: int, radius: float | None = None) -> Column:
    """Struct of the thirteen measures of each window; all fields NULL where it cannot be measured."""
    if embedding_dimension < 1:
        raise ValueError("embedding_dimension must be at least 1")
    if time_delay < 1:
        raise ValueError("time_delay must be at least 1")
    schema = ", ".join(f"{n} {t}" for n, t in MEASURES)
    return F.pandas_udf(_batch(embedding_dimension, time_delay, radius), f"struct<{schema}>")(x)
