"""Arrow-batched Fourier magnitudes: of whole windows, and short-time spectra.

The direct DFT of the native expressions costs ``n^2`` per window; a pandas
UDF running ``numpy.fft.rfft`` on each Arrow batch costs ``n log n`` plus the
JVM-to-Python transfer. Both UDFs return the magnitudes of the non-negative
frequencies, from which Spark expressions select, mirror and describe. The
module is pickled by value, so Python workers need only NumPy and pandas.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F


# Cosine-sum coefficients a_0, a_1, ... of periodic tapers:
# g[t] = sum_m (-1)^m * a_m * cos(2 * pi * m * t / P).
COSINE_TAPERS: dict[str, list[float]] = {
    "boxcar": [1.0],
    "hann": [0.5, 0.5],
    "hamming": [0.54, 0.46],
    "blackman": [0.42, 0.5, 0.08],
    "blackmanharris": [0.35875, 0.48829, 0.14128, 0.01168],
    "nuttall": [0.3635819, 0.4891775, 0.1365995, 0.0106411],
    "flattop": [0.21557895, 0.41663158, 0.277263158, 0.083578947, 0.006947368],
}

TAPER_NAMES = sorted([*COSINE_TAPERS, "bartlett", "bohman", "cosine", "tukey"])


def taper(name: str, length: int) -> np.ndarray:
    """Periodic taper of ``length`` samples; ``tukey`` is flat over its middle half."""
    t = np.arange(length) / length
    from_middle = np.abs(2.0 * t - 1.0)
    if name == "bartlett":
        return 1.0 - from_middle
    if name == "bohman":
        return (1.0 - from_middle) * np.cos(np.pi * from_middle) + np.sin(np.pi * from_middle) / np.pi
    if name == "cosine":
        return np.sin(np.pi * (np.arange(length) + 0.5) / (length + 1))
    if name == "tukey":
        return np.where(from_middle < 0.5, 1.0, 0.5 - 0.5 * np.cos(4.0 * np.pi * t))
    return sum((-1) ** m * a * np.cos(2 * np.pi * m * t) for m, a in enumerate(COSINE_TAPERS[name]))


def _half_magnitudes(signals: pd.Series) -> pd.Series:
    out = []
    for s in signals:
        if s is None or len(s) == 0:
            out.append(None)
            continue
        x = np.asarray(s, dtype=float)
        out.append(None if not np.all(np.isfinite(x)) else np.abs(np.fft.rfft(x)).tolist())
    return pd.Series(out, dtype=object)


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def half_magnitudes(x: Column) -> Column:
    """Magnitudes of bins ``0 .. n // 2`` computed by NumPy in Arrow batches."""
    return F.pandas_udf(_half_magnitudes, "array<double>")(x)


def short_time_magnitudes(x: Column, window: str | list[float] = "hann", nperseg: int = 256, noverlap: int | None = None) -> Column:
    """``array<array<double>>``: magnitudes ``|DFT(g * frame)[k]| / sum(g)`` of every frame, ``k = 0 .. P // 2``.

    ``P = min(nperseg, n)``; overlap defaults to ``P // 2``; the signal gets
    ``P // 2`` zeros at each end and zeros on the right to fill the last frame.
    ``window`` names the taper ``g`` or gives its ``nperseg`` weights; windows
    shorter than given weights have no spectrum (NULL), like those with fewer
    than two samples or samples that aren't finite.
    """
    if nperseg < 1:
        raise ValueError("nperseg must be positive")
    if noverlap is not None and noverlap < 0:
        raise ValueError("noverlap must not be negative")
    if isinstance(window, str):
        if window not in TAPER_NAMES:
            raise ValueError(f"unknown taper {window!r}; use one of {TAPER_NAMES} or give the weights")
    elif len(window) != nperseg:
        raise ValueError(f"{len(window)} taper weights for segments of nperseg={nperseg} samples")

    def frames(s) -> list | None:
        x = np.asarray([] if s is None else s, dtype=float)
        p = min(nperseg, x.size)
        if x.size < 2 or not np.all(np.isfinite(x)) or (not isinstance(window, str) and p < nperseg):
            return None
        g = taper(window, p) if isinstance(window, str) else np.asarray(window, dtype=float)
        hop = p - (p // 2 if noverlap is None else min(noverlap, p - 1))
        length = x.size + 2 * (p // 2)
        padded = np.zeros(p + hop * -(-(length - p) // hop))
        padded[p // 2 : p // 2 + x.size] = x
        segments = np.lib.stride_tricks.sliding_window_view(padded, p)[::hop]
        return list(np.abs(np.fft.rfft(segments * g, axis=1)) / g.sum())

    def run(signals: pd.Series) -> pd.Series:
        return pd.Series([frames(s) for s in signals], dtype=object)

    return F.pandas_udf(run, "array<array<double>>")(x)
