"""Empirical mode decomposition of windows.

Sifting repeats spline-envelope subtraction until a data-dependent stopping
test passes, which Spark expressions cannot express; the per-window kernel is
therefore NumPy code run in an Arrow-batched pandas UDF. Spark still forms and
distributes the windows, and the mode statistics are Spark expressions.

Algorithm (Huang et al. 1998, with the stopping rules of Rilling et al. 2003):

1. Each mode starts from the signal minus the modes found so far. With two or
   fewer interior extrema (a plateau counts once, at its middle) the remainder
   is a trend and decomposition stops.
2. Envelopes are cubic splines (not-a-knot; natural for three knots) through
   the maxima and through the minima, with two extrema of each kind mirrored
   past each end: about the extremum nearest to the end, or about the end
   sample where that lies beyond the next extremum.
3. The envelope mean is subtracted. A candidate is accepted when its extrema
   and zero crossings differ by at most one, no maximum is negative, no
   minimum is positive, its energy is at least 1e-10, and the change is small
   (``sum(d^2) / range(old) < 0.001``, ``sum((d / new)^2) < 0.2`` or
   ``sum(d^2) / sum(old^2) < 0.2``); otherwise sifting continues, at most
   1000 times.
4. Decomposition ends after ``max_imf`` modes, or when the remainder's range
   is below 0.001 or its absolute sum below 0.005. A residue that is not
   numerically zero is appended as the last row.

The module imports only NumPy and pandas and is pickled by value, so Python
workers need no copy of this package.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.functions.arrays import array_mean, array_pop_std, array_sum_squares

MAX_SIFTS = 1000
RANGE_THRESHOLD = 0.001
TOTAL_POWER_THRESHOLD = 0.005
ENERGY_RATIO = 0.2
STD_THRESHOLD = 0.2
SVAR_THRESHOLD = 0.001
MIN_ENERGY = 1e-10
#: Samples of all windows that are sifted side by side, so that they stay in a core's cache.
SIFTED_SAMPLES = 1 << 16
#: Fewer windows of one length are sifted one by one.
SIDE_BY_SIDE = 16


def _extrema(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of interior maxima and minima; a plateau counts once, at its middle."""
    n = h.size
    if n < 3:
        return np.empty(0, dtype=float), np.empty(0, dtype=float)
    change = np.flatnonzero(np.diff(h) != 0) + 1
    starts = np.concatenate(([0], change))
    ends = np.concatenate((change, [n])) - 1
    values = h[starts]
    if values.size < 3:
        return np.empty(0, dtype=float), np.empty(0, dtype=float)
    mid = (starts + ends) / 2.0
    prev, cur, nxt = values[:-2], values[1:-1], values[2:]
    is_max = (cur > prev) & (cur > nxt)
    is_min = (cur < prev) & (cur < nxt)
    inner = mid[1:-1]
    return inner[is_max], inner[is_min]


def _value_at(h: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Signal value at (possibly half-integer) plateau midpoints."""
    lo = np.floor(t).astype(int)
    return h[lo]


def _curvatures(h: np.ndarray, slope: np.ndarray) -> np.ndarray:
    """Second derivatives of the spline at its knots, from the knots' distances and the slopes between them.

    The two end conditions are solved for the outer knots, which leaves a
    tridiagonal system for the inner ones: one pass up and one down.
    """
    diag = 2 * (h[:-1] + h[1:])
    lower, upper = h[:-1].copy(), h[1:].copy()
    right = 6 * np.diff(slope)
    if h.size > 2:  # the third derivative is continuous at the second knot and at the last but one
        diag[0] += h[0] * (h[0] + h[1]) / h[1]
        upper[0] -= h[0] ** 2 / h[1]
        diag[-1] += h[-1] * (h[-2] + h[-1]) / h[-2]
        lower[-1] -= h[-1] ** 2 / h[-2]
    diag, lower, upper, right = diag.tolist(), lower.tolist(), upper.tolist(), right.tolist()
    for i in range(1, len(diag)):
        w = lower[i] / diag[i - 1]
        diag[i] -= w * upper[i - 1]
        right[i] -= w * right[i - 1]
    inner = [right[-1] / diag[-1]]
    for i in range(len(diag) - 2, -1, -1):
        inner.append((right[i] - upper[i] * inner[-1]) / diag[i])
    m = np.array([0.0, *reversed(inner), 0.0])
    if h.size > 2:
        m[0] = ((h[0] + h[1]) * m[1] - h[0] * m[2]) / h[1]
        m[-1] = ((h[-2] + h[-1]) * m[-2] - h[-1] * m[-3]) / h[-2]
    return m


def _spline(knots_t: np.ndarray, knots_y: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Cubic spline through the knots evaluated at ``t`` (not-a-knot; natural for 3 knots)."""
    order = np.argsort(knots_t, kind="stable")
    tk, yk = knots_t[order], knots_y[order]
    keep = np.concatenate(([True], np.diff(tk) > 0))
    tk, yk = tk[keep], yk[keep]
    k = tk.size
    if k == 1:
        return np.full(t.shape, yk[0])
    if k == 2:
        return yk[0] + (yk[1] - yk[0]) * (t - tk[0]) / (tk[1] - tk[0])
    hs = np.diff(tk)
    m = _curvatures(hs, np.diff(yk) / hs)
    seg = np.clip(np.searchsorted(tk, t, side="right") - 1, 0, k - 2)
    t0, t1, h = tk[seg], tk[seg + 1], hs[seg]
    m0, m1, y0, y1 = m[seg], m[seg + 1], yk[seg], yk[seg + 1]
    return (
        m0 * (t1 - t) ** 3 / (6 * h)
        + m1 * (t - t0) ** 3 / (6 * h)
        + (y0 / h - m0 * h / 6) * (t1 - t)
        + (y1 / h - m1 * h / 6) * (t - t0)
    )


def _past_start(first: float, maxima: np.ndarray, minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maxima and minima mirrored past time 0; rows are ``(time, value)``, in time order."""
    peak = maxima[0, 0] < minima[0, 0]
    near, far = (maxima, minima) if peak else (minima, maxima)
    if (first > far[0, 1]) if peak else (first < far[0, 1]):
        about, near_knots, far_knots = near[0, 0], near[1:3], far[:2]
    else:  # the first sample is itself an extremum of the other kind
        about, near_knots, far_knots = 0.0, near[:2], np.vstack(([[0.0, first]], far[:1]))
    if any(not len(k) or 2 * about > k[-1, 0] for k in (near_knots, far_knots)):  # they would not reach past the start
        about, near_knots, far_knots = 0.0, near[:2], far[:2]
    near_knots, far_knots = (np.column_stack((2 * about - k[::-1, 0], k[::-1, 1])) for k in (near_knots, far_knots))
    return (near_knots, far_knots) if peak else (far_knots, near_knots)


def _envelope_mean(h: np.ndarray) -> np.ndarray | None:
    found = _extrema(h)
    if found[0].size + found[1].size <= 2 or not found[0].size or not found[1].size:
        return None
    t = np.arange(h.size, dtype=float)
    knots = [np.column_stack((at, _value_at(h, at))) for at in found]
    turned = [np.column_stack((h.size - 1 - k[::-1, 0], k[::-1, 1])) for k in knots]
    before, after = _past_start(h[0], *knots), _past_start(h[-1], *turned)
    total = np.zeros(h.size)
    for left, inside, right in zip(before, knots, after):
        right = np.column_stack((h.size - 1 - right[:, 0], right[:, 1]))
        total += _spline(*np.vstack((left, inside, right)).T, t)
    return total / 2.0


def _is_imf(new: np.ndarray, old: np.ndarray) -> bool:
    maxima, minima = _extrema(new)
    if np.any(_value_at(new, maxima) < 0) or np.any(_value_at(new, minima) > 0):
        return False
    crossings = int(np.sum(new[:-1] * new[1:] < 0))
    if abs(maxima.size + minima.size - crossings) >= 2:
        return False
    if np.sum(new * new) < MIN_ENERGY:
        return False
    diff = new - old
    sq = float(np.sum(diff * diff))
    spread = float(np.max(old) - np.min(old))
    if spread > 0 and sq / spread < SVAR_THRESHOLD:
        return True
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(new != 0, diff / new, 0.0)
    if float(np.sum(ratio * ratio)) < STD_THRESHOLD:
        return True
    old_energy = float(np.sum(old * old))
    return old_energy > 0 and sq / old_energy < ENERGY_RATIO


def decompose(signal: np.ndarray, max_imf: int = 5) -> list[np.ndarray]:
    """Intrinsic mode functions of ``signal`` followed by the residue (unless it is zero)."""
    modes, residue = _modes_and_residue(signal, max_imf)
    return modes if residue is None else [*modes, residue]


def _modes_and_residue(signal: np.ndarray, max_imf: int) -> tuple[list[np.ndarray], np.ndarray | None]:
    x = np.asarray(signal, dtype=float)
    modes: list[np.ndarray] = []
    residue = x.copy()
    while len(modes) < max_imf:
        if np.ptp(residue) < RANGE_THRESHOLD or np.sum(np.abs(residue)) < TOTAL_POWER_THRESHOLD:
            break
        maxima, minima = _extrema(residue)
        if maxima.size + minima.size <= 2:
            break
        h = residue.copy()
        for _ in range(MAX_SIFTS):
            mean = _envelope_mean(h)
            if mean is None:
                break
            new = h - mean
            done = _is_imf(new, h)
            h = new
            if done:
                break
        modes.append(h)
        residue = residue - h
    scale = max(float(np.max(np.abs(x))), 1.0) if x.size else 1.0
    if residue.size and not np.allclose(residue, 0.0, atol=1e-12 * scale):
        return modes, residue
    return modes, None


def _turns(h: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]:
    """Window, time and value of all interior maxima and of all minima; ``h`` has a window in each row."""
    n = h.shape[1]
    change = np.ones(h.shape, dtype=bool)
    change[:, 1:] = np.diff(h, axis=1) != 0
    start = np.append(np.flatnonzero(change), h.size)  # of each run of equal values
    row, column = np.divmod(start, n)
    value = h.ravel()[start[:-1]]
    inner = (column[1:-1] > 0) & (column[2:] > 0)
    rises, falls = value[1:] > value[:-1], value[1:] < value[:-1]
    found = []
    for before, after in ((rises, falls), (falls, rises)):
        at = np.flatnonzero(before[:-1] & after[1:] & inner[:-1]) + 1
        found.append((row[at], (column[at] + column[at + 1] - 1) / 2.0, value[at]))
    return tuple(found)


def _past_starts(first: np.ndarray, maxima: np.ndarray, minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``_past_start`` of many windows: the first three extrema of each are given as (time or value, place, window), NaN where missing.

    Returns two mirrored maxima and minima in the same form, the one nearest to the start first.
    """
    peak = maxima[0, 0] < minima[0, 0]
    near, far = np.where(peak, maxima, minima), np.where(peak, minima, maxima)
    turns = np.where(peak, first > far[1, 0], first < far[1, 0])
    about = np.where(turns, near[0, 0], 0.0)
    sample = np.stack((np.zeros(first.size), first))
    near_knots = np.where(turns, near[:, 1:], near[:, :2])
    far_knots = np.where(turns, far[:, :2], np.stack((sample, far[:, 0]), axis=1))
    reach = np.minimum(*(np.fmax(k[0, 0], k[0, 1]) for k in (near_knots, far_knots)))
    short = ~(2 * about <= reach)
    about = np.where(short, 0.0, about)
    near_knots, far_knots = np.where(short, near[:, :2], near_knots), np.where(short, far[:, :2], far_knots)
    near_knots[0], far_knots[0] = 2 * about - near_knots[0], 2 * about - far_knots[0]
    return np.where(peak, near_knots, far_knots), np.where(peak, far_knots, near_knots)


def _splines(t: np.ndarray, y: np.ndarray, knots: np.ndarray, n: int) -> np.ndarray:
    """``_spline`` of many windows at the times ``0 .. n - 1``. Each column of ``t`` and ``y`` starts with so many ``knots``, at least 3."""
    each = np.arange(knots.size)
    place = np.arange(len(t))[:, None]
    h = np.where(place[1:] < knots, np.diff(t, axis=0), 1.0)
    slope = np.where(place[1:] < knots, np.diff(y, axis=0), 0.0) / h
    used = place[1:-1] < knots - 1
    diag = np.where(used, 2 * (h[:-1] + h[1:]), 1.0)
    lower, upper = np.where(used, h[:-1], 0.0), np.where(used, h[1:], 0.0)
    right = np.where(used, 6 * np.diff(slope, axis=0), 0.0)
    long = each[knots > 3]
    last = knots[long] - 2
    a, b, c, d = h[0, long], h[1, long], h[last - 1, long], h[last, long]
    diag[0, long] += a * (a + b) / b
    upper[0, long] -= a**2 / b
    diag[last - 1, long] += d * (c + d) / c
    lower[last - 1, long] -= d**2 / c
    for i in range(1, len(diag)):
        w = lower[i] / diag[i - 1]
        diag[i] -= w * upper[i - 1]
        right[i] -= w * right[i - 1]
    m = np.zeros(t.shape)
    for i in range(len(diag) - 1, -1, -1):
        m[i + 1] = (right[i] - upper[i] * m[i + 2]) / diag[i]
    m[0, long] = ((a + b) * m[1, long] - a * m[2, long]) / b
    m[last + 1, long] = ((c + d) * m[last, long] - d * m[last - 1, long]) / c

    passed = np.where(place < knots, np.clip(np.ceil(t), 0, n), n).astype(int) + each * (n + 1)
    passed = np.bincount(passed.ravel(), minlength=knots.size * (n + 1)).reshape(-1, n + 1)[:, :n].cumsum(axis=1)
    at = np.clip(passed - 1, 0, knots[:, None] - 2) * knots.size + each[:, None]
    times = np.arange(n, dtype=float)
    to_next, since = t[1:].ravel()[at] - times, times - t[:-1].ravel()[at]
    six = (6 * h).ravel()[at]
    return (
        m[:-1].ravel()[at] * (to_next * to_next * to_next) / six
        + m[1:].ravel()[at] * (since * since * since) / six
        + (y[:-1] / h - m[:-1] * h / 6).ravel()[at] * to_next
        + (y[1:] / h - m[1:] * h / 6).ravel()[at] * since
    )


def _envelope_means(h: np.ndarray, turns: tuple) -> np.ndarray:
    """``_envelope_mean`` of many windows, each with a maximum and a minimum among its ``turns``."""
    windows, n = h.shape
    each = np.arange(windows)
    inside, counts, starts, ends = [], [], [], []
    for row, time, value in turns:
        count = np.bincount(row, minlength=windows)
        rank = np.arange(row.size) - (np.cumsum(count) - count)[row]
        knots = np.full((2, max(count.max(), 3) + 4, windows), np.nan)
        knots[0, rank + 2, row], knots[1, rank + 2, row] = time, value
        from_end = np.stack([knots[:, np.maximum(count + 1 - i, 0), each] for i in range(3)], axis=1)
        from_end[0] = n - 1 - from_end[0]
        inside.append(knots), counts.append(count), starts.append(knots[:, 2:5].copy()), ends.append(from_end)
    total = np.zeros(h.shape)
    for knots, count, before, after in zip(inside, counts, _past_starts(h[:, 0], *starts), _past_starts(h[:, -1], *ends)):
        knots[:, 1], knots[:, 0] = before[:, 0], before[:, 1]
        knots[0, count + 2, each], knots[1, count + 2, each] = n - 1 - after[0, 0], after[1, 0]
        knots[0, count + 3, each], knots[1, count + 3, each] = n - 1 - after[0, 1], after[1, 1]
        gap = np.isnan(before[0, 1])  # a single knot before the start
        moved = np.minimum(np.arange(knots.shape[1])[:, None] + gap, knots.shape[1] - 1)
        size = count + 4 - gap - np.isnan(after[0, 1])
        total += _splines(knots[0][moved, each], knots[1][moved, each], size, n)
    return total / 2.0


def _are_imfs(new: np.ndarray, old: np.ndarray) -> np.ndarray:
    """``_is_imf`` of many windows."""
    maxima, minima = _turns(new)
    wrong = np.zeros(len(new), dtype=bool)
    wrong[maxima[0][maxima[2] < 0]] = True
    wrong[minima[0][minima[2] > 0]] = True
    extrema = np.bincount(np.concatenate((maxima[0], minima[0])), minlength=len(new))
    wrong |= np.abs(extrema - np.sum(new[:, :-1] * new[:, 1:] < 0, axis=1)) >= 2
    wrong |= np.sum(new * new, axis=1) < MIN_ENERGY
    diff = new - old
    sq, spread, energy = np.sum(diff * diff, axis=1), np.ptp(old, axis=1), np.sum(old * old, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(new != 0, diff / new, 0.0)
        small = (spread > 0) & (sq / spread < SVAR_THRESHOLD)
        small |= np.sum(ratio * ratio, axis=1) < STD_THRESHOLD
        small |= (energy > 0) & (sq / energy < ENERGY_RATIO)
    return small & ~wrong


def decompose_all(signals: np.ndarray, max_imf: int = 5) -> list[tuple[list[np.ndarray], np.ndarray | None]]:
    """Modes and residue of every row of ``signals``, the same as each gives alone.

    All windows are sifted side by side, whichever of its modes each has got to, so a step costs few NumPy calls for all of them.
    """
    x = np.asarray(signals, dtype=float)
    residue = x.copy()
    modes: list[list[np.ndarray]] = [[] for _ in x]
    count = np.zeros(len(x), dtype=int)
    rows = np.flatnonzero(count < max_imf)
    h, sifts = residue[rows], np.zeros(rows.size, dtype=int)
    while rows.size:
        turns = _turns(h)
        peaks, valleys = (np.bincount(t[0], minlength=rows.size) for t in turns)
        trend = peaks + valleys <= 2
        ended = (sifts == 0) & (trend | (np.ptp(h, axis=1) < RANGE_THRESHOLD) | (np.sum(np.abs(h), axis=1) < TOTAL_POWER_THRESHOLD))
        done = ~ended & (trend | (peaks == 0) | (valleys == 0))  # no envelopes: the mode stays as it is
        sifted = ~(ended | done)
        place = np.cumsum(sifted) - 1
        if sifted.any():
            old = h[sifted]
            kept = [sifted[row] for row, _, _ in turns]
            new = old - _envelope_means(old, tuple((place[row[k]], time[k], value[k]) for k, (row, time, value) in zip(kept, turns)))
            h[sifted] = new
            done[sifted] = _are_imfs(new, old) | (sifts[sifted] + 1 == MAX_SIFTS)
        sifts += 1
        for i in np.flatnonzero(done):
            modes[rows[i]].append(h[i].copy())
        found = rows[done]
        residue[found] -= h[done]
        count[found] += 1
        h[done], sifts[done] = residue[found], 0
        left = ~ended & (count[rows] < max_imf)
        rows, h, sifts = rows[left], h[left], sifts[left]
    scale = np.maximum(np.max(np.abs(x), axis=1), 1.0)
    zero = np.all(np.abs(residue) <= 1e-12 * scale[:, None], axis=1)
    return [(m, None if z else r) for m, z, r in zip(modes, zero, residue)]


def _decompose_batch(signals: pd.Series, max_imf: int) -> pd.DataFrame:
    out: list[tuple] = [(None, False)] * len(signals)
    alike: dict[int, list[tuple[int, np.ndarray]]] = {}
    for i, s in enumerate(signals):
        arr = np.asarray([] if s is None else s, dtype=float)
        if arr.size and np.all(np.isfinite(arr)):
            alike.setdefault(arr.size, []).append((i, arr))
    for size, windows in alike.items():
        step = max(1, SIFTED_SAMPLES // size)
        for lo in range(0, len(windows), step):
            places, arrays = zip(*windows[lo : lo + step])
            few = len(arrays) < SIDE_BY_SIDE
            found = [_modes_and_residue(a, max_imf) for a in arrays] if few else decompose_all(np.stack(arrays), max_imf)
            for i, (modes, residue) in zip(places, found):
                rows = modes if residue is None else [*modes, residue]
                out[i] = ([m.tolist() for m in rows], residue is not None)
    return pd.DataFrame(out, columns=["modes", "has_residue"])


def _modes_udf(max_imf: int):
    def run(signals: pd.Series) -> pd.DataFrame:
        return _decompose_batch(signals, max_imf)

    return F.pandas_udf(run, "modes array<array<double>>, has_residue boolean")


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _ids(df: DataFrame, id_cols: Sequence[str] | None, signal: str) -> list[str]:
    return list(id_cols) if id_cols is not None else [c for c in df.columns if c != signal]


def _with_modes(df: DataFrame, ids: list[str], signal: str, max_imf: int) -> DataFrame:
    if max_imf < 1:
        raise ValueError("max_imf must be at least 1")
    found = df.select(*ids, _modes_udf(max_imf)(F.col(signal)).alias("_found"))
    return found.select(*ids, F.col("_found.modes").alias("_modes"), F.col("_found.has_residue").alias("_has_residue"))


def emd_modes(
    df: DataFrame, max_imf: int = 5, signal: str = "signal", id_cols: Sequence[str] | None = None
) -> DataFrame:
    """Modes and residue, one row per ``(window, imf, idx)``; ``imf`` is 1-based, the residue last."""
    ids = _ids(df, id_cols, signal)
    modes = _with_modes(df, ids, signal, max_imf).where(F.col("_modes").isNotNull())
    rows = modes.select(*ids, F.size("_modes").alias("_count"), "_has_residue", F.posexplode("_modes").alias("_k", "_mode"))
    residue_flag = F.col("_has_residue") & (F.col("_k") == F.col("_count") - 1)
    staged = rows.select(*ids, (F.col("_k") + 1).alias("imf"), residue_flag.alias("is_residue"), "_mode")
    return staged.select(*ids, "imf", "is_residue", F.posexplode("_mode").alias("idx", "value")).select(
        *ids, F.col("imf").cast("int").alias("imf"), "is_residue", F.col("idx").cast("long").alias("idx"), "value"
    )


def mode_columns(modes: str, max_imf: int) -> list[Column]:
    """Mean, population std and energy of the first ``max_imf`` components of the array column ``modes``."""
    cols = []
    for i in range(max_imf):
        comp = F.get(F.col(modes), i)
        cols += [
            array_mean(comp).alias(f"IMF_{i + 1}_mean"),
            array_pop_std(comp).alias(f"IMF_{i + 1}_std"),
            array_sum_squares(comp).alias(f"IMF_{i + 1}_energy"),
        ]
    return cols


def emd_features(
    df: DataFrame, max_imf: int = 5, signal: str = "signal", id_cols: Sequence[str] | None = None
) -> DataFrame:
    """Mean, population std and energy of the first ``max_imf`` components (NULL when absent)."""
    ids = _ids(df, id_cols, signal)
    modes = _with_modes(df, ids, signal, max_imf)
    return modes.select(*ids, *mode_columns("_modes", max_imf))
