"""Fourier magnitudes, dominant bins and descriptors of short-time spectra as array expressions.

The direct DFT is evaluated per bin with ``aggregate``; angles use
``(k * t) mod n`` so that large products keep full precision. For a real signal
bins ``k`` and ``n - k`` have equal magnitude; only bins ``0 .. n // 2`` are
computed and the rest are mirrored, which also makes the twins of a tone tie
exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalframe.functions.arrays import bind

TWO_PI = 2.0 * math.pi


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def twiddles(n: Column) -> Column:
    """``struct(c, s)`` of ``cos`` and ``sin`` of ``2 pi m / n`` for ``m = 0 .. n - 1``.

    Computed once per window; every bin then reads ``(k * t) mod n`` from the
    tables instead of evaluating trigonometric functions per sample.
    """
    m = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    return F.struct(
        F.transform(m, lambda i: F.cos(F.lit(TWO_PI) * i / n)).alias("c"),
        F.transform(m, lambda i: F.sin(F.lit(TWO_PI) * i / n)).alias("s"),
    )


def bin_magnitude(x: Column, n: Column, k: Column, tables: Column | None = None) -> Column:
    """``|sum_t x[t] * exp(-2 pi i k t / n)|`` for one bin ``k``.

    With ``tables`` (from :func:`twiddles`) each sample costs one table read
    per part; without, the angle is computed per sample.
    """
    t_idx = F.sequence(F.lit(0), n - 1)
    if tables is None:
        def angle(t: Column) -> Column:
            return F.lit(TWO_PI) * F.pmod(k.cast("long") * t, n.cast("long")) / n

        re = F.aggregate(t_idx, F.lit(0.0), lambda acc, t: acc + F.get(x, t) * F.cos(angle(t)))
        im = F.aggregate(t_idx, F.lit(0.0), lambda acc, t: acc + F.get(x, t) * F.sin(angle(t)))
        return F.hypot(re, im)

    def at(t: Column) -> Column:
        return F.pmod(k * t, n)

    re = F.aggregate(t_idx, F.lit(0.0), lambda acc, t: acc + F.get(x, t) * F.get(tables["c"], at(t)))
    im = F.aggregate(t_idx, F.lit(0.0), lambda acc, t: acc + F.get(x, t) * F.get(tables["s"], at(t)))
    return F.hypot(re, im)


def half_magnitudes(x: Column) -> Column:
    """Magnitudes of bins ``0 .. n // 2``."""
    n = F.size(x)
    return bind(
        twiddles(n),
        lambda tw: F.transform(
            F.sequence(F.lit(0), F.floor(n / 2).cast("int")), lambda k: bin_magnitude(x, n, k, tw)
        ),
    )


def frequency(k: Column, n: Column, fs: float = 1.0) -> Column:
    """Two-sided bin frequency: ``k' * (fs / n)`` with ``k' = k - n`` above ``(n - 1) // 2``."""
    signed = F.when(k <= F.floor((n - 1) / 2), k).otherwise(k - n)
    return signed.cast("double") * (F.lit(float(fs)) / n.cast("double"))


def spectrum(x: Column, half: Column | None = None) -> Column:
    """``array<struct<bin, frequency, magnitude>>`` over all bins.

    ``half`` may carry precomputed magnitudes of bins ``0 .. n // 2`` (for
    example from the Arrow FFT path); by default they are computed natively.
    """
    n = F.size(x)
    return bind(
        half if half is not None else half_magnitudes(x),
        lambda h: F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda k: F.struct(
                k.cast("long").alias("bin"),
                frequency(k, n).alias("frequency"),
                F.get(h, F.least(k, n - k)).alias("magnitude"),
            ),
        ),
    )


def dominant_bins(x: Column, top_n: int, half: Column | None = None) -> Column:
    """The ``top_n`` strongest non-zero bins in ascending ``(magnitude, bin)`` order.

    Returns ``struct(frequencies, magnitudes, periods)``; the strongest bin is
    last. ``half`` may carry precomputed half-spectrum magnitudes.
    """
    n = F.size(x)

    def pick(h: Column) -> Column:
        ranked = F.array_sort(
            F.transform(
                F.sequence(F.lit(1), n - 1),
                lambda k: F.struct(F.get(h, F.least(k, n - k)).alias("m"), k.alias("k")),
            )
        )
        m = F.least(F.lit(top_n), n - 1)
        return F.slice(ranked, -m, m)

    def describe(sel: Column) -> Column:
        freqs = F.transform(sel, lambda s: frequency(s["k"], n))
        return F.struct(
            freqs.alias("frequencies"),
            F.transform(sel, lambda s: s["m"]).alias("magnitudes"),
            F.transform(freqs, lambda f: (F.lit(1.0) / F.abs(f)).cast("long")).alias("periods"),
        )

    return bind(bind(half if half is not None else half_magnitudes(x), pick), describe)


def frame_descriptors(mags: Column, p: Column, fs: float = 1.0) -> Column:
    """Spectral centroid, bandwidth and entropy (bits) of one frame's magnitudes."""
    eps = F.lit(1e-12)

    def freq(k: Column) -> Column:
        return k.cast("double") * F.lit(float(fs)) / p.cast("double")

    def from_weights(w: Column) -> Column:
        centroid = _sum(F.transform(w, lambda q, k: freq(k) * q))

        def finish(c: Column) -> Column:
            spread = F.sqrt(_sum(F.transform(w, lambda q, k: (freq(k) - c) * (freq(k) - c) * q)))
            entropy = -_sum(F.transform(w, lambda q: q * F.log2(q + eps)))
            return F.struct(c.alias("centroid"), spread.alias("bandwidth"), entropy.alias("entropy"))

        return bind(centroid, finish)

    return bind(bind(_sum(mags) + eps, lambda total: F.transform(mags, lambda m: m / total)), from_weights)


def stft_descriptors(frames: Column, x: Column, nperseg: int, fs: float = 1.0) -> Column:
    """Per-frame ``struct(centroid, bandwidth, entropy)`` array of the short-time magnitudes ``frames`` of ``x``."""
    p = F.least(F.lit(nperseg), F.size(x))
    return F.transform(frames, lambda m: frame_descriptors(m, p, fs))


def stft_cells(frames: Column, x: Column, nperseg: int, noverlap: int | None = None, fs: float = 1.0) -> Column:
    """``array<struct<frame, bin, time, frequency, magnitude>>`` of the short-time magnitudes ``frames`` of ``x``."""
    p = F.least(F.lit(nperseg), F.size(x))
    hop = p - (F.floor(p / 2).cast("int") if noverlap is None else F.least(F.lit(noverlap), p - 1))
    return F.flatten(
        F.transform(
            frames,
            lambda mags, j: F.transform(
                mags,
                lambda m, k: F.struct(
                    j.cast("long").alias("frame"),
                    k.cast("long").alias("bin"),
                    (j * hop / F.lit(float(fs))).cast("double").alias("time"),
                    (k * F.lit(float(fs)) / p).cast("double").alias("frequency"),
                    m.alias("magnitude"),
                ),
            ),
        )
    )
