"""One wide feature row per window for a chosen set of families.

Windows are formed once, and all families (ACF/PACF, dominant frequencies,
short-time spectrum, wavelets, empirical modes, recurrence) are projected
together in the stage that forms them, so the wide row needs neither a stored
window table nor a join back on the window identity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.functions import autocorrelation as ac
from signalframe.functions import fft_arrow, rqa_arrow
from signalframe.functions import spectral as sp
from signalframe.functions import wavelets as wv
from signalframe.functions.arrays import bind, usable
from signalframe.operators import features as fe
from signalframe.operators import modes as md
from signalframe.operators import recurrence as rq
from signalframe.operators.windows import signal_windows

FAMILIES = ("acf_pacf", "fft", "stft", "wavelet", "emd", "rqa")


def window_features(
    w: DataFrame,
    id_cols: Sequence[str],
    size: int,
    families: Sequence[str] = FAMILIES,
    nlags: int = 10,
    top_n_frequencies: int = 4,
    fs: float = 1.0,
    stft_window: str = "hann",
    nperseg: int = 256,
    noverlap: int | None = None,
    wavelet: str = "db4",
    level: int | None = None,
    max_imf: int = 5,
    embedding_dimension: int = 2,
    time_delay: int = 1,
    radius: float | None = None,
    signal: str = "signal",
) -> DataFrame:
    """Feature families of an existing windows table, one row per window."""
    unknown = set(families) - set(FAMILIES)
    if unknown:
        raise ValueError(f"unknown families {sorted(unknown)}; choose from {FAMILIES}")
    ids = list(id_cols)
    x = F.col(signal)
    staged: list[Column] = []
    if "acf_pacf" in families:
        staged += [
            bind(x, lambda xs: ac.acf_array(xs, nlags)).alias("_acf"),
            bind(x, lambda xs: ac.pacf_array(xs, nlags)).alias("_pacf"),
        ]
    if "fft" in families:
        half = fft_arrow.half_magnitudes(x)
        w = w.withColumn("_half", half)
        staged.append(F.when(usable(x, 2), sp.dominant_bins(x, top_n_frequencies, F.col("_half"))).alias("_fft"))
    if "stft" in families:
        w = w.withColumn("_frames", fft_arrow.short_time_magnitudes(x, stft_window, nperseg, noverlap))
        staged.append(sp.stft_descriptors(F.col("_frames"), x, nperseg, fs).alias("_stft"))
    lv = level if level is not None else wv.max_level(size, len(wv.filters(wavelet)[0]))
    if "wavelet" in families:
        staged.append(bind(x, lambda xs: F.when(usable(xs, 1), wv.wavedec(xs, wavelet, lv))).alias("_bands"))
    if "emd" in families:
        staged.append(md._modes_udf(max_imf)(x)["modes"].alias("_modes"))
    if "rqa" in families:
        staged.append(rqa_arrow.rqa_struct(x, embedding_dimension, time_delay, radius).alias("_rqa"))
    first = w.select(*ids, *staged)

    cols: list[Column] = []
    if "acf_pacf" in families:
        for k in range(nlags):
            cols += [F.get("_acf", k).alias(f"ACF_lag_{k + 1}"), F.get("_pacf", k).alias(f"PACF_lag_{k + 1}")]
    if "fft" in families:
        cols += [F.col("_fft.frequencies").alias("frequencies"), F.col("_fft.magnitudes").alias("magnitudes"),
                 F.col("_fft.periods").alias("periods")]
    if "stft" in families:
        cols += fe.descriptor_columns("_stft")
    if "wavelet" in families:
        cols += fe.band_columns("_bands", lv)
    if "emd" in families:
        cols += md.mode_columns("_modes", max_imf)
    if "rqa" in families:
        cols += [F.col(f"_rqa.{c}").alias(c) for c in rq.RQA_COLUMNS]
    return first.select(*ids, *cols)


def feature_table(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    size: int,
    stride: int = 1,
    families: Sequence[str] = FAMILIES,
    bucket: Column | None = None,
    **params,
) -> DataFrame:
    """Windows of ``value`` per series, then one wide feature row per window.

    Returns ``keys…, window_id, start_pos, end_pos, window_start, window_end``
    followed by the feature columns of the chosen families.
    """
    w = signal_windows(df, keys, order, value, size, stride, bucket=bucket)
    ids = [*keys, "window_id", "start_pos", "end_pos", "window_start", "window_end"]
    return window_features(w, ids, size, families, **params)
