"""Feature operators over windows.

Each operator takes a DataFrame with a numeric array column (``signal`` by
default) and the columns that identify a window (``id_cols``), and returns one
row per window (or per window and index for the long outputs). Features are
computed with Spark array expressions in the stage that holds the window, so
no extra shuffle is added; the array column is dropped from the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.functions import autocorrelation as ac
from signalframe.functions import fft_arrow
from signalframe.functions import spectral as sp
from signalframe.functions import wavelets as wv
from signalframe.functions.arrays import array_mean, array_pop_std, array_sum_squares, bind, usable


def _ids(df: DataFrame, id_cols: Sequence[str] | None, signal: str) -> list[str]:
    if id_cols is not None:
        return list(id_cols)
    return [c for c in df.columns if c != signal]


def acf_features(df: DataFrame, nlags: int = 10, signal: str = "signal", id_cols: Sequence[str] | None = None) -> DataFrame:
    """``ACF_lag_1 … ACF_lag_nlags`` per window."""
    if nlags < 1:
        raise ValueError("nlags must be at least 1")
    ids = _ids(df, id_cols, signal)
    staged = df.select(*ids, bind(F.col(signal), lambda xs: ac.acf_array(xs, nlags)).alias("_acf"))
    return staged.select(*ids, *[F.get("_acf", k).alias(n) for k, n in enumerate(ac.acf_names(nlags))])


def pacf_features(df: DataFrame, nlags: int = 10, signal: str = "signal", id_cols: Sequence[str] | None = None) -> DataFrame:
    """``PACF_lag_1 … PACF_lag_nlags`` per window (adjusted Yule-Walker)."""
    if nlags < 1:
        raise ValueError("nlags must be at least 1")
    ids = _ids(df, id_cols, signal)
    staged = df.select(*ids, bind(F.col(signal), lambda xs: ac.pacf_array(xs, nlags)).alias("_pacf"))
    return staged.select(*ids, *[F.get("_pacf", k).alias(n) for k, n in enumerate(ac.pacf_names(nlags))])


def acf_pacf_features(df: DataFrame, nlags: int = 10, signal: str = "signal", id_cols: Sequence[str] | None = None) -> DataFrame:
    """ACF and PACF columns interleaved by lag: ``ACF_lag_1, PACF_lag_1, …``."""
    ids = _ids(df, id_cols, signal)
    staged = df.select(
        *ids,
        bind(F.col(signal), lambda xs: ac.acf_array(xs, nlags)).alias("_acf"),
        bind(F.col(signal), lambda xs: ac.pacf_array(xs, nlags)).alias("_pacf"),
    )
    cols = []
    for k in range(nlags):
        cols.append(F.get("_acf", k).alias(f"ACF_lag_{k + 1}"))
        cols.append(F.get("_pacf", k).alias(f"PACF_lag_{k + 1}"))
    return staged.select(*ids, *cols)


def _with_half(df: DataFrame, ids: list[str], signal: str, method: str) -> DataFrame:
    """Stage the Arrow half spectrum as its own column (Python UDFs cannot run inside lambdas)."""
    if method == "native":
        return df.select(*ids, signal)
    if method == "arrow":
        return df.select(*ids, signal, fft_arrow.half_magnitudes(F.col(signal)).alias("_half"))
    raise ValueError("method must be 'native' or 'arrow'")


def fft_spectrum(
    df: DataFrame, signal: str = "signal", id_cols: Sequence[str] | None = None, method: str = "arrow"
) -> DataFrame:
    """Two-sided magnitude spectrum, one row per ``(window, bin)`` with ``frequency`` and ``magnitude``.

    Windows whose signal is NULL, empty or not finite give no rows. ``method``
    is ``arrow`` (NumPy FFT in Arrow batches; measured faster from 64 samples
    up, and ``n log n`` for long windows) or ``native`` (JVM expressions,
    direct DFT, no Python workers).
    """
    ids = _ids(df, id_cols, signal)
    x = F.col(signal)
    staged = _with_half(df.where(usable(x, 1)), ids, signal, method)
    if method == "arrow":
        cells = sp.spectrum(x, F.col("_half"))
    else:
        cells = bind(x, lambda xs: sp.spectrum(xs))
    return staged.select(*ids, F.inline(cells)).select(*ids, "bin", "frequency", "magnitude")


def dominant_frequencies(
    df: DataFrame,
    top_n_frequencies: int,
    signal: str = "signal",
    id_cols: Sequence[str] | None = None,
    method: str = "arrow",
) -> DataFrame:
    """The ``top_n_frequencies`` strongest non-zero bins: ``frequencies``, ``magnitudes``, ``periods``.

    Bins are ordered by ascending ``(magnitude, bin)``, so the strongest is last
    and each tone shows at ``+f`` then ``-f``. NULL arrays when the signal is
    unusable or shorter than 2. ``method`` as for :func:`fft_spectrum`; either
    way the half spectrum is mirrored by the same expression, so twins tie exactly.
    """
    if top_n_frequencies < 1:
        raise ValueError("top_n_frequencies must be at least 1")
    ids = _ids(df, id_cols, signal)
    x = F.col(signal)
    staged = _with_half(df, ids, signal, method)
    if method == "arrow":
        top = F.when(usable(x, 2), sp.dominant_bins(x, top_n_frequencies, F.col("_half")))
    else:
        top = bind(x, lambda xs: F.when(usable(xs, 2), sp.dominant_bins(xs, top_n_frequencies)))
    staged = staged.select(*ids, top.alias("_top"))
    return staged.select(
        *ids,
        F.col("_top.frequencies").alias("frequencies"),
        F.col("_top.magnitudes").alias("magnitudes"),
        F.col("_top.periods").alias("periods"),
    )


def stft_spectrogram(
    df: DataFrame,
    fs: float = 1.0,
    window: str | list[float] = "hann",
    nperseg: int = 256,
    noverlap: int | None = None,
    signal: str = "signal",
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Short-time magnitude spectrogram: one row per ``(window, frame, bin)`` with time and frequency."""
    ids = _ids(df, id_cols, signal)
    x = F.col(signal)
    staged = df.select(*ids, signal, fft_arrow.short_time_magnitudes(x, window, nperseg, noverlap).alias("_frames"))
    return staged.select(*ids, F.inline(sp.stft_cells(F.col("_frames"), x, nperseg, noverlap, fs)))


def _described(df: DataFrame, ids: list[str], signal: str, fs: float, window: str | list[float], nperseg: int, noverlap: int | None) -> DataFrame:
    """``_desc``, the descriptors of every frame; NULL for windows without a spectrum."""
    x = F.col(signal)
    staged = df.select(*ids, signal, fft_arrow.short_time_magnitudes(x, window, nperseg, noverlap).alias("_frames"))
    return staged.select(*ids, sp.stft_descriptors(F.col("_frames"), x, nperseg, fs).alias("_desc"))


def stft_frame_descriptors(
    df: DataFrame,
    fs: float = 1.0,
    window: str | list[float] = "hann",
    nperseg: int = 256,
    noverlap: int | None = None,
    signal: str = "signal",
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Spectral centroid, bandwidth and entropy of every frame, one row per ``(window, frame)``."""
    ids = _ids(df, id_cols, signal)
    desc = _described(df, ids, signal, fs, window, nperseg, noverlap)
    return desc.select(*ids, F.posexplode("_desc").alias("frame", "_d")).select(
        *ids,
        F.col("frame").cast("long").alias("frame"),
        F.col("_d.centroid").alias("spectral_centroid"),
        F.col("_d.bandwidth").alias("spectral_bandwidth"),
        F.col("_d.entropy").alias("spectral_entropy"),
    )


def _field_getter(field: str):
    def get(d):
        return d[field]

    return get


def descriptor_columns(desc: str) -> list[Column]:
    """Mean and population standard deviation over the frames of each descriptor in the array column ``desc``."""
    cols = []
    for field in ("centroid", "bandwidth", "entropy"):
        values = F.transform(desc, _field_getter(field))
        cols.append(F.when(F.col(desc).isNotNull(), array_mean(values)).alias(f"spectral_{field}_mean"))
        cols.append(F.when(F.col(desc).isNotNull(), array_pop_std(values)).alias(f"spectral_{field}_std"))
    return cols


def stft_features(
    df: DataFrame,
    fs: float = 1.0,
    window: str | list[float] = "hann",
    nperseg: int = 256,
    noverlap: int | None = None,
    signal: str = "signal",
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Mean and population standard deviation over frames of each descriptor; one row per window.

    Unusable windows keep their row with NULL features.
    """
    ids = _ids(df, id_cols, signal)
    return _described(df, ids, signal, fs, window, nperseg, noverlap).select(*ids, *descriptor_columns("_desc"))


def stft_taper_features(
    df: DataFrame,
    tapers: Sequence[str],
    fs: float = 1.0,
    nperseg: int = 256,
    noverlap: int | None = None,
    signal: str = "signal",
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """``stft_features`` under each of the named ``tapers``: one row per window and ``taper``, from one pass over the windows."""
    ids = _ids(df, id_cols, signal)
    x = F.col(signal)
    frames = {name: f"_frames_{name}" for name in tapers}
    staged = df.select(*ids, signal, *[fft_arrow.short_time_magnitudes(x, t, nperseg, noverlap).alias(c) for t, c in frames.items()])
    rows = [F.struct(F.lit(t).alias("taper"), sp.stft_descriptors(F.col(c), x, nperseg, fs).alias("_desc")) for t, c in frames.items()]
    return staged.select(*ids, F.inline(F.array(*rows))).select(*ids, "taper", *descriptor_columns("_desc"))


def wavelet_coefficients(
    df: DataFrame,
    wavelet: str | tuple = "db4",
    level: int | None = None,
    size: int | None = None,
    signal: str = "signal",
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Multilevel DWT, one row per ``(window, band, idx)`` with ``scale`` and ``coefficient``.

    ``scale`` is the conventional level number (``A`` and ``D1`` at the deepest
    level, ``D<level>`` at level 1). Windows whose signal is unusable give no rows.
    """
    lv = resolve_level(df, wavelet, level, size, signal)
    ids = _ids(df, id_cols, signal)
    x = F.col(signal)
    names = wv.band_names(lv)
    scales = [lv, *range(lv, 0, -1)] if lv > 0 else [0]
    meta = F.array(*[F.struct(F.lit(n).alias("band"), F.lit(s).alias("scale")) for n, s in zip(names, scales)])
    staged = df.where(usable(x, 1)).select(*ids, bind(x, lambda xs: wv.wavedec(xs, wavelet, lv)).alias("_bands"))
    bands = staged.select(
        *ids, F.inline(F.arrays_zip(meta.alias("meta"), F.col("_bands").alias("coef")))
    )
    return bands.select(
        *ids, F.col("meta.band").alias("band"), F.col("meta.scale").alias("scale"),
        F.posexplode("coef").alias("idx", "coefficient"),
    ).select(*ids, "band", F.col("idx").cast("long").alias("idx"), "scale", "coefficient")


def resolve_level(df: DataFrame, wavelet, level: int | None, size: int | None, signal: str) -> int:
    """The transform depth: explicit, else the automatic depth for ``size`` or the window size metadata."""
    if level is not None:
        if level < 0:
            raise ValueError("level must not be negative")
        return int(level)
    if size is None:
        size = df.schema[signal].metadata.get("window_size") if signal in df.columns else None
    if size is None:
        raise ValueError("give level or size: output columns depend on the transform depth")
    lo, _ = wv.filters(wavelet)
    return wv.max_level(int(size), len(lo))


def band_columns(bands: str, level: int) -> list[Column]:
    """Mean, population std, max, min and energy of every band in the array column ``bands``."""
    cols = []
    for i, name in enumerate(wv.band_names(level)):
        band = F.get(F.col(bands), i)
        cols += [
            array_mean(band).alias(f"{name}_mean"),
            array_pop_std(band).alias(f"{name}_std"),
            F.array_max(band).alias(f"{name}_max"),
            F.array_min(band).alias(f"{name}_min"),
            array_sum_squares(band).alias(f"{name}_energy"),
        ]
    return cols


def wavelet_features(
    df: DataFrame,
    wavelet: str | tuple = "db4",
    level: int | None = None,
    size: int | None = None,
    signal: str = "signal",
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Mean, population std, max, min and energy of every band: ``<band>_mean`` … ``<band>_energy``."""
    lv = resolve_level(df, wavelet, level, size, signal)
    ids = _ids(df, id_cols, signal)
    x = F.col(signal)
    staged = df.select(*ids, bind(x, lambda xs: F.when(usable(xs, 1), wv.wavedec(xs, wavelet, lv))).alias("_bands"))
    return staged.select(*ids, *band_columns("_bands", lv))


def wavelet_band_statistics(
    df: DataFrame,
    wavelet: str | tuple = "db4",
    signal: str = "signal",
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """One row for each window and band, every window decomposed to the automatic depth of its own length.

    Returns the ids, ``band``, ``level`` (the window's depth), ``mean``, ``std``, ``max``, ``min`` and ``energy``. A window too short for one
    level gives a single band ``A``, the signal itself. Windows whose signal is unusable give no rows.
    """
    ids = _ids(df, id_cols, signal)
    level = wv.own_level(F.col(signal), len(wv.filters(wavelet)[0]))
    staged = df.where(usable(F.col(signal), 1)).select(*ids, signal, level.alias("_level"))
    split = staged.select(*ids, "_level", F.posexplode(bind(F.col(signal), lambda xs: wv.wavedec(xs, wavelet, F.col("_level")))).alias("_at", "_band"))
    band = F.col("_band")
    return split.select(
        *ids,
        F.when(F.col("_at") == 0, F.lit("A")).otherwise(F.concat(F.lit("D"), F.col("_at"))).alias("band"),
        F.col("_level").alias("level"),
        array_mean(band).alias("mean"), array_pop_std(band).alias("std"), F.array_max(band).alias("max"),
        F.array_min(band).alias("min"), array_sum_squares(band).alias("energy"),
    )
