"""Feature jobs over the ready-made signal windows table.

Each window is one row, so every job is a single scan and projection: no
shuffle, and the work per task grows with the windows it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators import features as fe
from signalframe.operators import modes as md
from signalframe.operators import recurrence as rq
from signalframe.operators.windows import flatten_signal as flatten
from signalframe.operators.windows import spread
from signalframe.sources.raw_windows import USABLE_STATUSES, checked_windows
from signalframe.sources.storage import write_table
from signalframe.sources.tables import read_table
from signalframe.session import fresh_dir

NLAGS = 10
TOP_N = 4


def _signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "raw_windows").select("window_id", "signal"))


def raw_window_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every window with a status and store usable and quarantined windows apart.

    Returns all windows with their status; the stored table is partitioned by
    ``quarantined`` so readers of the checked table prune the quarantine.
    """
    raw = read_table(spark, tables_dir, "raw_windows")
    checked = checked_windows(raw)
    stored = checked_windows(raw, "signal", "signal_2d")
    path = f"{fresh_dir(spark, 'raw_window_ingest')}/windows"
    write_table(
        stored.withColumn("quarantined", ~F.col("status").isin(*USABLE_STATUSES)), path, ["quarantined"]
    )
    return spark.read.parquet(path).select(*checked.columns)


def acf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.acf_features(_signals(spark, tables_dir), NLAGS, id_cols=["window_id"])


def pacf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.pacf_features(_signals(spark, tables_dir), NLAGS, id_cols=["window_id"])


def acf_pacf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.acf_pacf_features(_signals(spark, tables_dir), NLAGS, id_cols=["window_id"])


def fft_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.fft_spectrum(_signals(spark, tables_dir), id_cols=["window_id"])


def dominant_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.dominant_frequencies(_signals(spark, tables_dir), TOP_N, id_cols=["window_id"])


def stft_spectrogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.stft_spectrogram(_signals(spark, tables_dir), id_cols=["window_id"])


def stft_frame_descriptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.stft_frame_descriptors(_signals(spark, tables_dir), id_cols=["window_id"])


def stft_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.stft_features(_signals(spark, tables_dir), id_cols=["window_id"])


def stft_features_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of the short-time spectral descriptors of windows of 1024 samples and more."""
    long = spread(read_table(spark, tables_dir, "long_windows").select("window_id", "signal"))
    return fe.stft_features(long, id_cols=["window_id"])


def stft_taper_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short-time spectral features of every window under three tapers that end more or less softly, to choose one."""
    return fe.stft_taper_features(_signals(spark, tables_dir), ["cosine", "bohman", "tukey"], id_cols=["window_id"])


def wavelet_auto_level_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the db4 bands of every window, each decomposed as deep as its own length allows."""
    return fe.wavelet_band_statistics(_signals(spark, tables_dir), id_cols=["window_id"])


def flatten_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-major 1-D signal of every nested window."""
    raw = spread(read_table(spark, tables_dir, "raw_windows").where(F.col("signal_2d").isNotNull()))
    return flatten(raw.select("window_id", "signal_2d")).select("window_id", "signal")


def nested_window_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four strongest non-zero Fourier bins of every flattened nested window."""
    flat = flatten_signal(spark, tables_dir).withColumn("n", F.size("signal"))
    return fe.dominant_frequencies(flat, TOP_N, id_cols=["window_id", "n"])


def delay_embedding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay vectors (dimension 2, delay 1) of every usable window."""
    return rq.delay_embedding(_signals(spark, tables_dir), 2, 1, id_cols=["window_id"])


def recurrence_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurrent vector pairs within a tenth of each window's standard deviation."""
    return rq.recurrence_pairs(_signals(spark, tables_dir), 2, 1, id_cols=["window_id"])


def recurrence_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagonal, vertical and white vertical line-length histograms of every window."""
    return rq.recurrence_lines(_signals(spark, tables_dir), 2, 1, id_cols=["window_id"])


def rqa_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen recurrence measures of every window (NULL for unusable windows)."""
    return rq.rqa_features(_signals(spark, tables_dir), 2, 1, id_cols=["window_id"])


def emd_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five intrinsic modes and the residue of every usable window, one row per sample."""
    return md.emd_modes(_signals(spark, tables_dir), 5, id_cols=["window_id"])


def emd_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, std and energy of the first five empirical modes of every window."""
    return md.emd_features(_signals(spark, tables_dir), 5, id_cols=["window_id"])
