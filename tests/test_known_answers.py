"""Operators on small hand-made inputs with known results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from signalframe.operators import features as fe
from signalframe.operators import modes as md
from signalframe.operators import recurrence as rq
from signalframe.operators.windows import flatten_signal, signal_windows
from tests.conftest import close

SIG = "window_id long, signal array<double>"


def one(spark, values, wid=1):
    return spark.createDataFrame([(wid, [float(v) for v in values] if values is not None else None)], SIG)


def test_windows_sliding_and_complete(spark):
    df = spark.createDataFrame([(None, i, float(i)) for i in range(1, 8)], "k string, t long, v double")
    got = signal_windows(df, ["k"], ["t"], "v", 3, 2).orderBy("window_id").collect()
    assert [r.signal for r in got] == [[1.0, 2.0, 3.0], [3.0, 4.0, 5.0], [5.0, 6.0, 7.0]]
    assert [(r.start_pos, r.end_pos) for r in got] == [(0, 2), (2, 4), (4, 6)]
    assert [r.k for r in got] == [None, None, None]


def test_windows_do_not_depend_on_block_size_or_order(spark):
    rng = np.random.default_rng(3)
    data = [(f"s{k}", int(t), float(rng.normal())) for k in range(3) for t in rng.permutation(200)]
    df = spark.createDataFrame(data, "k string, t long, v double").repartition(7)
    ref = None
    for block in (13, 64, 1000):
        got = signal_windows(df, ["k"], ["t"], "v", 10, 3, bucket=F.floor(F.col("t") / 17), block_rows=block)
        rows = sorted((r.k, r.window_id, tuple(r.signal)) for r in got.collect())
        assert len(rows) == 3 * ((200 - 10) // 3 + 1)
        ref = ref or rows
        assert rows == ref


def test_short_series_gives_no_windows(spark):
    df = spark.createDataFrame([("a", i, 1.0) for i in range(4)], "k string, t long, v double")
    assert signal_windows(df, ["k"], ["t"], "v", 5).count() == 0
    assert signal_windows(df, ["k"], ["t"], "v", 4).count() == 1


def test_flatten_row_major(spark):
    df = spark.createDataFrame(
        [(1, [[1.0, 2.0], [3.0, 4.0]]), (2, [[1.0], None]), (3, [[], [5.0, None]])],
        "window_id long, signal_2d array<array<double>>",
    )
    got = {r.window_id: r.signal for r in flatten_signal(df).collect()}
    assert got == {1: [1.0, 2.0, 3.0, 4.0], 2: None, 3: [5.0, None]}


def test_acf_pacf_exact_fractions(spark):
    a = fe.acf_pacf_features(one(spark, range(1, 9)), 3).first()
    for got, want in zip([a.ACF_lag_1, a.ACF_lag_2, a.ACF_lag_3], [5 / 8, 23 / 84, -5 / 168]):
        assert close(got, want)
    pacf = fe.pacf_features(one(spark, range(1, 9)), 3).first()
    assert close(pacf.PACF_lag_1, 5 / 7) and close(pacf.PACF_lag_2, -8 / 27) and close(pacf.PACF_lag_3, -37 / 95)
    alt = one(spark, [0, 1, 0, -1, 0, 1, 0, -1, 0])
    r = fe.acf_features(alt, 2).first()
    p = fe.pacf_features(alt, 2).first()
    assert close(r.ACF_lag_1, 0.0) and close(r.ACF_lag_2, -0.75)
    assert close(p.PACF_lag_1, 0.0) and close(p.PACF_lag_2, -27 / 28)


def test_acf_nulls_for_bad_windows(spark):
    df = spark.createDataFrame(
        [(1, [5.0] * 20), (2, None), (3, []), (4, [1.0, float("nan")] * 10), (5, [1.0, None] * 10)], SIG
    )
    for r in fe.acf_features(df, 3).collect():
        assert r.ACF_lag_1 is None


@pytest.mark.parametrize("method", ["native", "arrow"])
def test_fft_two_tones(spark, method):
    t = np.arange(64)
    sig = 3 * np.sin(2 * np.pi * 4 * t / 64) + np.sin(2 * np.pi * 10 * t / 64)
    df = one(spark, sig)
    spec = {r.bin: r.magnitude for r in fe.fft_spectrum(df, method=method).collect()}
    assert close(spec[4], 96.0, 1e-9, 1e-9) and close(spec[60], 96.0, 1e-9, 1e-9)
    assert close(spec[10], 32.0, 1e-9, 1e-9) and close(spec[54], 32.0, 1e-9, 1e-9)
    assert close(sum(m * m for m in spec.values()), 64 * float(np.sum(sig * sig)), 1e-9, 1e-6)
    top = fe.dominant_frequencies(df, 4, method=method).first()
    assert top.frequencies == [0.15625, -0.15625, 0.0625, -0.0625]
    assert top.periods == [6, 6, 16, 16]


def test_fft_period_uses_double_arithmetic(spark):
    t = np.arange(33)
    top = fe.dominant_frequencies(one(spark, np.cos(2 * np.pi * 11 * t / 33)), 2).first()
    assert top.periods == [2, 2]


def test_stft_fixture(spark):
    df = one(spark, [1, 1, 1, 1])
    frames = {}
    for r in fe.stft_spectrogram(df).collect():
        frames.setdefault(r.frame, {})[r.bin] = r.magnitude
    want = [[0.75, 0.559017, 0.25], [1.0, 0.5, 0.0], [0.25, 0.25, 0.25]]
    for j, row in enumerate(want):
        assert all(close(frames[j][k], v, 1e-6, 1e-6) for k, v in enumerate(row))
    s = fe.stft_features(df).first()
    assert close(s.spectral_centroid_mean, 0.167718, 1e-5, 1e-6)
    assert close(s.spectral_centroid_std, 0.068058, 1e-5, 1e-6)
    assert close(s.spectral_entropy_mean, 1.321709, 1e-6, 1e-6)
    assert close(s.spectral_entropy_std, 0.289649, 1e-5, 1e-6)


def test_haar_and_db2(spark):
    got = {}
    for r in fe.wavelet_coefficients(one(spark, range(1, 9)), "haar", 3).collect():
        got.setdefault(r.band, []).append((r.idx, r.coefficient))
    bands = {b: [c for _, c in sorted(v)] for b, v in got.items()}
    assert close(bands["A"], [12.727922], 1e-6, 1e-6) and close(bands["D1"], [-5.656854], 1e-6, 1e-6)
    assert close(bands["D2"], [-2.0, -2.0], 1e-9, 1e-9) and close(bands["D3"], [-0.707107] * 4, 1e-6, 1e-6)
    e = fe.wavelet_features(one(spark, range(1, 9)), "haar", 3).first()
    assert close([e.A_energy, e.D1_energy, e.D2_energy, e.D3_energy], [162.0, 32.0, 8.0, 2.0])
    db2 = {}
    for r in fe.wavelet_coefficients(one(spark, [3, 7, 1, 1, -2, 5, 4, 6]), "db2", 1).collect():
        db2.setdefault(r.band, []).append((r.idx, r.coefficient))
    a = [c for _, c in sorted(db2["A"])]
    d = [c for _, c in sorted(db2["D1"])]
    assert close(a, [5.656854, 7.399237, 0.224144, 3.336774, 7.778175], 1e-6, 1e-6)
    assert close(d, [-2.449490, -1.603682, -4.441401, -0.413613, 1.224745], 1e-6, 1e-6)


def test_emd_ramp_and_zeros(spark):
    df = spark.createDataFrame([(1, [float(i) for i in range(1, 9)]), (2, [0.0] * 8)], SIG)
    got = {r.window_id: r for r in md.emd_features(df, 5).collect()}
    assert close(got[1].IMF_1_mean, 4.5) and close(got[1].IMF_1_std, 2.291288, 1e-6, 1e-6)
    assert close(got[1].IMF_1_energy, 204.0) and got[1].IMF_2_mean is None
    assert got[2].IMF_1_mean is None


def test_emd_reconstructs_and_separates_tones():
    t = np.arange(256)
    x = np.sin(2 * np.pi * t / 8) + 0.5 * np.sin(2 * np.pi * t / 64)
    modes = md.decompose(x, 5)
    assert np.allclose(np.sum(modes, axis=0), x, atol=1e-9)
    assert abs(np.std(modes[0]) - 1 / math.sqrt(2)) < 0.05
    assert abs(np.std(modes[1]) - 0.5 / math.sqrt(2)) < 0.05


def test_delay_embedding(spark):
    got = rq.delay_embedding(one(spark, [1, 2, 3, 4, 5]), 2, 2).orderBy("i").collect()
    assert [r.vector for r in got] == [[1.0, 3.0], [2.0, 4.0], [3.0, 5.0]]


EXAMPLE = [0.1, 0.5, 1.3, 0.7, 0.8, 1.4, 1.6, 1.2, 0.4, 1.1, 0.8, 0.2, 1.3]


@pytest.mark.parametrize(
    "values,delay,radius,expected",
    [
        (EXAMPLE, 2, 0.65, dict(RecurrenceRate=45 / 121, Determinism=0.411765, AverageDiagonalLineLength=2.333333,
                               LongestDiagonalLineLength=3, Divergence=1 / 3, EntropyDiagonalLines=0.636514,
                               Laminarity=0.4, TrappingTime=2.571429, LongestVerticalLineLength=4,
                               EntropyVerticalLines=0.955700, AverageWhiteVerticalLineLength=2.538462,
                               LongestWhiteVerticalLineLength=6, EntropyWhiteVerticalLines=0.839796)),
        ([0, 1, 0, 1, 0, 1, 0], 1, 0.05, dict(RecurrenceRate=0.5, Determinism=1.0, AverageDiagonalLineLength=3.0,
                                             LongestDiagonalLineLength=4, Divergence=0.25,
                                             EntropyDiagonalLines=math.log(2), Laminarity=0.0, TrappingTime=None,
                                             LongestVerticalLineLength=1, EntropyVerticalLines=0.0,
                                             AverageWhiteVerticalLineLength=None, LongestWhiteVerticalLineLength=1,
                                             EntropyWhiteVerticalLines=0.0)),
        ([5] * 8, 1, None, dict(RecurrenceRate=0.0, Determinism=None, AverageDiagonalLineLength=None,
                                LongestDiagonalLineLength=0, Divergence=None, EntropyDiagonalLines=0.0,
                                Laminarity=None, TrappingTime=None, LongestVerticalLineLength=0,
                                EntropyVerticalLines=0.0, AverageWhiteVerticalLineLength=7.0,
                                LongestWhiteVerticalLineLength=7, EntropyWhiteVerticalLines=0.0)),
    ],
)
@pytest.mark.parametrize("method", ["arrow", "join"])
def test_rqa_fixtures(spark, values, delay, radius, expected, method):
    got = rq.rqa_features(one(spark, values), 2, delay, radius, method=method).first().asDict()
    for k, v in expected.items():
        assert close(got[k], v, 1e-6, 1e-6), (k, got[k], v)


def test_recurrence_symmetry_and_column_law(spark):
    rng = np.random.default_rng(5)
    df = spark.createDataFrame([(i, rng.normal(size=40).cumsum().tolist()) for i in range(4)], SIG)
    pairs = {(r.window_id, r.i, r.j) for r in rq.recurrence_pairs(df, 2, 1).collect()}
    assert all((w, j, i) in pairs for w, i, j in pairs)
    lines = rq.recurrence_lines(df, 2, 1).collect()
    for w in range(4):
        total = sum(r.length * r["count"] for r in lines if r.window_id == w and r.kind != "diagonal")
        assert total == 39 * 39


@pytest.mark.parametrize("method", ["arrow", "join"])
def test_rqa_unusable_windows_keep_a_null_row(spark, method):
    df = spark.createDataFrame([(1, None), (2, [1.0]), (3, [1.0, float("inf"), 2.0])], SIG)
    got = rq.rqa_features(df, method=method).collect()
    assert len(got) == 3 and all(r[c] is None for r in got for c in rq.RQA_COLUMNS)


def test_wide_feature_rows_reject_bad_embedding(spark):
    from signalframe.operators import feature_table as ft

    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0])], SIG)
    for bad in ({"embedding_dimension": 0}, {"time_delay": 0}):
        with pytest.raises(ValueError):
            ft.window_features(df, ["window_id"], 3, families=["rqa"], **bad)


def test_splines_reproduce_cubics():
    def cubic(t):
        return t**3 - 2 * t**2 + t - 1

    for knots in ([-3.0, -1, 0, 2], [-3.0, -1, 0, 2, 5, 6, 9]):
        t = np.linspace(knots[0], knots[-1], 40)
        assert np.allclose(md._spline(np.array(knots), cubic(np.array(knots)), t), cubic(t))


def test_extrema_are_mirrored_about_the_nearest_one_or_the_end_sample():
    maxima, minima = np.array([[2.0, 5], [6, 4], [9, 6]]), np.array([[4.0, -1], [8, -2]])
    # The first sample lies above the next minimum: about the maximum at 2.
    above = md._past_start(0.0, maxima, minima)
    assert [k.tolist() for k in above] == [[[-5, 6], [-2, 4]], [[-4, -2], [0, -1]]]
    # It lies below: it is a minimum itself.
    below = md._past_start(-3.0, maxima, minima)
    assert [k.tolist() for k in below] == [[[-6, 4], [-2, 5]], [[-4, -1], [0, -3]]]
    # One maximum only, so nothing is left to mirror about it: about the first sample.
    few = md._past_start(0.0, maxima[:1], minima)
    assert [k.tolist() for k in few] == [[[-2, 5]], [[-8, -2], [-4, -1]]]


def test_recurrence_in_bands_equals_the_whole_matrix(monkeypatch):
    from signalframe.functions import rqa_arrow

    x = np.random.default_rng(5).normal(size=90)
    whole = rqa_arrow.window_measures(x, 0.6, 2, 3)
    monkeypatch.setattr(rqa_arrow, "BAND_CELLS", 700)
    assert rqa_arrow.window_measures(x, 0.6, 2, 3) == whole


def test_taper_weights_must_fit_the_segments(spark):
    df = spark.createDataFrame([(0, [float(v) for v in range(8)])], "window_id int, signal array<double>")
    with pytest.raises(ValueError, match="taper weights"):
        fe.stft_features(df, window=[1.0] * 3, nperseg=4)
    boxcar = fe.stft_features(df, window="boxcar", nperseg=4).first()
    assert fe.stft_features(df, window=[1.0] * 4, nperseg=4).first() == boxcar


def test_windows_sifted_together_give_the_modes_of_each_alone():
    rng = np.random.default_rng(5)
    walks = np.vstack((np.round(rng.normal(size=(40, 64)).cumsum(axis=1), 1), np.arange(64.0)[None], np.zeros((1, 64))))
    for signals in (walks, np.round(rng.normal(size=(200, 7))), rng.normal(size=(3, 2))):
        for x, (modes, residue) in zip(signals, md.decompose_all(signals, 5), strict=True):
            alone = md.decompose(x, 5)
            together = modes if residue is None else [*modes, residue]
            assert len(together) == len(alone) and all(np.array_equal(a, b) for a, b in zip(together, alone))
