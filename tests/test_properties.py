"""Laws the feature operators must obey, checked on generated signals."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from signalframe.operators import features as fe
from signalframe.operators import modes as md
from tests.conftest import close

SIG = "window_id long, signal array<double>"
signals = st.lists(
    st.floats(min_value=-1e3, max_value=1e3, allow_nan=False, allow_infinity=False), min_size=24, max_size=80
).filter(lambda xs: max(xs) - min(xs) > 1e-3)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(xs=signals, shift=st.floats(-100, 100), scale=st.floats(0.5, 20))
def test_acf_ignores_shift_scale_and_reversal(spark, xs, shift, scale):
    x = np.array(xs)
    rows = [(0, x.tolist()), (1, (x * scale + shift).tolist()), (2, x[::-1].tolist())]
    got = {r.window_id: r for r in fe.acf_features(spark.createDataFrame(rows, SIG), 10).collect()}
    for k in range(1, 11):
        a = got[0][f"ACF_lag_{k}"]
        assert -1 - 1e-9 <= a <= 1 + 1e-9
        assert close(a, got[1][f"ACF_lag_{k}"], 1e-6, 1e-6)
        assert close(a, got[2][f"ACF_lag_{k}"], 1e-6, 1e-6)


@SETTINGS
@given(xs=signals)
def test_parseval_and_mirror(spark, xs):
    x = np.array(xs)
    spec = {r.bin: r.magnitude for r in fe.fft_spectrum(spark.createDataFrame([(0, xs)], SIG)).collect()}
    n = len(xs)
    assert close(sum(m * m for m in spec.values()), n * float(np.sum(x * x)), 1e-9, 1e-6)
    assert close(spec[0], abs(float(np.sum(x))), 1e-9, 1e-6)
    ref = np.abs(np.fft.fft(x))
    assert all(close(spec[k], float(ref[k]), 1e-9, 1e-9 * float(np.sum(np.abs(x))) + 1e-9) for k in range(n))


@SETTINGS
@given(k=st.integers(1, 5), seed=st.integers(0, 1000))
def test_haar_keeps_energy_for_powers_of_two(spark, k, seed):
    x = np.random.default_rng(seed).normal(size=2 ** (k + 1))
    df = spark.createDataFrame([(0, x.tolist())], SIG)
    e = fe.wavelet_features(df, "haar", k).first().asDict()
    total = sum(v for name, v in e.items() if name.endswith("_energy"))
    assert close(total, float(np.sum(x * x)), 1e-9, 1e-9)


@SETTINGS
@given(seed=st.integers(0, 1000), n=st.integers(16, 200))
def test_modes_rebuild_the_signal(seed, n):
    x = np.random.default_rng(seed).normal(size=n).cumsum()
    modes = md.decompose(x, 5)
    assert np.allclose(np.sum(modes, axis=0), x, atol=1e-8)
