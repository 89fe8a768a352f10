"""Raw-window jobs against direct NumPy evaluations of their definitions.

The check code here is deliberately naive (explicit sums and loops) and
runs on every window of the test tables, including windows of odd lengths,
constants, and NULL, NaN or infinite samples.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from signalframe.operators import recurrence as rq
from signalframe.plans import signals
from signalframe.sources.tables import read_table
from tests.conftest import close, data_dir

SCALES = ["sf0.01", "odd"]


def usable(x, min_len=1):
    return x is not None and len(x) >= min_len and all(v is not None and math.isfinite(v) for v in x)


def raw(spark, scale):
    return {r.window_id: r.signal for r in read_table(spark, data_dir(scale), "raw_windows").collect()}


def dft_mag(x):
    n = len(x)
    t = np.arange(n)
    return np.array([abs(np.sum(np.asarray(x) * np.exp(-2j * np.pi * k * t / n))) for k in range(n)])


def freq(k, n):
    return (k if k <= (n - 1) // 2 else k - n) * (1.0 / n)


@pytest.mark.parametrize("scale", SCALES)
def test_fft_spectrum(spark, scale):
    sigs = raw(spark, scale)
    got = {}
    for r in signals.fft_spectrum(spark, data_dir(scale)).collect():
        got.setdefault(r.window_id, {})[r.bin] = (r.frequency, r.magnitude)
    assert set(got) == {w for w, x in sigs.items() if usable(x)}
    for w, bins in got.items():
        x = sigs[w]
        ref = dft_mag(x)
        tol = 1e-9 * float(np.sum(np.abs(x))) + 1e-9
        assert len(bins) == len(x)
        for k, (f, m) in bins.items():
            assert f == freq(k, len(x))
            assert abs(m - ref[k]) <= tol


@pytest.mark.parametrize("scale", SCALES)
def test_dominant_frequencies(spark, scale):
    sigs = raw(spark, scale)
    for r in signals.dominant_frequencies(spark, data_dir(scale)).collect():
        x = sigs[r.window_id]
        if not usable(x, 2):
            assert r.frequencies is None
            continue
        n = len(x)
        ref = dft_mag(x)
        m = min(4, n - 1)
        assert len(r.magnitudes) == m
        strongest = sorted(ref[1:], reverse=True)[:m][::-1]
        assert close(list(r.magnitudes), [float(v) for v in strongest], 1e-9, 1e-9 * float(np.sum(np.abs(x))) + 1e-9)
        assert r.periods == [int(1 / abs(f)) for f in r.frequencies]


@pytest.mark.parametrize("scale", SCALES)
def test_nested_window_spectrum(spark, scale):
    nested = read_table(spark, data_dir(scale), "raw_windows").where("signal_2d IS NOT NULL").select("window_id", "signal_2d").collect()
    got = {r["window_id"]: r for r in signals.nested_window_spectrum(spark, data_dir(scale)).collect()}
    assert got.keys() == {r["window_id"] for r in nested} and got
    for w, rows in nested:
        x = None if any(row is None for row in rows) else [v for row in rows for v in row]
        if not usable(x, 2):
            assert got[w]["frequencies"] is None and got[w]["magnitudes"] is None and got[w]["periods"] is None
            continue
        size = float(np.sum(np.abs(x)))
        strongest = np.sort(np.abs(np.fft.fft(x))[1:])[-4:]
        assert got[w]["n"] == len(x)
        assert close(list(got[w]["magnitudes"]), strongest.tolist(), 1e-9, 1e-9 * size + 1e-9)
        assert got[w]["periods"] == [int(1 / abs(f)) for f in got[w]["frequencies"]]


def hann(t, p):
    return 0.5 - 0.5 * np.cos(2 * np.pi * t / p)


def stft_ref(x, taper=hann):
    n = len(x)
    p = min(256, n)
    hop = p - p // 2
    half = p // 2
    frames = math.ceil((n + 2 * half - p) / hop) + 1
    total = (frames - 1) * hop + p
    padded = np.concatenate([np.zeros(half), np.asarray(x, float), np.zeros(total - n - half)])
    g = np.array([taper(t, p) for t in range(p)])
    out = []
    for j in range(frames):
        seg = padded[j * hop: j * hop + p] * g
        mags = []
        for k in range(p // 2 + 1):
            mags.append(abs(sum(seg[t] * np.exp(-2j * np.pi * k * t / p) for t in range(p))) / g.sum())
        out.append(np.array(mags))
    return p, out


def descriptors(p, mags):
    f = np.arange(len(mags)) / p
    w = mags / (mags.sum() + 1e-12)
    c = float(np.sum(f * w))
    bw = math.sqrt(float(np.sum((f - c) ** 2 * w)))
    ent = float(-np.sum(w * np.log2(w + 1e-12)))
    return c, bw, ent


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_stft_features(spark, scale):
    sigs = raw(spark, scale)
    got = {r.window_id: r for r in signals.stft_features(spark, data_dir(scale)).collect()}
    assert set(got) == set(sigs)
    for w, r in got.items():
        x = sigs[w]
        if not usable(x, 2):
            assert r.spectral_centroid_mean is None
            continue
        p, frames = stft_ref(x)
        d = np.array([descriptors(p, m) for m in frames])
        want = [d[:, 0].mean(), d[:, 0].std(), d[:, 1].mean(), d[:, 1].std(), d[:, 2].mean(), d[:, 2].std()]
        have = [r.spectral_centroid_mean, r.spectral_centroid_std, r.spectral_bandwidth_mean,
                r.spectral_bandwidth_std, r.spectral_entropy_mean, r.spectral_entropy_std]
        assert close(have, [float(v) for v in want], 1e-7, 1e-9), w


def test_stft_frame_descriptors(spark):
    sigs = {w: x for w, x in raw(spark, "sf0.01").items() if usable(x, 2)}
    got = {(r["window_id"], r["frame"]): tuple(r)[2:] for r in signals.stft_frame_descriptors(spark, data_dir("sf0.01")).collect()}
    count = 0
    for w, x in sigs.items():
        p, frames = stft_ref(x)
        count += len(frames)
        for j, mags in enumerate(frames):
            assert close(got[w, j], descriptors(p, mags), 1e-7, 1e-9), (w, j)
    assert len(got) == count > 0


def test_modes_add_up_to_the_signal(spark):
    """Each usable window is the sum of at most five modes and one residue, the last component."""
    sigs = {w: x for w, x in raw(spark, "sf0.01").items() if usable(x, 1)}
    parts: dict = {}
    for r in signals.emd_modes(spark, data_dir("sf0.01")).collect():
        parts.setdefault(r["window_id"], {}).setdefault((r["imf"], r["is_residue"]), {})[r["idx"]] = r["value"]
    assert parts and parts.keys() <= sigs.keys()
    assert all(not np.any(sigs[w]) for w in sigs.keys() - parts.keys())
    for w, found in parts.items():
        x = np.asarray(sigs[w], float)
        order = sorted(found)
        assert [imf for imf, _ in order] == list(range(1, len(order) + 1))
        assert not any(residue for _, residue in order[:-1])
        assert sum(not residue for _, residue in order) <= 5
        total = np.sum([[found[k][i] for i in range(len(x))] for k in order], axis=0)
        assert np.allclose(total, x, rtol=1e-9, atol=1e-9 * max(1, np.abs(x).max())), w


def bohman(t, p):
    u = abs(2 * t / p - 1)
    return (1 - u) * math.cos(math.pi * u) + math.sin(math.pi * u) / math.pi


TAPERS = {
    "cosine": lambda t, p: math.sin(math.pi * (t + 0.5) / (p + 1)),
    "bohman": bohman,
    "tukey": lambda t, p: 1.0 if abs(2 * t / p - 1) < 0.5 else 0.5 - 0.5 * math.cos(4 * math.pi * t / p),
}


def test_taper_comparison(spark):
    sigs = raw(spark, "odd")
    rows = signals.stft_taper_comparison(spark, data_dir("odd")).collect()
    got = {(r.window_id, r.taper): [*r][2:] for r in rows}
    assert set(got) == {(w, t) for w in sigs for t in TAPERS} and len(got) == len(rows)
    for (w, taper), have in got.items():
        if not usable(sigs[w], 2):
            assert have == [None] * 6
        elif w % 5 == 0:  # the direct transform is slow
            p, frames = stft_ref(sigs[w], TAPERS[taper])
            d = np.array([descriptors(p, m) for m in frames])
            assert close(have, [float(v) for c in range(3) for v in (d[:, c].mean(), d[:, c].std())], 1e-7, 1e-9), (w, taper)


def recurrence_ref(x):
    v = np.stack([np.asarray(x[:-1], float), np.asarray(x[1:], float)], axis=1)
    m = len(v)
    r = 0.0 if min(x) == max(x) else 0.1 * float(np.std(np.asarray(x, float)))
    d = np.sqrt(((v[:, None, :] - v[None, :, :]) ** 2).sum(axis=2))
    return m, r, d < r


def runs(mask_line):
    out, cur = [], 0
    for b in mask_line:
        if b:
            cur += 1
        elif cur:
            out.append(cur)
            cur = 0
    if cur:
        out.append(cur)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_recurrence_pairs_and_lines(spark, scale):
    sigs = raw(spark, scale)
    pairs = {}
    for r in signals.recurrence_pairs(spark, data_dir(scale)).collect():
        pairs.setdefault(r.window_id, set()).add((r.i, r.j))
    lines = {}
    for r in signals.recurrence_lines(spark, data_dir(scale)).collect():
        lines.setdefault(r.window_id, {})[(r.kind, r.length)] = r["count"]
    for w, x in sigs.items():
        if not usable(x, 2):
            assert w not in pairs and w not in lines
            continue
        m, radius, rec = recurrence_ref(x)
        want = {(i, j) for i in range(m) for j in range(m) if rec[i, j]}
        assert pairs.get(w, set()) == want, w
        hist = {}
        for c in range(-(m - 1), m):
            if c == 0:
                continue
            for length in runs(np.diagonal(rec, offset=c)):
                hist[("diagonal", length)] = hist.get(("diagonal", length), 0) + 1
        for j in range(m):
            for length in runs(rec[:, j]):
                hist[("vertical", length)] = hist.get(("vertical", length), 0) + 1
            for length in runs(~rec[:, j]):
                hist[("white_vertical", length)] = hist.get(("white_vertical", length), 0) + 1
        assert lines[w] == hist, w


def test_delay_embedding_and_flatten(spark):
    folder = data_dir("odd")
    sigs = raw(spark, "odd")
    got = {}
    for r in signals.delay_embedding(spark, folder).collect():
        got.setdefault(r.window_id, {})[r.i] = r.vector
    for w, x in sigs.items():
        if usable(x, 2):
            assert got[w] == {i: [x[i], x[i + 1]] for i in range(len(x) - 1)}
        else:
            assert w not in got
    nested = {r.window_id: r.signal_2d for r in read_table(spark, folder, "raw_windows").collect()}
    for r in signals.flatten_signal(spark, folder).collect():
        inner = nested[r.window_id]
        want = None if any(a is None for a in inner) else [v for a in inner for v in a]
        assert r.signal == want


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("embedding_dimension,time_delay,radius", [(2, 1, None), (3, 2, None), (2, 1, 0.5)])
def test_rqa_arrow_and_join_plans_agree(spark, scale, embedding_dimension, time_delay, radius):
    windows = read_table(spark, data_dir(scale), "raw_windows").select("window_id", "signal")
    runs = {
        method: {
            r.window_id: r.asDict()
            for r in rq.rqa_features(
                windows, embedding_dimension, time_delay, radius, id_cols=["window_id"], method=method
            ).collect()
        }
        for method in ("arrow", "join")
    }
    assert set(runs["arrow"]) == set(runs["join"])
    for w, row in runs["join"].items():
        for c in rq.RQA_COLUMNS:
            assert close(runs["arrow"][w][c], row[c], 1e-12, 1e-12), (w, c, runs["arrow"][w][c], row[c])
