"""Autocorrelation and partial autocorrelation of array signals.

With ``d = x - mean(x)`` and ``S_k = sum_t d[t] * d[t + k]``:

- ``ACF_lag_k = S_k / S_0`` (the biased estimate; this is not the correlation
  of ``x`` with its lagged copy, which would centre each side separately).
- PACF uses adjusted Yule-Walker autocorrelations
  ``r_k = (S_k / (n - k)) / (S_0 / n)`` and the Durbin-Levinson recursion,
  folded with ``aggregate`` so the expression stays linear in ``nlags``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalframe.functions.arrays import bind, demean, dot, is_constant, usable


def lag_products(x: Column, nlags: int) -> Column:
    """``array(S_0, ..., S_nlags)`` of the demeaned signal."""
    n = F.size(x)

    def body(d: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(nlags)),
            lambda k: dot(F.slice(d, 1, F.greatest(n - k, F.lit(0))),
                          F.slice(d, k + 1, F.greatest(n - k, F.lit(0)))),
        )

    return bind(demean(x), lambda d: body(d))


def acf_array(x: Column, nlags: int) -> Column:
    """``array(ACF_lag_1, ..., ACF_lag_nlags)``; NULL for unusable, short or constant signals."""
    valid = usable(x, nlags + 1) & ~is_constant(x)
    values = bind(
        lag_products(x, nlags),
        lambda s: F.transform(F.slice(s, 2, nlags), lambda v: F.try_divide(v, s[0])),
    )
    return F.when(valid, values)


def _durbin_levinson(r: Column, nlags: int) -> Column:
    """PACF values from autocorrelations ``r`` (0-based array, ``r[0] = 1``).

    The fold carries ``phi`` (coefficients of the previous order) and the
    output list. A zero denominator sets the state to NULL, which makes that
    lag and every higher lag NULL.
    """
    init = F.struct(
        F.array().cast("array<double>").alias("phi"),
        F.array().cast("array<double>").alias("out"),
        F.lit(True).alias("ok"),
    )

    def step(state: Column, k: Column) -> Column:
        phi = state["phi"]
        # sum over j = 1..k-1 of phi[j] * r[k - j] and of phi[j] * r[j]
        num_sum = F.aggregate(
            F.transform(phi, lambda p, i: p * F.get(r, k - (i + 1))), F.lit(0.0), lambda a, v: a + v
        )
        den_sum = F.aggregate(
            F.transform(phi, lambda p, i: p * F.get(r, i + 1)), F.lit(0.0), lambda a, v: a + v
        )
        den = F.lit(1.0) - den_sum
        ok = state["ok"] & (den != 0)

        def advance(phikk: Column) -> Column:
            new_phi = F.concat(
                F.transform(phi, lambda p, i: p - phikk * F.get(phi, k - 2 - i)),
                F.array(phikk),
            )
            return F.struct(
                F.when(ok, new_phi).otherwise(phi).alias("phi"),
                F.concat(state["out"], F.array(phikk)).alias("out"),
                ok.alias("ok"),
            )

        return bind(F.when(ok, F.try_divide(F.get(r, k) - num_sum, den)), advance)

    return F.aggregate(F.sequence(F.lit(1), F.lit(nlags)), init, step)["out"]


def pacf_array(x: Column, nlags: int) -> Column:
    """``array(PACF_lag_1, ..., PACF_lag_nlags)`` by adjusted Yule-Walker.

    NULL for unusable or constant signals and when ``n < 2 * nlags``.
    """
    n = F.size(x)
    valid = usable(x, 2 * nlags) & ~is_constant(x)

    def from_s(s: Column) -> Column:
        r = F.transform(
            s, lambda v, k: F.try_divide(F.try_divide(v, (n - k).cast("double")), F.try_divide(s[0], n.cast("double")))
        )
        return bind(r, lambda rr: _durbin_levinson(rr, nlags))

    return F.when(valid, bind(lag_products(x, nlags), from_s))


def acf_names(nlags: int = 10) -> list[str]:
    return [f"ACF_lag_{k}" for k in range(1, nlags + 1)]


def pacf_names(nlags: int = 10) -> list[str]:
    return [f"PACF_lag_{k}" for k in range(1, nlags + 1)]
