"""Small array expressions shared by the feature families."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PI = math.pi


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(v: Column) -> Column:
    """True for a non-null, non-NaN, finite double."""
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def all_finite(x: Column) -> Column:
    """True when the array is non-null and every element is a finite number."""
    return x.isNotNull() & F.forall(x, is_finite)


def usable(x: Column, min_length: int = 1) -> Column:
    """True for a signal that features can be computed on."""
    return all_finite(x) & (F.size(x) >= F.lit(min_length))


def is_constant(x: Column) -> Column:
    return F.array_min(x) == F.array_max(x)


def array_sum(x: Column) -> Column:
    return F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v)


def array_sum_squares(x: Column) -> Column:
    return F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v * v)


def array_mean(x: Column) -> Column:
    return F.try_divide(array_sum(x), F.size(x).cast("double"))


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst may inline an aliased expression into every lambda invocation
    that references it; wrapping it in a one-element array makes it a lambda
    argument, computed once per row.
    """
    return F.transform(F.array(value), body)[0]


def array_pop_std(x: Column) -> Column:
    """Population standard deviation (divides by n) of an array."""
    return bind(
        array_mean(x),
        lambda m: F.sqrt(
            F.try_divide(
                F.aggregate(x, F.lit(0.0), lambda acc, v: acc + (v - m) * (v - m)),
                F.size(x).cast("double"),
            )
        ),
    )


def demean(x: Column) -> Column:
    return bind(array_mean(x), lambda m: F.transform(x, lambda v: v - m))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda u, v: u * v), F.lit(0.0), lambda acc, v: acc + v)


def flatten_2d(x: Column) -> Column:
    """Row-major flattening of ``array<array<number>>`` into ``array<double>``.

    NULL elements stay in place; a NULL inner array makes the whole result NULL.
    """
    return F.when(F.exists(x, lambda inner: inner.isNull()), F.lit(None)).otherwise(
        F.flatten(x).cast("array<double>")
    )


def double_array(values) -> Column:
    """A literal ``array<double>``."""
    return F.array(*[F.lit(float(v)) for v in values])
