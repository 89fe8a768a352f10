"""Choosing and scaling features by statistics of the training rows, stored for later runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "rank int, feature string, mean double, std double"


def correlations(rows: DataFrame, columns: Sequence[str], label: str) -> dict[str, float]:
    """Pearson correlation of every column with ``label``; columns or labels without any spread are left out.

    One aggregate pass; a single row of statistics reaches the driver.
    """
    y = F.col(label).cast("double")
    found = []
    for c in columns:
        x = F.col(c).cast("double")
        paired = F.when(x.isNotNull(), y)
        spread = F.stddev_pop(F.when(y.isNotNull(), x)) * F.stddev_pop(paired)
        found.append(F.try_divide(F.covar_pop(x, y), spread).alias(c))
    row = rows.agg(*found).first()
    return {c: row[c] for c in columns if row[c] is not None and row[c] == row[c]}


def fitted_scaling(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """``rank``, ``feature``, ``mean`` and population ``std`` of the non-NULL values in ``rows``, in the order given."""
    if not features:
        return rows.sparkSession.createDataFrame([], SCHEMA)
    values = [x for c in features for x in (F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std"))]
    stats = rows.agg(*values).first()
    table = [(i, c, stats[f"{c}__mean"], stats[f"{c}__std"]) for i, c in enumerate(features, 1)]
    return rows.sparkSession.createDataFrame(table, SCHEMA)


def scaled(df: DataFrame, scaling: DataFrame) -> tuple[DataFrame, list[str]]:
    """``df`` with the features of a ``fitted_scaling`` as ``(value - mean) / std``, and their names by rank.

    Missing values, and all values of a feature without spread, become 0, the mean of the training rows.
    """
    fitted = scaling.orderBy("rank").collect()  # one row a feature
    columns = {r["feature"]: F.lit(0.0) for r in fitted}
    for r in fitted:
        if r["std"]:
            columns[r["feature"]] = F.coalesce((F.col(r["feature"]).cast("double") - r["mean"]) / r["std"], F.lit(0.0))
    return df.withColumns(columns) if columns else df, list(columns)
