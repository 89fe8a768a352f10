"""The windows of a history that are shaped most like each given window.

Two windows are similar when their samples correlate, so each becomes a unit vector of its deviations from its mean, and the
correlation is the cosine of the angle between two such vectors. The history is dealt over cells, each around one
sampled window. A query is compared with the cells nearest to it first; the angle to its ``k``-th best
match there then rules out, by the triangle inequality, every cell that is too far away to hold a better one. The result is exact:
the sample decides how many cells are searched, never which windows are found.

Neighbouring cells make up regions. A query goes to a region once, with the list of its cells to search there, and only
its best matches of the whole region come back, so what is shuffled doesn't grow with the number of cells.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.functions.arrays import is_constant, usable
from signalframe.session import materialize

#: The number of cells is the square root of the history's size, but at most this; so many sampled windows go to every task.
MAX_CELLS = 4096
#: The history is cut into about so many regions, unless these would have fewer windows than ``BLOCK_ROWS`` or more than ``MAX_BLOCK_ROWS``.
REGIONS = 8
#: A task holds one region's windows and as many queries.
BLOCK_ROWS = 2048
MAX_BLOCK_ROWS = 32768
#: Queries that are compared with a cell at a time.
COMPARED_ROWS = 1024
#: A query's first search covers cells with at least so many windows for each one wanted.
FIRST_SEARCH = 4
#: Similarities are compared after rounding to so many decimals.
DECIMALS = 9
#: Larger than any rounding error in an angle or a cosine.
SLACK = 1e-7


def _units(signals: pd.Series) -> np.ndarray:
    x = np.array(signals.to_list(), dtype=float)
    x -= x.mean(axis=1, keepdims=True)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _angles(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(units @ centres.T, -1, 1))


def _chunks(batches: Iterator[pd.DataFrame], rows: int = 512) -> Iterator[pd.DataFrame]:
    """Few rows at a time, as each has an angle to every cell."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def _ranked(row: np.ndarray, place: np.ndarray, similarity: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` matches of each row: the most similar ones, ties by place."""
    order = np.lexsort((place, -similarity, row))
    row, place, similarity = row[order], place[order], similarity[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], place[first], similarity[first]


def _best(queries: np.ndarray, history: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``queries`` with the places and similarities of all windows that may be among the ``k`` best; all ties are kept."""
    found = np.round(queries @ history.T, DECIMALS)
    least = np.partition(found, -k, axis=1)[:, -k] if found.shape[1] > k else np.full(len(found), -np.inf)
    row, place = np.nonzero(found >= least[:, None])
    return row, place, found[row, place]


def _best_of_cells(queries: pd.DataFrame, history: pd.DataFrame, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Matches of some queries at a time, each in the cells that it asks for. ``history`` must be in the order that decides ties."""
    units, cells = np.array(history["_unit"].to_list()), history["_cell"].to_numpy()
    by_cell = np.argsort(cells, kind="stable")
    names, starts = np.unique(cells[by_cell], return_index=True)
    members = dict(zip(names.tolist(), np.split(by_cell, starts[1:])))
    for lo in range(0, len(queries), COMPARED_ROWS):
        some = queries.iloc[lo : lo + COMPARED_ROWS]
        asking = np.array(some["_unit"].to_list())
        asked = some["_cells"].to_list()
        row = np.repeat(np.arange(len(some)), [len(c) for c in asked])
        cell = np.concatenate(asked)
        best = (np.empty(0, int), np.empty(0, int), np.empty(0))
        for name in np.unique(cell).tolist():
            rows = row[cell == name]
            held = members.get(name, by_cell[:0])
            for at in range(0, len(held), BLOCK_ROWS):
                part = held[at : at + BLOCK_ROWS]
                r, p, similarity = _best(asking[rows], units[part], k)
                found = _ranked(r, p, similarity, k)
                best = tuple(np.concatenate(x) for x in zip(best, (rows[found[0]], part[found[1]], found[2])))
            if len(best[0]) > 8 * k * len(some):
                best = _ranked(*best, k)
        row, place, similarity = _ranked(*best, k)
        yield row + lo, place, similarity


def _regions(centres: np.ndarray, cells: int) -> np.ndarray:
    """The region of each cell: so many cells that are neighbours in the direction in which the centres differ most."""
    main = np.linalg.svd(centres - centres.mean(axis=0), full_matrices=False)[2][0]
    region = np.empty(len(centres), dtype=int)
    region[np.argsort(centres @ main, kind="stable")] = np.arange(len(centres)) // cells
    return region


def _compared(asked: DataFrame, placed: DataFrame, query_ids: list[str], names: list[str], order: list[str], k: int, rows: int) -> DataFrame:
    """The best matches in each region that a query asks for. Regions that are large, or that many queries ask for, are cut into blocks."""
    blocks = lambda name, most: F.ceil(F.count(F.lit(1)) / most).cast("int").alias(name)
    sizes = asked.groupBy("_region").agg(blocks("_slices", rows)).join(placed.groupBy("_region").agg(blocks("_parts", 2 * rows)), "_region")
    sizes = F.broadcast(sizes)  # one row for each region
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    one = lambda ids, count: F.pmod(F.xxhash64(*ids), F.col(count)).cast("int")
    left = asked.join(sizes, "_region").withColumn("_slice", one(query_ids, "_slices")).withColumn("_part", every("_parts")).drop("_slices", "_parts")
    right = placed.join(sizes, "_region").withColumn("_part", one(order, "_parts")).withColumn("_slice", every("_slices")).drop("_slices", "_parts")

    def compare(queries: pd.DataFrame, history: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or history.empty:
            return pd.DataFrame({c: [] for c in [*query_ids, "similarity", *names]})
        history = history.sort_values(order)
        row, place, similarity = (np.concatenate(x) for x in zip(*_best_of_cells(queries, history, k)))
        out = queries[query_ids].iloc[row].reset_index(drop=True)
        out["similarity"] = similarity
        return pd.concat([out, history[names].iloc[place].reset_index(drop=True)], axis=1)

    fields = [*[asked.schema[c] for c in query_ids], *[placed.schema[c] for c in names]]
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
    columns.insert(len(query_ids), "similarity double")
    block = ["_region", "_part", "_slice"]
    return left.groupBy(*block).cogroup(right.groupBy(*block)).applyInPandas(compare, ", ".join(columns))


def similar_windows(
    queries: DataFrame,
    history: DataFrame,
    query_ids: Sequence[str],
    history_ids: Sequence[str],
    k: int,
    keep: Sequence[str] = (),
    signal: str = "signal",
    prefix: str = "similar_",
) -> DataFrame:
    """For each query the ``k`` windows of ``history`` whose samples correlate most with its own, in any number of series.

    Returns ``query_ids…, rank`` (from 1), ``similarity`` (rounded to 9 decimals), and the columns ``history_ids`` and ``keep`` of the
    similar window, their names led by ``prefix``. Ties go to the smaller ``history_ids``, which must be unique and never NULL, as must
    ``query_ids``. A query gets all windows where the history has fewer than ``k``. All signals must have the same length; those
    that are constant, or have a missing or infinite sample, correlate with nothing and are left out on both sides.
    """
    spark, query_ids = queries.sparkSession, list(query_ids)
    order = [prefix + c for c in history_ids]
    names = [*order, *[prefix + c for c in keep]]
    x = F.col(signal)
    shaped = usable(x, 2) & ~is_constant(x)
    held = materialize(history.where(shaped).select(*[F.col(n.removeprefix(prefix)).alias(n) for n in names], x.alias("_signal")))
    asked = materialize(queries.where(shaped).select(*query_ids, x.alias("_signal")))
    windows = held.count()
    cells = min(MAX_CELLS, math.isqrt(windows) + 1)
    sample = held.orderBy(F.xxhash64(*order), *order).limit(cells).select("_signal").toPandas()
    ids = ", ".join(f"`{c}` {asked.schema[c].dataType.simpleString()}" for c in query_ids)
    if sample.empty:
        kept = ", ".join(f"`{c}` {held.schema[c].dataType.simpleString()}" for c in names)
        return spark.createDataFrame([], f"{ids}, rank int, similarity double, {kept}")
    centres = _units(sample["_signal"])
    rows = min(max(BLOCK_ROWS, windows // REGIONS), MAX_BLOCK_ROWS)
    regions = _regions(centres, max(1, rows * len(centres) // windows))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in _chunks(batches):
            units = _units(some["_signal"])
            angles = _angles(units, centres)
            cell = angles.argmin(axis=1)
            yield some[names].assign(_unit=list(units), _region=regions[cell], _cell=cell, _angle=angles[np.arange(len(some)), cell])

    kinds = ", ".join(f"`{c}` {held.schema[c].dataType.simpleString()}" for c in names)
    placed = materialize(held.mapInPandas(place, f"{kinds}, _unit array<double>, _region int, _cell int, _angle double"))
    extent = placed.groupBy("_cell").agg(F.count(F.lit(1)).alias("n"), F.max("_angle").alias("radius")).toPandas()
    sizes, radius = np.zeros(len(centres)), np.full(len(centres), -np.inf)
    sizes[extent["_cell"]], radius[extent["_cell"]] = extent["n"], extent["radius"]

    def searched(again: bool):
        """Cells for the first search, or those that could still hold a match better than the ``k``-th one found there."""

        def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for some in _chunks(batches):
                units = _units(some["_signal"])
                angles = _angles(units, centres)
                near = np.argsort(angles, axis=1, kind="stable")
                wanted = np.empty(angles.shape, bool)
                np.put_along_axis(wanted, near, np.cumsum(sizes[near], axis=1) - sizes[near] < FIRST_SEARCH * k, axis=1)
                if again:
                    most = np.cos(np.clip(angles - radius, 0, np.pi))
                    wanted = ~wanted & (most >= some["_least"].to_numpy()[:, None] - SLACK)
                wanted &= sizes > 0
                for region in np.unique(regions[wanted.any(axis=0)]).tolist():
                    inside = np.flatnonzero(regions == region)
                    row = np.flatnonzero(wanted[:, inside].any(axis=1))
                    lists = [inside[w] for w in wanted[np.ix_(row, inside)]]
                    yield some[query_ids].iloc[row].assign(_unit=list(units[row]), _region=region, _cells=lists)

        return ask

    region_rows = f"{ids}, _unit array<double>, _region int, _cells array<int>"
    own = Window.partitionBy(*query_ids).orderBy(F.desc("similarity"), *order)
    best = lambda found: found.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
    first = materialize(best(_compared(asked.mapInPandas(searched(False), region_rows), placed, query_ids, names, order, k, rows)))
    least = first.where(F.col("rank") == k).select(*query_ids, F.col("similarity").alias("_least"))
    # The first search finds fewer than k only where it has covered the whole history.
    rest = asked.join(least, query_ids).mapInPandas(searched(True), region_rows)
    found = first.drop("rank").unionByName(_compared(rest, placed, query_ids, names, order, k, rows))
    return best(found).select(*query_ids, "rank", "similarity", *names)


# Workers get this module with the job, so they need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
