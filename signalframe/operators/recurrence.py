"""Recurrence quantification as a relational plan.

For each window the delay vectors ``v_i = (x[i], x[i+tau], …)`` are exploded to
rows. Recurrent pairs (Euclidean distance strictly below the radius) are
found by an equi-join on window identity and a grid cell of the first
coordinate (``floor((v_i[0] - min) / radius)`` against the cell and its two
neighbours), so only near candidates are ever compared. Line runs are gaps and
islands: along a diagonal ``c = j - i`` consecutive ``i`` share
``i - row_number``; down a column ``j`` likewise; white runs are the gaps
between consecutive recurrent rows of a column, with sentinels at ``-1`` and
``M``. The pairs are repartitioned once by window identity and every later
window and aggregate key contains it, so no further shuffle is needed.

The main diagonal is excluded from diagonal lines only (Theiler corrector 1);
the minimum line length is 2 for every line kind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.functions.arrays import array_pop_std, bind, is_constant, usable
from signalframe.operators.joins import join_null_safe
from signalframe.operators.windows import work_partitions
from signalframe.session import materialize

MIN_LINE = 2

RQA_COLUMNS = [
    "RecurrenceRate", "Determinism", "AverageDiagonalLineLength", "LongestDiagonalLineLength", "Divergence",
    "EntropyDiagonalLines", "Laminarity", "TrappingTime", "LongestVerticalLineLength", "EntropyVerticalLines",
    "AverageWhiteVerticalLineLength", "LongestWhiteVerticalLineLength", "EntropyWhiteVerticalLines",
]


def _check(embedding_dimension: int, time_delay: int) -> None:
    if embedding_dimension < 1:
        raise ValueError("embedding_dimension must be at least 1")
    if time_delay < 1:
        raise ValueError("time_delay must be at least 1")


def _ids(df: DataFrame, id_cols: Sequence[str] | None, signal: str) -> list[str]:
    return list(id_cols) if id_cols is not None else [c for c in df.columns if c != signal]


def vector_count(x: Column, embedding_dimension: int, time_delay: int) -> Column:
    return F.size(x) - (embedding_dimension - 1) * time_delay


def delay_vectors(x: Column, embedding_dimension: int, time_delay: int) -> Column:
    """``array<array<double>>`` of the ``M`` delay vectors of a signal."""
    m = vector_count(x, embedding_dimension, time_delay)
    return F.when(
        m >= 1,
        F.transform(
            F.sequence(F.lit(0), m - 1),
            lambda i: F.transform(
                F.sequence(F.lit(0), F.lit(embedding_dimension - 1)), lambda d: F.get(x, i + d * time_delay)
            ),
        ),
    ).otherwise(F.array().cast("array<array<double>>"))


def default_radius(x: Column) -> Column:
    """A tenth of the population standard deviation; 0 for a constant window."""
    return F.when(is_constant(x), F.lit(0.0)).otherwise(F.lit(0.1) * array_pop_std(x))


def _prepared(df, ids, signal, embedding_dimension, time_delay, radius, keep_all=False):
    """Windows with ``M``, radius, minimum and delay vectors.

    With ``keep_all`` unusable windows stay, flagged by ``_ok`` false, so a
    single scan of ``df`` feeds both the pair search and the final output.
    """
    def fields(x: Column) -> Column:
        r = default_radius(x) if radius is None else F.lit(float(radius))
        ok = usable(x, 2) & (vector_count(x, embedding_dimension, time_delay) >= 1)
        return F.struct(
            ok.alias("_ok"),
            F.when(ok, vector_count(x, embedding_dimension, time_delay)).cast("long").alias("M"),
            F.when(ok, r).alias("radius"),
            F.when(ok, F.array_min(x)).alias("_min"),
            F.when(ok, delay_vectors(x, embedding_dimension, time_delay)).alias("_vectors"),
        )

    staged = df.select(*ids, bind(F.col(signal), fields).alias("_p"))
    out = staged.select(*ids, "_p._ok", "_p.M", "_p.radius", "_p._min", "_p._vectors")
    return out if keep_all else out.where(F.col("_ok"))


def delay_embedding(
    df: DataFrame,
    embedding_dimension: int = 2,
    time_delay: int = 1,
    signal: str = "signal",
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Phase-space vectors, one row per ``(window, i)``; unusable windows give no rows."""
    _check(embedding_dimension, time_delay)
    ids = _ids(df, id_cols, signal)
    prep = _prepared(df, ids, signal, embedding_dimension, time_delay, 0.0)
    return prep.select(*ids, F.posexplode("_vectors").alias("i", "vector")).select(
        *ids, F.col("i").cast("long").alias("i"), "vector"
    )


def _pairs(prep: DataFrame, ids: list[str]) -> DataFrame:
    vectors = prep.where(F.col("_ok") & (F.col("radius") > 0)).select(
        *ids, "M", "radius", "_min", F.posexplode("_vectors").alias("i", "v")
    ).withColumn("_cell", F.floor((F.col("v")[0] - F.col("_min")) / F.col("radius")).cast("long"))
    left = vectors.select(*ids, "M", "radius", F.col("i").cast("long").alias("i"), "v", "_cell")
    right = vectors.select(
        *ids,
        F.col("i").cast("long").alias("j"),
        F.col("v").alias("u"),
        F.explode(F.array(F.col("_cell") - 1, F.col("_cell"), F.col("_cell") + 1)).alias("_cell"),
    )
    joined = join_null_safe(left, right, [*ids, "_cell"])
    dist2 = F.aggregate(F.zip_with("v", "u", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, d: s + d)
    return joined.where(dist2 < F.col("radius") * F.col("radius")).select(*ids, "M", "i", "j")


def recurrence_pairs(
    df: DataFrame,
    embedding_dimension: int = 2,
    time_delay: int = 1,
    radius: float | None = None,
    signal: str = "signal",
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Every recurrent ``(window, i, j)``; both orders appear, and ``(i, i)`` whenever the radius is positive."""
    _check(embedding_dimension, time_delay)
    ids = _ids(df, id_cols, signal)
    return _pairs(_prepared(df, ids, signal, embedding_dimension, time_delay, radius), ids).drop("M")


def _runs(pairs: DataFrame, ids: list[str], line: Column, along: Column) -> DataFrame:
    """Lengths of maximal runs of consecutive ``along`` values within each ``(window, line)``."""
    staged = pairs.withColumn("_line", line).withColumn("_along", along)
    w = Window.partitionBy(*ids, "_line").orderBy("_along")
    islands = staged.withColumn("_island", F.col("_along") - F.row_number().over(w))
    return islands.groupBy(*ids, "_line", "_island").agg(F.count(F.lit(1)).alias("length"))


def recurrence_lines(
    df: DataFrame,
    embedding_dimension: int = 2,
    time_delay: int = 1,
    radius: float | None = None,
    signal: str = "signal",
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Histogram ``(window, kind, length, count)`` of diagonal, vertical and white vertical runs.

    All runs of a window are counted in one pass, in the task that holds it.
    """
    from signalframe.functions import rqa_arrow

    _check(embedding_dimension, time_delay)
    ids = _ids(df, id_cols, signal)
    counted = df.select(*ids, rqa_arrow.line_counts(F.col(signal), embedding_dimension, time_delay, radius).alias("_lines"))
    return counted.select(*ids, F.inline("_lines"))


def _partial_lines(pairs: DataFrame, ids: list[str]) -> DataFrame:
    """Run histogram of the recurrent pairs, without the white runs of columns that never recur."""
    diagonal = _runs(pairs.where(F.col("i") != F.col("j")), ids, F.col("j") - F.col("i"), F.col("i"))
    vertical = _runs(pairs, ids, F.col("j"), F.col("i"))
    col = Window.partitionBy(*ids, "j").orderBy("i")
    gaps = pairs.select(
        *ids,
        (F.col("i") - F.lag("i", 1, -1).over(col) - 1).alias("_before"),
        F.when(F.lead("i").over(col).isNull(), F.col("M") - 1 - F.col("i")).otherwise(F.lit(0)).alias("_after"),
    )
    white = gaps.select(*ids, F.explode(F.array("_before", "_after")).alias("length")).where(F.col("length") > 0)
    parts = [
        diagonal.groupBy(*ids, "length").agg(F.count(F.lit(1)).alias("count")).withColumn("kind", F.lit("diagonal")),
        vertical.groupBy(*ids, "length").agg(F.count(F.lit(1)).alias("count")).withColumn("kind", F.lit("vertical")),
        white.groupBy(*ids, "length").agg(F.count(F.lit(1)).alias("count")).withColumn("kind", F.lit("white_vertical")),
    ]
    out = parts[0]
    for h in parts[1:]:
        out = out.unionByName(h)
    return out


def _recurrent_pairs(prep: DataFrame, ids: list[str]) -> DataFrame:
    """Pairs hash-partitioned by window identity into an explicit number of tasks.

    Every later window function and aggregate is keyed by a superset of the
    window identity, so this is the last shuffle of the line computation; the
    count is explicit because AQE would coalesce it by bytes although the run
    detection is CPU-bound.
    """
    pairs = _pairs(prep, ids)
    n = work_partitions(prep.sparkSession)
    return pairs.repartition(n, *ids) if ids else pairs.repartition(n)


def _measures(kind: str, prefix: str):
    is_kind = F.col("kind") == kind
    long_line = is_kind & (F.col("length") >= MIN_LINE)
    c = F.col("count").cast("double")
    length = F.col("length").cast("double")
    return [
        F.sum(F.when(long_line, length * c)).alias(f"{prefix}_long_points"),
        F.sum(F.when(is_kind, length * c)).alias(f"{prefix}_points"),
        F.sum(F.when(long_line, c)).alias(f"{prefix}_long_lines"),
        F.sum(F.when(long_line, c * F.log(c))).alias(f"{prefix}_clogc"),
        F.max(F.when(is_kind, F.col("length"))).alias(f"{prefix}_longest"),
    ]


def _entropy(prefix: str) -> Column:
    total = F.col(f"{prefix}_long_lines")
    return F.when(total > 0, F.log(total) - F.col(f"{prefix}_clogc") / total).otherwise(F.lit(0.0))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def rqa_features(
    df: DataFrame,
    embedding_dimension: int = 2,
    time_delay: int = 1,
    radius: float | None = None,
    signal: str = "signal",
    id_cols: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
    method: str = "arrow",
) -> DataFrame:
    """The thirteen recurrence measures per window; unusable windows keep a row of NULLs.

    ``method`` picks the plan: ``"arrow"`` measures each window's recurrence matrix with NumPy in
    Arrow batches inside the stage that holds the window (no shuffle, one row
    per window throughout); ``"join"`` builds the pair table relationally and
    shuffles it by window. Both give the same measures.
    """
    _check(embedding_dimension, time_delay)
    ids = _ids(df, id_cols, signal)
    wanted = list(columns) if columns is not None else RQA_COLUMNS
    if method == "arrow":
        return _arrow_measures(df, ids, signal, embedding_dimension, time_delay, radius, wanted)
    if method != "join":
        raise ValueError("method must be 'arrow' or 'join'")
    prep = materialize(_prepared(df, ids, signal, embedding_dimension, time_delay, radius, keep_all=True))
    pairs = _recurrent_pairs(prep, ids)
    hist = _partial_lines(pairs, ids)
    agg = hist.groupBy(*ids).agg(
        *_measures("diagonal", "d"), *_measures("vertical", "v"), *_measures("white_vertical", "w")
    )
    used = pairs.groupBy(*ids).agg(F.countDistinct("j").alias("_cols"))
    stats = join_null_safe(prep.select(*ids, "_ok", "M"), join_null_safe(agg, used, ids, "full"), ids, "left")
    m = F.col("M")
    md = m.cast("double")
    # White runs of columns that never recur: e runs of length M each.
    e = (m - F.coalesce(F.col("_cols"), F.lit(0))).cast("double")
    has_e = e > 0
    long_e = has_e & (m >= MIN_LINE)
    zero = F.lit(0.0)
    w_long_points = F.coalesce(F.col("w_long_points"), zero) + F.when(long_e, e * md).otherwise(zero)
    w_long_lines = F.coalesce(F.col("w_long_lines"), zero) + F.when(long_e, e).otherwise(zero)
    w_clogc = F.coalesce(F.col("w_clogc"), zero) + F.when(long_e, e * F.log(e)).otherwise(zero)
    w_longest = F.greatest(F.coalesce(F.col("w_longest"), F.lit(0)), F.when(has_e, m).otherwise(F.lit(0)))
    stats = (
        stats.withColumn("w_long_points", w_long_points)
        .withColumn("w_long_lines", w_long_lines)
        .withColumn("w_clogc", w_clogc)
        .withColumn("w_longest", w_longest)
    )
    rate = F.coalesce(F.col("v_points"), zero) / (md * md)
    longest = {p: F.coalesce(F.col(f"{p}_longest"), F.lit(0)).cast("long") for p in ("d", "v", "w")}
    measures = {
        "RecurrenceRate": rate,
        "Determinism": _ratio(F.coalesce(F.col("d_long_points"), zero), F.col("d_points")),
        "AverageDiagonalLineLength": _ratio(F.col("d_long_points"), F.col("d_long_lines")),
        "LongestDiagonalLineLength": longest["d"],
        "Divergence": _ratio(F.lit(1.0), longest["d"].cast("double")),
        "EntropyDiagonalLines": _entropy("d"),
        "Laminarity": _ratio(F.coalesce(F.col("v_long_points"), zero), F.col("v_points")),
        "TrappingTime": _ratio(F.col("v_long_points"), F.col("v_long_lines")),
        "LongestVerticalLineLength": longest["v"],
        "EntropyVerticalLines": _entropy("v"),
        "AverageWhiteVerticalLineLength": _ratio(F.col("w_long_points"), F.col("w_long_lines")),
        "LongestWhiteVerticalLineLength": longest["w"],
        "EntropyWhiteVerticalLines": _entropy("w"),
    }
    return stats.select(*ids, *[F.when(F.col("_ok"), measures[c]).alias(c) for c in wanted])


def _arrow_measures(df, ids, signal, embedding_dimension, time_delay, radius, wanted):
    """Per-window NumPy measures in the tasks that hold the windows."""
    from signalframe.functions import rqa_arrow

    staged = df.select(*ids, signal).select(
        *ids, rqa_arrow.rqa_struct(F.col(signal), embedding_dimension, time_delay, radius).alias("_m")
    )
    return staged.select(*ids, *[F.col(f"_m.{c}").alias(c) for c in wanted])
