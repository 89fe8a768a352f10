"""Mixing the sources of a corpus to target weights by entropy balancing.

Every source gets a target number of words. Documents get repetition rates of
the form ``exp(a + b * length)`` with ``a`` and ``b`` of their source: among all rates that
meet the source's constraints these are nearest to taking each document once, in
relative entropy. The constraints are the source's target of words and, so that
hitting it favours neither short nor long documents, its mean document length. Equal
rates within a source meet both, so ``b`` is 0 in the solution.
The dual problem is convex and smooth; Newton's method solves it for all sources at
once, with gradients and Hessians summed by Spark.

Rates become whole copies source by source, from the longest document to the
shortest, each rounding making up for those before it.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.tables import HELD, ROW, held_rows, opened, stored, with_row
from signalframe.sources.tables import read_table

#: No document is taken more often than this.
MAX_COPIES = 3
#: Documents rounded together; a source has as many groups as it needs.
GROUP = 2_000
#: Newton steps end when every source is within this share of its target.
TOLERANCE = 1e-9
MAX_STEPS = 60


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (1, 2, 3), most: float = MAX_COPIES) -> dict[str | None, float]:
    """Target words of each source: all words, shared by weight, with no source above ``most`` times its own.

    Sources in code point order, NULL last, take ``weights`` in turn. What a source at its bound
    cannot take is shared by weight among the others, until none is above.
    """
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    bound = {s: most * sizes[s] for s in names}
    targets = dict.fromkeys(names, 0.0)
    rest, left = float(sum(sizes.values())), [s for s in names if sizes[s] > 0]
    while left:
        share = rest / sum(weight[s] for s in left)
        full = [s for s in left if share * weight[s] >= bound[s]]
        for s in full or left:
            targets[s] = float(bound[s]) if full else share * weight[s]
        if not full:
            break
        rest -= sum(bound[s] for s in full)
        left = [s for s in left if s not in full]
    return targets


def balanced_rates(lengths: DataFrame, totals: dict, targets: dict) -> dict:
    """Parameters ``(a, b)`` of each source's rates ``exp(a + b * size / mean size)``.

    ``lengths`` has one row for each source and document size, with the number ``n`` of such documents;
    ``totals`` gives each source's documents and words. The driver holds two parameters a source.
    """
    spark = lengths.sparkSession
    open_ = {s: (0.0, 0.0) for s, t in targets.items() if t > 0}
    solved = {}
    for _ in range(MAX_STEPS):
        if not open_:
            break
        rows = [(s, a, b, totals[s][1] / totals[s][0]) for s, (a, b) in open_.items()]
        now = F.broadcast(spark.createDataFrame(rows, "name string, a double, b double, mean double"))  # one row a source
        x = F.col("size") / F.col("mean")
        rate = F.col("n") * F.exp(F.col("a") + F.col("b") * x)
        sums = (
            lengths.join(now, F.col("source").eqNullSafe(F.col("name")))
            .groupBy("name")
            .agg(F.sum(rate).alias("m0"), F.sum(rate * x).alias("m1"), F.sum(rate * x * x).alias("m2"))
        )
        for s, m0, m1, m2 in sums.collect():
            want = targets[s] / totals[s][1] * totals[s][0]  # both moments: documents, and words over the mean size
            g0, g1 = m0 - want, m1 - want
            if max(abs(g0), abs(g1)) <= TOLERANCE * want:
                solved[s] = open_.pop(s)
                continue
            det = m0 * m2 - m1 * m1
            if det > 1e-12 * m0 * m2:
                da, db = (m2 * g0 - m1 * g1) / det, (m0 * g1 - m1 * g0) / det
            else:  # all documents are equally long: one parameter is enough
                da, db = g0 / m0, 0.0
            damp = min(1.0, 2.0 / max(abs(da), abs(db), 1e-300))
            open_[s] = (open_[s][0] - damp * da, open_[s][1] - damp * db)
    return solved | open_


def _rounded(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for one group of documents of a source, longest first."""
    group = group.sort_values(["size", "doc_id", ROW], ascending=[False, True, True], kind="stable")
    copies, due = [], 0.0
    for size, rate in zip(group["size"].tolist(), group["rate"].tolist()):
        due += rate * size
        n = min(MAX_COPIES, max(0, math.floor(due / size + 0.5))) if size else 0
        due -= n * size
        copies.append(n)
    return group.assign(copies=copies)[[ROW, "doc_id", "size", "source_size", "target", "copies"]]


def mixed(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """How often the mix takes each document.

    Returns for every input row its row number, ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its source, in
    words), ``copies`` and ``taken`` (words). A source's taken words miss its target by less than a short document for
    every ``GROUP`` of its documents. NULL is a source like others; documents without words are never taken. Repeated
    rows count as documents of their own. Runs over the same rows agree, however these are read. Other columns are ignored.
    """
    return row_copies(with_row(documents, "doc_id", "text", "source"), weights)


def row_copies(source: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """``mixed`` for numbered rows (``_row``, ``doc_id``, ``text``, ``source``), which are read once."""
    ids = dict(source.dtypes)["doc_id"]
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    sizes = stored(source.select(ROW, "doc_id", "source", words.cast("long").alias("size")), "document-sizes")
    lengths = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "source-lengths")
    # One row a source. Sources without any words have their place in the order of weights too.
    found = sizes.groupBy("source").agg(F.count_if(F.col("size") > 0).alias("n"), F.sum("size").alias("words")).collect()
    targets = source_targets({r["source"]: r["words"] for r in found}, weights)
    totals = {r["source"]: (r["n"], r["words"]) for r in found if r["words"]}
    rates = balanced_rates(lengths, totals, targets)
    rows = [(s, totals[s][1], targets[s], *rates.get(s, (-math.inf, 0.0)), totals[s][1] / totals[s][0], -(-totals[s][0] // GROUP)) for s in totals]
    schema = "name string, source_size long, target double, a double, b double, mean double, groups long"
    plan = F.broadcast(sizes.sparkSession.createDataFrame(rows, schema))  # one row a source
    rated = sizes.join(plan, F.col("source").eqNullSafe(F.col("name")), "left").select(
        ROW, "doc_id", "source", "size",
        F.coalesce("source_size", F.lit(0).cast("long")).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        # Rounded, since sums in another order differ in their last digits; groups and ranks don't depend on row numbers.
        F.round(F.coalesce(F.exp(F.col("a") + F.col("b") * F.col("size") / F.col("mean")), F.lit(0.0)), 9).alias("rate"),
        F.pmod(F.xxhash64("doc_id", "size"), F.coalesce("groups", F.lit(1).cast("long"))).alias("part"),
    )
    copies = rated.groupBy("source", "part").applyInPandas(
        _rounded, f"{ROW} long, doc_id {ids}, size long, source_size long, target double, copies int"
    )
    return copies.withColumn("taken", F.col("copies") * F.col("size"))


def mix_documents(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """``documents`` as the mix takes them: each row as often as it has copies, or not at all."""
    rows = held_rows(documents)
    copies = row_copies(opened(rows, "doc_id", "text", "source"), weights).where("copies > 0").select(ROW, "copies")
    repeated = rows.join(copies, ROW).select(HELD, F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(f"{HELD}.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with sources weighted 1, 2, 3 in turn."""
    found = mixed(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", "taken", "copies")
