"""A Merkle manifest of a table: one digest for the whole, and for every row a proof that it belongs to it.

Rows are hashed to leaves. The leaves of a group (for documents, their source) stand in order, and every
``WIDTH`` consecutive ones are hashed to one node, level by level, until one is left; the nodes left of all groups are
joined in the same way. A row is proven by the other nodes of each run on its way to the root.

Proofs are put together by pointer jumping. Each run first holds its own nodes and a pointer to the run above.
Joining the runs with themselves appends to each the segment of the run it points to, and takes over that one's pointer,
so segments double until all reach the root: a few joins, however many rows there are. Runs are a sixteenth of
the rows, and upper ones rarer still; the rows themselves join the finished segments once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.llm.tables import stored
from signalframe.operators.broadcast import broadcast_if_small
from signalframe.operators.positions import ranged_positions

#: Nodes hashed to one of the next level.
WIDTH = 16
#: Characters of a digest in hexadecimal.
DIGEST = 64
#: Runs of upper levels that are sent to all tasks, at most; a segment takes 1 to 10 KB.
BROADCAST_RUNS = 4_000


def record_digest(*fields: str | Column) -> Column:
    """SHA-256 of some fields: each its length in bytes, a colon and its value as text, or ``-`` if NULL."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _runs(nodes: DataFrame, level: int) -> DataFrame:
    """Runs of ``nodes`` (``tree``, ``pos``, ``rows`` of the tree, ``digest``); a tree's only node passes its digest on, without ``nodes``."""
    members = F.sort_array(F.collect_list(F.struct("pos", "digest")))
    joined = F.array_join(F.transform(members, lambda x: x["digest"]), "")
    runs = nodes.groupBy("tree", F.expr(f"pos DIV {WIDTH}").alias("pos")).agg(joined.alias("nodes"), F.max("rows").alias("rows"))
    several = F.col("rows") > 1
    return runs.select(
        "tree", F.lit(level).alias("level"), "pos",
        F.ceil(F.col("rows") / WIDTH).alias("rows"),
        F.when(several, F.sha2("nodes", 256)).otherwise(F.col("nodes")).alias("digest"),
        F.when(several, F.col("nodes")).alias("nodes"),
    )


def _levels(nodes: DataFrame) -> tuple[DataFrame, int]:
    """All runs above ``nodes``, and their number of levels."""
    rows, level, found = nodes.agg(F.max("rows")).first()[0] or 0, 1, stored(_runs(nodes, 1), "tree-runs")
    last = found
    while (rows := -(-rows // WIDTH)) > 1:
        level += 1
        last = stored(_runs(last.where("rows > 1"), level), "tree-runs")
        found = found.unionByName(last)
    return found, level


def _segments(runs: DataFrame, levels: int) -> DataFrame:
    """``id`` and ``path`` of every run: itself and all runs above it, up to the root."""
    reach, segments = 1, runs.select("id", "up", F.array(F.struct("nodes", "digest", "place", "group_root")).alias("path"))
    while reach < levels:
        # Only runs so far up can be pointed to.
        upper = segments.where(F.col("id.tree.top") | (F.col("id.level") > reach))
        above = broadcast_if_small(upper.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest")), BROADCAST_RUNS)
        path = F.concat("path", F.coalesce("rest", F.array().cast(segments.schema["path"].dataType)))
        segments = stored(segments.join(above, "up", "left").select("id", F.col("next").alias("up"), path.alias("path")), "tree-segments")
        reach *= 2
    return segments.select("id", "path")


def proven(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """``rows`` with their place in the tree over the digests in ``leaf``: adds ``place``, ``path``, ``subroot`` and ``root``.

    Groups are ordered by value, NULL first; rows within a group by ``order`` and then by ``leaf``, so equal rows are
    interchangeable. ``path`` lists the runs on the way to the root, for ``folded`` and ``siblings``. Other columns stay;
    their names must differ from the added ones. An empty table gives an empty result.
    """
    held = rows.select(F.struct("*").alias("held"), F.struct(F.lit(False).alias("top"), F.col(group).alias("group")).alias("tree"), *[F.col(c).alias(f"by{i}") for i, c in enumerate([*order, leaf])])
    leaves = stored(ranged_positions(held, ["tree"], [f"by{i}" for i in range(len(order) + 1)]).select("held", "tree", "pos", F.col("series_rows").alias("rows")), "tree-leaves")
    lower, depth = _levels(leaves.select("tree", "pos", "rows", F.col("held")[leaf].alias("digest")))

    # The groups' last runs are the leaves of the top tree.
    none = F.lit(None).cast(rows.schema[group].dataType)
    roots = ranged_positions(lower.where("rows = 1").select("tree", "digest"), [], ["tree"])
    roots = stored(roots.select("tree", "digest", "pos", F.col("series_rows").alias("rows")), "group-roots")
    top = F.struct(F.lit(True).alias("top"), none.alias("group"))
    upper, height = _levels(roots.select(top.alias("tree"), "pos", "rows", "digest"))

    def pointer(tree: Column, level: Column, pos: Column) -> Column:
        return F.struct(tree.alias("tree"), level.cast("int").alias("level"), F.floor(pos / WIDTH).cast("long").alias("pos"))

    own = F.struct("tree", "level", "pos")
    among = (F.col("pos") % WIDTH).cast("int").alias("place")
    columns = ["digest", "nodes"]
    inner = lower.unionByName(upper).where("rows > 1").select(
        own.alias("id"), pointer(F.col("tree"), F.col("level") + 1, F.col("pos")).alias("up"), among, F.lit(False).alias("group_root"), *columns
    )
    ends = lower.where("rows = 1").join(roots.select("tree", F.col("pos").alias("_pos")), "tree").select(
        own.alias("id"), pointer(top, F.lit(1), F.col("_pos")).alias("up"), (F.col("_pos") % WIDTH).cast("int").alias("place"), F.lit(True).alias("group_root"), *columns
    )
    root = upper.where("rows = 1").select(
        own.alias("id"), F.lit(None).cast(inner.schema["up"].dataType).alias("up"), among, F.lit(False).alias("group_root"), *columns
    )
    segments = _segments(inner.unionByName(ends).unionByName(root), depth + height)
    joined = leaves.withColumn("id", pointer(F.col("tree"), F.lit(1), F.col("pos"))).join(broadcast_if_small(segments, BROADCAST_RUNS), "id")
    return joined.select(
        "held.*",
        among,
        "path",
        F.filter("path", lambda run: run["group_root"])[0]["digest"].alias("subroot"),
        F.element_at("path", -1)["digest"].alias("root"),
    )


def _others(run: Column, place: Column) -> tuple[Column, Column]:
    """The nodes of a run before and after ``place``."""
    return run["nodes"].substr(F.lit(1), place * DIGEST), run["nodes"].substr(place * DIGEST + DIGEST + 1, F.lit(WIDTH * DIGEST))


def folded(leaf: Column, place: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its proof; it equals the tree's root only for the leaf that was proven."""

    def step(below: Column, run: Column) -> Column:
        before, after = _others(run, below["place"])
        digest = F.when(run["nodes"].isNull(), below["digest"]).otherwise(F.sha2(F.concat(before, below["digest"], after), 256))
        return F.struct(digest.alias("digest"), run["place"].alias("place"))

    return F.aggregate(path, F.struct(leaf.alias("digest"), place.alias("place")), step, lambda end: end["digest"])


def siblings(place: Column, path: Column) -> Column:
    """The digests that prove a leaf, joined: the other nodes of each run from the leaf to the root, left to right."""

    def step(below: Column, run: Column) -> Column:
        others = F.coalesce(F.concat(*_others(run, below["place"])), F.lit(""))
        return F.struct(F.concat(below["digests"], others).alias("digests"), run["place"].alias("place"))

    return F.aggregate(path, F.struct(F.lit("").alias("digests"), place.alias("place")), step, lambda end: end["digests"])
