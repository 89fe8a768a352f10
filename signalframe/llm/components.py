"""Connected components of a distributed list of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.tables import stored
from signalframe.operators.broadcast import broadcast_if_small


def renamed(df: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """``df`` with the values of ``column`` that ``names`` (``id``, ``label``) holds replaced by their labels."""
    to = names.select(F.col("id").alias(column), F.col("label").alias("_to"))
    return df.join(to, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to")


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``label``, the smallest id of its component, for every end of the links (``a``, ``b``).

    Every step hooks each id to its smallest neighbour, follows that neighbour's own hook and goes on
    with the links between the hooked ids, so chains halve. Hubs are summed before they are moved.
    """
    links = stored(_ordered(links), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.col("id").alias("label"))
    while not links.isEmpty():
        hooks = stored(links.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("label")), "hooks")
        hooks = broadcast_if_small(stored(renamed(hooks, "label", broadcast_if_small(hooks)), "hooks"))
        labels = renamed(labels, "label", hooks)
        links = stored(_ordered(renamed(renamed(links, "a", hooks), "b", hooks)), "links")
    return stored(labels, "labels")
