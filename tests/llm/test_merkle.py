"""Proofs against a tree built in plain Python; all rows are invented."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from signalframe.llm.merkle import WIDTH, folded, proven, record_digest, siblings

SCHEMA = "id long, source string, place string, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(digests: list[str]) -> list[list[str]]:
    found = [digests]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i : i + WIDTH])) for i in range(0, len(found[-1]), WIDTH)])
    return found


def expected(rows: list[tuple]) -> list[tuple]:
    """``id``, leaf, subroot, root and joined siblings of every row."""

    def leaf(row: tuple) -> str:
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:2] + row[3:]))

    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [levels([digest for *_, digest in sorted(groups[s])]) for s in names]
    top, out = levels([t[-1][0] for t in trees]), []
    for number, (name, tree) in enumerate(zip(names, trees)):
        for at, (known, i, digest) in enumerate(sorted(groups[name])):
            others = ""
            for part, pos in ((tree, at), (top, number)):
                for nodes in part[:-1]:
                    first = pos - pos % WIDTH
                    others += "".join(nodes[first:pos] + nodes[pos + 1 : first + WIDTH])
                    pos //= WIDTH
            out.append((i if known else None, digest, tree[-1][0], top[-1][0], others))
    return sorted(out, key=str)


CASES = {
    "one row": [(1, "a", "x", "text")],
    "one group": [(i, "a", "x", f"t{i}") for i in range(17)],
    "groups of every shape": [(i, s, "x", f"t{i}é") for s, n in (("a", 300), ("b", 1), (None, 16), ("é", 17), ("Z", 2)) for i in range(n)],
    "many groups": [(i, f"s{i}", None, None) for i in range(40)],
    "repeated rows and missing ids": [(None, "a", "x", "t")] * 20 + [(3, "a", "x", "t")] * 2 + [(None, None, None, None)],
}


@pytest.mark.parametrize("name", CASES)
def test_proofs_equal_those_of_a_plain_tree(spark, name):
    rows = spark.createDataFrame(CASES[name], SCHEMA).repartition(3)
    # ``place`` is a column that the result adds, so it stays outside.
    found = proven(rows.select("id", "source", record_digest("id", "source", "text").alias("leaf")), "source", ["id"])
    checked = found.select("id", "leaf", "subroot", "root", siblings(F.col("place"), F.col("path")).alias("others"), folded(F.col("leaf"), F.col("place"), F.col("path")).alias("back"))
    got = checked.collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == expected(CASES[name])
    assert all(r["back"] == r["root"] for r in got)


def test_an_altered_row_does_not_verify(spark):
    rows = spark.createDataFrame(CASES["groups of every shape"], SCHEMA)
    present = F.when(F.col("id") % 7 == 0, F.lit("altered")).otherwise(F.col("text"))
    leaves = rows.select("id", "source", record_digest("id", "source", "text").alias("leaf"), record_digest("id", "source", present).alias("now"))
    found = proven(leaves, "source", ["id"])
    verified = found.select("id", (folded(F.col("now"), F.col("place"), F.col("path")) == F.col("root")).alias("ok")).collect()
    assert len(verified) == 336 and all(r["ok"] == (r["id"] % 7 != 0) for r in verified)


def test_an_empty_table_has_no_proofs(spark):
    rows = spark.createDataFrame([], "id long, source string, leaf string")
    assert proven(rows, "source", ["id"]).count() == 0
