"""Results must not depend on how many cores read a table at which moment; all texts are invented."""

from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import pytest

from signalframe.llm import exact, lines, mixing, near, quality, repeats, tables, warc

SCHEMA = "doc_id long, text string, lang string, source string, _row string, copies int, _held string"


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    """Copies and near copies over seven files, with columns named like those the operators use themselves."""
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(900)]
    rows = []
    for i in range(350):
        if rows and i % 5 < 2:
            words = rows[rng.randrange(len(rows))][1].split()
            if i % 5:
                words[rng.randrange(len(words))] = "changed"
        else:
            words = rng.choices(vocabulary, k=rng.randint(40, 120))
        rows.append((i, " ".join(words), "en", f"s{i % 2}", f"own {i}", i, "x"))
    path = str(tmp_path_factory.mktemp("rows") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(path)
    return spark.read.schema(SCHEMA).parquet(path)


@pytest.fixture
def changing_cores(spark, monkeypatch):
    """From now on files are cut for another number of cores after every stored table."""
    cores, plain = cycle((1, 16, 3, 7)), tables.fresh_dir
    key = "spark.sql.leafNodeDefaultParallelism"

    def fresh(session, name):
        session.conf.set(key, str(next(cores)))
        return plain(session, name)

    def start():
        monkeypatch.setattr(tables, "fresh_dir", fresh)

    yield start
    spark.conf.unset(key)


def pages(documents):
    return documents.selectExpr("doc_id DIV 2 AS page_id", "'http://example.com' AS url", "text AS html")


def archive(documents, folder):
    return warc.archive_records(warc.archived(pages(documents), folder), folder)


OPERATORS = {
    "exact": lambda d, _: exact.exact_duplicates(d).drop("_row"),
    "exact rows": lambda d, _: exact.drop_exact_duplicates(d),
    "lines": lambda d, _: lines.without_repeated_lines(d),
    "near": lambda d, _: near.near_duplicates(d).drop("_row"),
    "near rows": lambda d, _: near.drop_near_duplicates(d),
    "mix": lambda d, _: mixing.mixed(d).drop("_row"),
    "mixed rows": lambda d, _: mixing.mix_documents(d),
    "quality rows": lambda d, _: quality.drop_low_quality(d, d.selectExpr("doc_id", "1 AS quality")),
    "repeats": lambda d, _: repeats.without_repeated_passages(d),
    "archive": archive,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_equal_while_the_number_of_cores_changes(documents, changing_cores, tmp_path, name):
    expected = Counter(OPERATORS[name](documents, str(tmp_path / "a")).collect())
    changing_cores()
    assert Counter(OPERATORS[name](documents, str(tmp_path / "b")).collect()) == expected


@pytest.mark.parametrize("name", [n for n in OPERATORS if n.endswith("rows")])
def test_columns_keep_their_values_whatever_their_names(documents, tmp_path, name):
    found = OPERATORS[name](documents, str(tmp_path))
    assert found.columns == documents.columns
    assert {(r["_row"], r["copies"], r["_held"]) for r in found.collect()} <= {(f"own {i}", i, "x") for i in range(350)}
