"""The corpus pipeline, stage by stage, on a small invented corpus."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from signalframe.session import job_dir


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good texts with exact copies and near copies, and short and repetitive ones."""
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(2000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 400))) for _ in range(120)]
    texts += [t.upper() for t in texts[:20]] + [f"{t} end" for t in texts[20:40]] + ["too short", "again and " * 50, "", None]
    folder = tmp_path_factory.mktemp("corpus")
    documents = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality long, toxic long").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_every_stage_does_its_work(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = {}
    docs = documents
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        found[name] = docs.collect()
        if name != "packing":
            assert docs.columns == documents.columns
    assert {r["doc_id"] for r in found["quality rules"]} == set(range(160))
    assert {r["doc_id"] for r in found["exact deduplication"]} == set(range(20, 160))
    near = {r["doc_id"] for r in found["near deduplication"]}
    assert near == {*range(20, 140)}
    size = {r["doc_id"]: len((r["text"] or "").split()) for r in documents.collect()}
    words = Counter()
    for r in found["source mix"]:
        words[r["source"]] += size[r["doc_id"]]
    total = sum(size[i] for i in near)
    for weight, source in enumerate(("s0", "s1", "s2"), 1):
        assert words[source] == pytest.approx(total * weight / 6, abs=400)
    taken = Counter(r["doc_id"] for r in found["source mix"])
    assert Counter(r["doc_id"] for r in found["packing"] if r["piece"] == 0) == taken


def test_a_run_leaves_its_result_only(spark, folder):
    def tables() -> set[str]:
        root = job_dir(spark, "").removeprefix("file:")
        return {f"{name}/{run}" for name in os.listdir(root) for run in os.listdir(f"{root}/{name}")} if os.path.isdir(root) else set()

    before = tables()
    result = corpus_pipeline.run(spark, folder)
    assert result.count() > 0
    assert [name.split("/")[0] for name in tables() - before] == ["packing"]
