"""Language labels: held-out accuracy, spans of mixed texts, and paths against all possible ones. Languages and texts are invented."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from signalframe.llm import languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ern", "ung", "ö"], "cc": ["ка", "ло", "ми", "ту"]}


def sentence(lang: str, rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(5)
    rows = [(i, sentence(lang, rng, rng.randint(2, 60)), lang, "x") for i in range(900) for lang in [rng.choice(list(SYLLABLES))]]
    return spark.createDataFrame([*rows, (None, None, "aa", "x"), (1, "no label", None, "x")], "doc_id long, text string, lang string, score string").repartition(4)


@pytest.fixture(scope="module")
def model(labelled):
    return languages.language_model(labelled.where("doc_id % 4 != 2 OR doc_id IS NULL"))


def test_held_out_texts_get_their_language(labelled, model):
    found = languages.labelled_languages(labelled, model).join(labelled.drop("score"), "doc_id").where("doc_id % 4 = 2").collect()
    assert len(found) == 225
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 0.99 * len(found)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_spans_of_a_mixed_text(spark, model):
    rng = random.Random(6)
    parts = [sentence(lang, rng, 30) for lang in ("aa", "cc", "bb")]
    text = " 1 ".join(parts)
    (row,) = languages.labelled_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).collect()
    assert [s["lang"] for s in row["spans"]] == ["aa", "cc", "bb"]
    starts = [text.index(p) for p in parts]
    assert all(abs(s["start"] - at) <= 12 for s, at in zip(row["spans"], starts))


def test_texts_without_letters_are_unknown(spark, model):
    rows = [(1, None), (2, ""), (3, "12 .. 5"), (None, "\0"), (5, "x"), (6, "word " * 200_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in languages.labelled_languages(table, model).collect()}
    assert len(found) == 6 and all(found[i] == ("und", 0.0) for i in (1, 2, 3, None))
    assert found[5][0] != "und" and found[6][0] != "und"
    none = languages.language_model(table.selectExpr("text", "CAST(NULL AS string) AS lang"))
    assert {r["lang_pred"] for r in languages.labelled_languages(table, none).collect()} == {"und"}
    assert languages.labelled_languages(table.limit(0), model).count() == 0


def test_paths_are_the_best_of_all():
    rng = np.random.default_rng(1)
    counts = np.array([3, 0, 6, 1, 5, 6])
    scores = rng.normal(0, 2, (counts.sum(), 3)).astype(np.float32)

    def worth(own: np.ndarray, path: tuple) -> float:
        return sum(own[i, k] for i, k in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))

    labels, first = languages.best_paths(scores, counts, 1.5), 0
    for n in counts:
        own = scores[first : first + n]
        best = max((worth(own, p) for p in product(range(3), repeat=int(n))), default=0)
        assert worth(own, tuple(labels[first : first + n])) == pytest.approx(best, abs=1e-4)
        first += n
