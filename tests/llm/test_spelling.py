"""Spelling variants against a comparison of all pairs; all words are invented."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from signalframe.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts: list[str | None]) -> set[tuple]:
    counts: Counter[str] = Counter()
    for text in texts:
        run = ""
        for letter in (text or "") + " ":
            if "a" <= letter <= "z" or "A" <= letter <= "Z" or "À" <= letter <= "ÿ":
                run += letter.lower() if letter < "a" else letter
            else:
                counts[run] += len(run) >= 7
                run = ""
    counts = Counter({w: n for w, n in counts.items() if n >= 2})
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in form.items() if counts[f] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def variants(word: str, rng: random.Random, letters: str) -> str:
    at = rng.randrange(len(word) + 1)
    return rng.choice((word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at:], word[:at] + rng.choice(letters) + word[at + 1 :]))


@pytest.fixture
def texts() -> list[str | None]:
    """Words of few letters, so that grams repeat within words, with chains of variants, capitals and accents."""
    rng = random.Random(11)
    found: list[str | None] = [None, "", "short words only", "aaaaaaa aaaaaaaa aaaaaaa-aaaaaaaa aaaaaaaaa,aaaaaaaaa", "ÉCOLEÉCOLE école×école ÉCOLEÉCOLE"]
    for letters in ("ab", "abcé", "abcdefghijklm"):
        for _ in range(25):
            word = "".join(rng.choices(letters, k=rng.randint(7, 14)))
            second = variants(word, rng, letters)
            found += [f"{word} " * 220, f"{second.upper()}, " * 21, f"{variants(second, rng, letters)}. " * 2, f"{variants(word, rng, letters)} " * 3]
    return found


@pytest.mark.parametrize("frequent", [spelling.FREQUENT, 1])
def test_variants_equal_a_comparison_of_all_words(spark, texts, monkeypatch, frequent):
    """With a low limit nearly every gram is frequent and so as long as it can be."""
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = spelling.spelling_variants(documents)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == expected(texts) and len(rows) == len(set(rows))
    assert any(form and root != form for _, form, root, *_ in rows)


def test_an_untouched_gram_is_always_looked_up():
    """Whatever the edit and whichever grams are frequent, two words one edit apart share a looked-up gram in line."""
    rng = random.Random(3)
    for _ in range(4000):
        letters = rng.choice(("ab", "abcd", "abcdefgh"))
        word = "".join(rng.choices(letters, k=rng.randint(7, 12)))
        other = variants(word, rng, letters)
        if len(other) < 7 or other == word:
            continue
        grams = [w[i : i + q] for w in (f"^{word}$", f"^{other}$") for q in (3, 4, 5) for i in range(len(w) - q + 1)]
        frequent = {g: rng.randint(51, 99) for g in rng.sample(grams, rng.randint(0, len(grams)))}
        short, long = sorted((word, other), key=len)
        a, b = ({*spelling.looked_up(spelling.word_grams(w, frequent), frequent)} for w in (short, long))
        assert a & (b | {(g, at - 1) for g, at in b if len(short) < len(long)}), (word, other, frequent)


def test_frequent_grams_are_those_of_many_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FREQUENT", 2)
    words = ["running", "runners", "ringing", "singing", "singers"]
    counts = Counter(f"^{w}$"[i : i + q] for w in words for q in (3, 4, 5) for i in range(len(w) + 3 - q))
    found = spelling.frequent_grams(spark.createDataFrame([(w, 2) for w in words], "word string, n long"))
    assert found == {g: n for g, n in counts.items() if n > 2} and "ing" in found


def test_an_empty_table_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
