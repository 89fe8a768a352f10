"""Document operators against brute-force versions on small tables made here; all texts are invented."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from signalframe.llm import exact, lines, mixing, near, pii, quality, repeats
from tests.conftest import data_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, _row string, label int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def texts() -> list[str | None]:
    """Copies, near copies, shared passages, repeated words, odd white space, empty and NULL texts."""
    rng = random.Random(4)
    vocabulary = [f"w{i}é" for i in range(400)]
    originals = [" ".join(rng.choices(vocabulary, k=rng.randint(40, 300))) for _ in range(12)]
    found: list[str | None] = list(originals)
    for text in originals[:6]:
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        found += [text, text.upper(), " ".join(words), "own start " + " ".join(words[:45]) + " own end"]
    return found + [None, "", " \n\t", "a", "a", "a " * 200, "b " * 35, "b " * 34, "x y z\x0bq\r\n", "l1\nl2\nl3\nother", "m\nl1\n\nl2 \nl3", "long " * 30000]


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    """The texts with clashing and NULL columns, one repeated row and one row without an id."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "x", i) for i, t in enumerate(texts())]
    path = str(tmp_path_factory.mktemp("documents") / "documents.parquet")
    spark.createDataFrame([*rows, rows[3], (None, "no id here", None, None, None, None)], SCHEMA).coalesce(3).write.parquet(path)
    return spark.read.schema(SCHEMA).parquet(path)


@pytest.fixture(scope="module")
def rows(documents):
    return [(r["doc_id"], r["text"] or "") for r in documents.collect()]


OPERATORS = {
    "exact": exact.exact_duplicates,
    "lines": lines.without_repeated_lines,
    "mixing": mixing.mixed,
    "near": near.near_duplicates,
    "pii": pii.personal_data_spans,
    "repeats": repeats.without_repeated_passages,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(spark, documents, name):
    assert OPERATORS[name](documents.where("doc_id < -1")).count() == 0


def test_exact_groups(documents, rows):
    lower = [t.encode().lower().decode() for _, t in rows]
    size, last = Counter(lower), {}
    for (i, _), t in zip(rows, lower):
        last[t] = max(last.get(t, -1), -1 if i is None else i)
    expected = Counter((i, None if last[t] < 0 else last[t], size[t], sha(t)) for (i, _), t in zip(rows, lower))
    found = exact.exact_duplicates(documents).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == expected
    assert Counter(r["text_sha256"] for r in found if r["kept"]) == Counter(set(map(sha, lower)))
    assert exact.drop_exact_duplicates(documents).columns == documents.columns
    assert exact.drop_exact_duplicates(documents).count() == len(size)


def test_repeated_passages(documents, rows):
    words = [t.encode().split() for _, t in rows]
    windows = Counter(tuple(w[k : k + 35]) for w in words for k in range(len(w) - 34))
    expected = Counter()
    for (i, _), w in zip(rows, words):
        gone = {p for k in range(len(w) - 34) if windows[tuple(w[k : k + 35])] > 1 for p in range(k, k + 35)}
        expected[i, len(w), len(gone), sha(b" ".join(x for p, x in enumerate(w) if p not in gone).decode())] += 1
    found = repeats.without_repeated_passages(documents).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_removed"], r["kept_sha256"]) for r in found) == expected


def test_near_classes_are_those_of_all_pairs(documents, rows):
    shingles = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in (WORDS.findall(t) for _, t in rows)]
    root = list(range(len(rows)))

    def find(x: int) -> int:
        return x if root[x] == x else find(root[x])

    for a, x in enumerate(shingles):
        for b, y in enumerate(shingles[:a]):
            if x and y and len(x & y) >= 0.8 * len(x | y):
                root[find(a)] = find(b)
    expected = Counter(Counter(map(find, range(len(rows)))).values())
    found = near.near_duplicates(documents).collect()
    assert len(found) == len(rows)
    kept = [r["class_size"] for r in found if r["kept"]]
    assert Counter(kept) == expected


@pytest.mark.parametrize("block_bytes", [near.BLOCK_BYTES, 20_000])
def test_a_large_family_of_near_copies_is_found_whole(spark, tmp_path, monkeypatch, block_bytes):
    """Members are similar to some others only, a few to a single one; small blocks spread a bucket over many tasks."""
    monkeypatch.setattr(near, "BLOCK_BYTES", block_bytes)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(200)]
    family = []
    for i in range(300):
        words = list(base)
        for at in rng.sample(range(200), rng.randint(1, 7)):
            words[at] = f"edit{i}"
        family.append(words)
    path = str(tmp_path / "family")
    spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(family)], "doc_id long, text string").coalesce(2).write.parquet(path)
    shingles = [{tuple(w[k : k + 5]) for k in range(196)} for w in family]
    label = list(range(len(family)))
    for i, a in enumerate(shingles):
        for j in range(i):
            if label[i] != label[j] and len(a & shingles[j]) >= 0.8 * len(a | shingles[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    assert 1 < len(set(label)) < len(family)
    found = near.near_duplicates(spark.read.parquet(path)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(label))


def test_pairs_at_the_least_similarity_are_found_among_less_similar_texts(spark, tmp_path):
    """Templates with 30 pairs each: 0.8 within a pair, less between pairs. At most one pair in 3,000 may share no bucket."""
    rng = random.Random(5)
    rows = []
    for template in range(100):
        used: set[tuple[int, ...]] = set()
        while len(used) < 60:
            places = rng.sample(range(2, 36), 4)
            halves = [tuple(sorted(places[:2])), tuple(sorted(places[2:]))]
            if used.isdisjoint(halves):
                used.update(halves)
                for half in halves:
                    words = [f"t{template}w{i}" for i in range(184)]
                    for at in (0, 1):
                        words[5 * at + 4] = f"pair{len(used)}"
                    for at in half:
                        words[5 * at + 4] = f"text{len(rows)}"
                    rows.append((len(rows), " ".join(words)))
    path = str(tmp_path / "templates")
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(4).write.parquet(path)
    found = {r["doc_id"]: r["class_id"] for r in near.near_duplicates(spark.read.parquet(path)).collect()}
    assert all(c in (i, i - i % 2) for i, c in found.items())
    assert sum(found[i] != found[i + 1] for i in range(0, len(rows), 2)) <= 1


def test_lines_that_stand_earlier_go(documents, rows):
    found = {r["doc_id"]: r for r in lines.without_repeated_lines(documents).collect()}
    first = next(i for i, t in rows if t == "l1\nl2\nl3\nother")
    later = next(i for i, t in rows if t.startswith("m\nl1"))
    assert found[first]["text"] == "l1\nl2\nl3\nother"
    assert (found[later]["text"], found[later]["n_removed"]) == ("m\n", 3)


def test_white_space_at_line_ends_does_not_matter(spark):
    rows = [(1, "one\ntwo\nthree"), (2, "one\r\n two\t\r\nthree \r\nfour"), (3, "one\ntwo\nfour")]
    found = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: "one\ntwo\nthree", 2: "four", 3: "one\ntwo\nfour"}


def test_quality_measures(spark, documents, rows):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    expected = Counter()
    for i, text in rows:
        w = WORDS.findall(text)
        windows = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        again = {p for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for p in range(k, k + 5)}
        inked = [line for line in text.split("\n") if WORDS.search(line)]
        failed = len(w) < 10 or 100 * len(again) > 20 * len(w)
        expected[i, len(w), sum(map(len, w)), len(inked) - len(set(inked)), len(again), failed, not failed] += 1
    found = quality.quality_verdicts(documents, labels).collect()
    columns = ("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert Counter(tuple(r[c] for c in columns) for r in found) == expected


def test_binomial_tail(spark):
    from math import comb

    from pyspark.sql import functions as F

    cases = [(0, 10), (3, 50), (7, 400), (400, 400)]
    df = spark.createDataFrame(cases, "k long, n long")
    for k, n, p in df.select("k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.02)).collect():
        assert p == pytest.approx(sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)))


def test_cutoffs_reject_junk_and_keep_held_out_good_documents(spark):
    """Half of the invented documents is labelled; the verdicts are judged on the other half."""
    rng = random.Random(1)
    rows = []
    for i in range(8000):
        words = [f"v{rng.randrange(9999)}" for _ in range(20)]
        if i % 8 == 0:
            words[::3] = ["###"] * 7
        rows.append((i, " ".join(words), "en"))
    path = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 8 != 0)) for i in range(4000)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.quality_verdicts(path, labels).where("kept AND doc_id >= 4000").collect()}
    assert kept == {i for i in range(4000, 8000) if i % 8}


def test_cutoffs_are_certified_by_language_for_all_rules_together(spark):
    """Few labels certify nothing; where two rules share the bad documents, both reject; a rule that hits good documents stops the steps."""
    rows = []
    for lang, n in (("aa", 600), ("bb", 100), ("cc", 600)):
        for i in range(n):
            words = ["w%d" % (7 * i + k) for k in range(40)]
            bad = i % 10 == 0
            if bad:
                words = [w + "###" for w in words] if i % 20 else ["W" * 9 + w[1:] for w in words]
            elif lang == "cc" and i % 10 == 1:
                words[:12] = [w + "#" for w in words[:12]]  # 0.3 symbols a word in good documents
            rows.append((len(rows), " ".join(words), lang, int(not bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    measures = quality.measured(table.selectExpr("*", "doc_id AS _row"))
    found = {(r["lang"], r["rule"]): r["cutoff"] for r in quality.certified_cutoffs(measures, table.select("doc_id", "quality")).collect()}
    assert {lang for lang, _ in found} == {"aa", "cc"}
    assert found["cc", "symbols_per_word"] >= 0.3
    kept = {r["doc_id"] for r in quality.quality_verdicts(table, table.select("doc_id", "quality")).where("kept").collect()}
    assert kept == {i for i, _, lang, good in rows if good or lang == "bb"}


def test_mix_meets_its_targets(spark):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    found = mixing.mixed(table).join(table.select("doc_id", "source"), "doc_id").collect()
    for source in {r["source"] for r in found}:
        own = [r for r in found if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
        assert all(r["taken"] <= 3 * r["size"] for r in own)


def test_sources_without_words_keep_their_place_in_the_order(spark, tmp_path):
    rows = [(0, "", "a"), (1, None, "a"), *[(i, "x y z", "bc"[i % 2]) for i in range(2, 202)]]
    path = str(tmp_path / "sources")
    spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1).write.parquet(path)
    found = mixing.mixed(spark.read.parquet(path)).collect()
    targets = {r["doc_id"]: r["target"] for r in found}
    assert len(found) == len(rows)
    assert (targets[0], targets[1]) == (0, 0)
    assert (targets[2], targets[3]) == pytest.approx((600 * 2 / 5, 600 * 3 / 5))


def test_targets_stop_at_three_times_the_source():
    targets = mixing.source_targets({"a": 900, "b": 10, None: 90})
    assert targets["b"] == 30
    assert targets[None] == 270
    assert sum(targets.values()) == pytest.approx(1000)


def test_personal_data_equals_plain_patterns():
    """Random strings of the characters that such data is made of; none is real."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, text: str) -> bool:
        n = sum(c.isdigit() for c in text)
        if kind == "card":
            return 16 <= n <= 19 and pii.luhn(re.sub(r"\D", "", text))
        return kind == "email" or (kind == "phone" and 8 <= n <= 15) or (kind == "ip" and max(map(int, text.split("."))) <= 255)

    rng = random.Random(3)
    parts = ["1", "4", "25", "0", ".", "-", " ", "+", "@", "a", "b.c", "(", ")", "4111111111111111", "10.0.0.1", "%", "é"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        expected = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert sorted(pii.personal_data(text)[0]) == sorted(expected), text


def test_added_spans():
    text = 'IBAN: GB82 WEST 1234 5698 7654 32, 12 High Street, token = "0123456789abcdef0123"'  # published example, invented address
    assert [text[a:b] for _, a, b in pii.personal_data(text)[1]] == ["GB82 WEST 1234 5698 7654 32", "12 High Street", "0123456789abcdef0123"]
