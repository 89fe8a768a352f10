"""Spelling variants: words one edit apart, and the common form that a rare one most likely stands for.

Words are compared through an index of grams of different lengths. A gram is extended, up to ``LONGEST`` characters, while
it is frequent among the words, so lists of words with a common gram stay short. One edit touches only the grams
that lie over it. How many that can be at most follows from a word's own grams (its bound); two words one edit apart share
all others. Of any ``bound + 1`` grams of a word at least one is therefore untouched, and the rarest are looked up: the
lists of those with equal gram, place and length are merged inside the tasks, and each likely pair is verified.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.llm.tables import stored
from signalframe.operators.broadcast import broadcast_if_small

#: Shorter words have too many neighbours by chance; the grams' lengths rely on this bound as well.
MIN_CHARS = 7
MIN_COUNT = 2
SHORTEST, LONGEST = 3, 5
#: A gram is frequent if more words than this have it; the number rises with the words so that frequent grams stay few.
FREQUENT = 50
FREQUENT_GRAMS = 200_000
#: A word's form is at least so many times as common.
FORM_RATIO = 10
#: First letters of a word that are compared before the words themselves.
SIGNED = 12
#: Pairs compared at once: few enough for a core's cache.
MERGED_PAIRS = 50_000
#: Distinct words counted together before they leave a task.
HELD_WORDS = 200_000

_WORDS = re.compile(f"[A-Za-zÀ-ÿ]{{{MIN_CHARS},}}")


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters of ``MIN_CHARS`` or more that occur ``MIN_COUNT`` times, with A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in pc.fill_null(batch["text"], "").cast(pa.binary()).to_pylist():
                found.update(_WORDS.findall(text.lower().decode()))  # bytes: lowers A-Z only
                if len(found) > HELD_WORDS:
                    yield table()
                    found.clear()
        yield table()

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that more than ``FREQUENT`` words have, with their numbers; at most ``FREQUENT_GRAMS``, whatever the words."""
    marked = words.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("word"), F.length("word").alias("size"))
    lengths = range(SHORTEST, LONGEST + 1)
    total = marked.agg(F.sum("size")).first()[0] or 0
    # Fewer than total / limit grams of a length can each have more than limit places.
    limit = max(FREQUENT, math.ceil(len(lengths) * total / FREQUENT_GRAMS))

    def of_length(q: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.col("size") + 3 - q), lambda i: F.substring("word", i, F.lit(q)))

    grams = marked.select(F.explode(F.concat(*map(of_length, lengths))).alias("gram")).groupBy("gram").count()
    return dict(grams.where(F.col("count") > limit).collect())


def word_grams(word: str, frequent: dict[str, int]) -> list[tuple[str, int]]:
    """The gram that starts at each place of a word, between marks for its start and end, and its place."""
    marked = f"^{word}$"
    found = []
    for at in range(len(marked) - SHORTEST + 1):
        end = at + SHORTEST
        while end < min(at + LONGEST, len(marked)) and marked[at:end] in frequent:
            end += 1
        found.append((marked[at:end], at))
    return found


def looked_up(grams: list[tuple[str, int]], frequent: dict[str, int]) -> list[tuple[str, int]]:
    """The rarest grams of a word, one more than a single edit can touch."""
    edges = Counter(at for _, at in grams)
    edges.subtract(at + len(gram) for gram, at in grams)
    bound = over = 0
    for at in sorted(edges):
        over += edges[at]
        bound = max(bound, over)
    return sorted(grams, key=lambda g: (frequent.get(g[0], 0), g))[: bound + 1]


def _alike(short: np.ndarray, other: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether words may be one edit apart, from 5 bits for each of their first letters: they must agree again after the first difference."""
    differs = short ^ other
    first = np.full(len(short), SIGNED)
    some = differs != 0
    first[some] = np.log2((differs[some] & -differs[some]).astype(np.float64)).astype(np.int64) // 5
    left = 5 * np.maximum(SIGNED - 1 - first, 0)
    rest = (short >> np.minimum(5 * (first + ~longer), 63)) ^ (other >> np.minimum(5 * (first + 1), 63))
    return rest & ((np.int64(1) << left) - 1) == 0


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likely pairs among the rows with equal keys, which follow each other: words of one length, and those with one letter more."""

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        key, letters, longer = (table[c].to_numpy() for c in ("key", "letters", "longer"))
        own = np.flatnonzero(~longer)
        first = np.searchsorted(key[own], key, side="left")
        # Words of one length meet once: each with those before it.
        last = np.where(longer, np.searchsorted(key[own], key, side="right"), np.cumsum(~longer) - 1)
        sums = np.concatenate(([0], np.cumsum(last - first)))
        at, likely = 0, []
        while at < len(key):
            end = max(at + 1, int(np.searchsorted(sums, sums[at] + MERGED_PAIRS, side="right")) - 1)
            n = (last - first)[at:end]
            b = np.repeat(np.arange(at, end), n)
            a = own[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[at:end], n)]
            good = _alike(letters[a], letters[b], longer[b])
            likely.append((a[good], b[good]))
            at = end
        a, b = (np.concatenate(x) for x in zip(*likely)) if likely else ([], [])
        for first in range(0, len(a), MERGED_PAIRS):
            left, right = (table.select(["word", "n"]).take(pa.array(x[first : first + MERGED_PAIRS])) for x in (a, b))
            found = pa.table([left["word"], left["n"], right["word"], right["n"]], names=["word", "n", "other", "other_n"])
            yield from found.combine_chunks().to_batches()

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch["key"].to_numpy()
        cut = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
        if held and (cut or held[-1]["key"][-1].as_py() != key[-1]):
            yield from pairs(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        elif cut:
            yield from pairs(pa.Table.from_batches([batch.slice(0, cut)]))
        held.append(batch.slice(cut))
    if held:
        yield from pairs(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that differ by one inserted, deleted or replaced character, in both directions.

    Returns ``word``, ``near`` and ``near_n``, each pair once. Words must have ``MIN_CHARS`` characters.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, places, letters = [], [], [], []
            for i, word in enumerate(batch["word"].to_pylist()):
                sign = 0
                for letter in reversed(word[:SIGNED]):
                    sign = sign << 5 | (ord(letter) % 31 + 1)
                found = looked_up(word_grams(word, frequent.value), frequent.value)
                rows += [i] * len(found)
                letters += [sign] * len(found)
                keys += [zlib.crc32(gram.encode()) for gram, _ in found]
                places += [at for _, at in found]
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [taken["word"], taken["n"], pa.array(keys, pa.int64()), pa.array(places, pa.int32()), pa.array(letters, pa.int64())],
                names=["word", "n", "gram", "at", "letters"],
            )

    grams = stored(words.mapInArrow(index, "word string, n long, gram long, at int, letters long"), "word-grams")
    size = F.length("word")
    # In a word longer by one character an untouched gram stands at the same place or one further on.
    places = F.array(
        F.struct(F.lit(False).alias("longer"), F.xxhash64("gram", "at", size).alias("key")),
        F.struct(F.lit(True).alias("longer"), F.xxhash64("gram", "at", size - 1).alias("key")),
        F.struct(F.lit(True).alias("longer"), F.xxhash64("gram", F.col("at") - 1, size - 1).alias("key")),
    )
    lists = grams.select("word", "n", "letters", F.inline(places)).repartition("key").sortWithinPartitions("key")
    likely = lists.mapInArrow(_merged, "word string, n long, other string, other_n long")
    near = likely.where(F.levenshtein("word", "other", 1) == 1)
    # A pair may share several grams, and its words come in any order.
    ends = F.array_sort(F.array(F.struct("word", "n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"))))
    pairs = near.select(ends.alias("ends")).select(F.col("ends")[0]["word"].alias("word"), F.col("ends")[0]["n"].alias("n"), F.col("ends")[1]["word"].alias("other"), F.col("ends")[1]["n"].alias("other_n")).distinct()
    both = F.array(
        F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """``word`` and ``root`` for all words with a form; each form is ``FORM_RATIO`` times as common, so chains are short."""
    steps = max(1, math.ceil(math.log(max(most, 2), FORM_RATIO)))
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        further = broadcast_if_small(roots.select(F.col("word").alias("root"), F.col("root").alias("next")))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return roots


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Every word of the texts with the number of words near to it and the form it stands for.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Words are near if one edit turns one into the other. The form is the
    most common near word (of equals the first in code point order) if it occurs ``FORM_RATIO`` times as often, else NULL; the root is
    the form's own root, or the word itself. NULL texts have no words, repeated rows count again, and an
    empty table gives an empty result. Other columns are ignored.
    """
    words = stored(word_counts(documents), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near")))
    near = stored(near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")), "near-words")
    judged = words.join(near, "word", "left").withColumn("known", -F.col("best.n") >= FORM_RATIO * F.col("n"))
    judged = stored(
        judged.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(F.col("known"), F.col("best.near")).alias("form"), F.when(F.col("known"), -F.col("best.n")).alias("form_n")),
        "word-forms",
    )
    most = judged.agg(F.max("n")).first()[0] or 0
    roots = _roots(judged.where("form IS NOT NULL"), most)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
