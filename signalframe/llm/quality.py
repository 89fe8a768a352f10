"""Quality rules whose cutoffs are certified on labelled documents.

Two fixed rules reject very short and very repetitive texts. Further rules
compare a measure of the text with a cutoff. All rules are tightened together,
step by step. For each language, labelled good documents must prove, by an
exact binomial test at every step, that the rules together reject at most a set share
of them; the first step that fails ends the language's tests. Tests in a fixed
order need no correction among each other, so their level is only divided by the number of
languages, and all certified cutoffs hold together with the set confidence.

Everything here is DataFrame expressions; no text leaves the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.tables import ROW, held_rows, keep_rows, opened, stored, with_row
from signalframe.operators.broadcast import broadcast_if_small
from signalframe.sources.tables import read_table

SYMBOLS = "#*$%&|<>"

#: Words in a window for repeated passages within a text.
REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Measures that may get a cutoff: values above it reject. One cutoff for each step, from lax to strict.
RULES: dict[str, tuple[float, ...]] = {
    "symbols_per_word": (0.8, 0.4, 0.2, 0.1, 0.05, 0.02, 0.01),
    "duplicate_line_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1),
    "capital_share": (0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1),
}
STEPS = 7


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _windows(hashes: Column) -> Column:
    """Fingerprints of all runs of ``REPEAT_WORDS`` (five) words, from those of one, two and four."""

    def joined(left: Column, right: Column, shift: int) -> Column:
        n = F.size(right) - shift
        return F.zip_with(F.slice(left, F.lit(1), n), F.slice(right, F.lit(shift + 1), n), lambda a, b: F.xxhash64(a, b))

    return _let(joined(hashes, hashes, 1), lambda two: _let(joined(two, two, 2), lambda four: joined(four, hashes, 4)))


def _covered_words(windows: Column) -> Column:
    """Number of words under windows, sorted by ``hash``, that share their hash with a neighbour."""

    def same(window: Column, other: Column) -> Column:
        return F.coalesce(F.get(windows, other)["hash"] == window["hash"], F.lit(False))

    again = F.transform(F.filter(windows, lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["start"])
    return F.aggregate(
        F.sort_array(again),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, s: F.struct((s + REPEAT_WORDS).alias("end"), (a["n"] + s + REPEAT_WORDS - F.greatest(a["end"], s)).alias("n")),
        lambda a: a["n"],
    )


def _repeated_words(words: Column) -> Column:
    """Number of words covered by five-word windows that occur twice or more."""

    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(_let(placed, _covered_words))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < REPEAT_WORDS, F.lit(0)).otherwise(_let(hashes, lambda h: _let(_windows(h), count))).cast("long")


def _word_measures(text: Column) -> Column:
    """Counts of words, of the characters in them and of repeated words."""
    spaced = text
    for space in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return _let(
        F.split(spaced, " "),
        lambda parts: _let(
            F.array_remove(parts, ""),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                (F.length(text) - F.size(parts) + 1).cast("long").alias("word_chars"),
                _repeated_words(words).alias("n_repeat_words"),
            ),
        ),
    )


def _line_measures(text: Column) -> Column:
    """Counts of the lines with a word and of those that equal an earlier one."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(
        lines,
        lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")),
    )


def measured(documents: DataFrame) -> DataFrame:
    """Counts over the whole text of every document, and whether a fixed rule rejects it.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words``, ``n_lines`` (lines with a word), ``n_capitals`` and ``base_failed``.
    A NULL text has no words. ``documents`` needs the columns ``doc_id``, ``text`` and ``lang``.
    """
    text = F.coalesce("text", F.lit(""))
    counted = documents.select(
        ROW, "doc_id", "lang",
        _word_measures(text).alias("w"),
        _line_measures(text).alias("l"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        counted.select(ROW, "doc_id", "lang", "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines", "n_capitals")
        .withColumn("base_failed", failed)
    )


def _measures() -> dict[str, Column]:
    """The measures of ``RULES`` by the rule's name."""
    return {
        "symbols_per_word": F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "capital_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
    }


def _first_rejecting_step() -> Column:
    """The laxest step, from 0, at which any rule rejects the document; ``STEPS`` where none does."""
    values = _measures()
    passed = [F.size(F.filter(F.array(*map(F.lit, cutoffs)), lambda c: values[name] <= c)) for name, cutoffs in RULES.items()]
    return F.least(*passed)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p), summed in logarithms so that large n does not underflow."""
    odds = math.log(p / (1 - p))
    start = n * math.log(1 - p)
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k),
        F.struct(start.alias("term"), start.alias("sum")),
        lambda a, i: F.when(i == 0, a).otherwise(
            _let(
                a["term"] + F.log((n - i + 1) / i) + odds,
                lambda t: F.struct(t.alias("term"), (F.greatest(a["sum"], t) + F.log1p(F.exp(-F.abs(a["sum"] - t)))).alias("sum")),
            )
        ),
        lambda a: a["sum"],
    )
    return F.exp(total)


def certified_cutoffs(measures: DataFrame, labels: DataFrame, max_false_rejection: float = 0.01, risk: float = 0.05) -> DataFrame:
    """One row for each language and rule with a cutoff: ``lang``, ``rule``, ``cutoff``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad; NULL is skipped, and so are documents whose
    labels disagree). Among the steps that a language's tests certify, the one that rejects most bad documents is taken, and the
    laxest of equals; a step that rejects no more bad than good documents is never used. With probability of at least
    ``1 - risk``, the cutoffs of no language together reject more than ``max_false_rejection`` of its good documents.
    """
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
    known = known.where("quality = other").select("doc_id", (F.col("quality") > 0).alias("good"))
    holdout = measures.where(~F.col("base_failed")).join(known, "doc_id").select("lang", "good", _first_rejecting_step().alias("first"))
    counts = holdout.groupBy("lang", "first").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    # One row for each language: the numbers of documents by the first step that rejects them.
    by_lang = counts.groupBy("lang").agg(F.sum("good").alias("n_good"), F.collect_list(F.struct("first", "good", "bad")).alias("counts"))
    rejected = lambda side: F.aggregate(
        F.filter("counts", lambda c: c["first"] <= F.col("step")), F.lit(0).cast("long"), lambda total, c: total + c[side]
    )
    tests = by_lang.agg(F.count(F.lit(1)).alias("languages"))
    steps = by_lang.crossJoin(F.broadcast(tests)).withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1))))  # one row
    tried = steps.select("lang", "step", "n_good", "languages", rejected("good").alias("good_rejected"), rejected("bad").alias("bad_rejected"))
    # A stricter step rejects all that a laxer one does, so each step that passes comes before the first that fails.
    passed = tried.where(binomial_tail(F.col("good_rejected"), F.col("n_good"), max_false_rejection) <= risk / F.col("languages"))
    best = F.max(F.struct("bad_rejected", -F.col("step")))["col2"]
    chosen = passed.where("bad_rejected > good_rejected").groupBy("lang").agg((-best).alias("step"))
    cutoffs = [F.struct(F.lit(name).alias("rule"), F.get(F.array(*map(F.lit, values)), F.col("step")).alias("cutoff")) for name, values in RULES.items()]
    return chosen.select("lang", F.inline(F.array(*cutoffs)))


def judged(measures: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measures`` with ``kept``: no fixed rule and no certified cutoff of the language rejects the document.

    A language without certified cutoffs, NULL included, is judged by the fixed rules alone.
    """
    by_lang = cutoffs.groupBy(F.col("lang").alias("stratum")).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    joined = measures.join(broadcast_if_small(by_lang), F.col("lang").eqNullSafe(F.col("stratum")), "left")
    values = _measures()
    over = [F.coalesce(values[name] > F.col("cutoffs")[name], F.lit(False)) for name in RULES]
    rejected = F.col("base_failed")
    for rule in over:
        rejected = rejected | rule
    return joined.select(*measures.columns, (~rejected).alias("kept"))


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict (``kept``) for every row of ``documents``.

    Repeated rows are judged alike; an empty table gives an empty result; columns other
    than ``doc_id``, ``text`` and ``lang`` are ignored.
    """
    return row_verdicts(with_row(documents, "doc_id", "text", "lang"), labels)


def row_verdicts(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``quality_verdicts`` of numbered rows (``_row``, ``doc_id``, ``text``, ``lang``), which are read once."""
    measures = stored(measured(rows), "text-measures")
    return judged(measures, certified_cutoffs(measures, labels))


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass every rule; columns stay as they are."""
    rows = held_rows(documents)
    return keep_rows(rows, row_verdicts(opened(rows, "doc_id", "text", "lang"), labels).where("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document, with cutoffs certified on the ``labels`` table."""
    found = quality_verdicts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
