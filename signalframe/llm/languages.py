"""The languages of texts, also of texts that change between several.

A model counts, for each language, which letters follow which in labelled texts. Every word of a text is scored
under every language whose script it is written in. The Viterbi path through these scores, at a price for each change of
language, labels the words; a text's language is that of most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.sources.tables import read_table

#: The commonest languages of the labelled texts; the model takes 256 KB for each.
MAX_LANGUAGES = 256
#: Fingerprints of letter groups are counted in so many buckets, for groups of three and of four letters.
BUCKETS = 1 << 15
#: Price of a change of language, in the unit of the scores (logarithms of probabilities).
SWITCH = 30.0
#: A language is written in a script that has this share of its letters.
SCRIPT_SHARE = 0.01
UNKNOWN = "und"
#: Values (letters or words, times languages) worked on at once.
VALUES = 8_000_000
#: Characters joined for one pass.
CHARACTERS = 2_000_000

#: First code points of script ranges: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic from Devanagari on, Thai and Lao,
#: Tibetan and Burmese, Georgian, Hangul letters, Ethiopic and later ones, Latin additions, Greek additions, symbols, kana, Han, Hangul, other.
SCRIPTS = np.array(
    [0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0xF00, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3400, 0xAC00, 0xD800]
)
#: Additions belong to the script they add to.
_SAME = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 0, 1, 12, 13, 14, 10, 15])
N_SCRIPTS = 16


@cache
def _letters() -> np.ndarray:
    """The lower-case form of every letter, 0 for all other characters."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


@dataclass
class Letters:
    """All letters of some texts, in order."""

    at: np.ndarray  #: place among the joined characters
    groups: np.ndarray  #: buckets of the three and the four letters around each, as two rows
    script: np.ndarray
    words: np.ndarray  #: index of the first letter of every word
    starts: np.ndarray  #: place of every text among the joined characters, and the end


def read_letters(texts: list[str]) -> Letters:
    """The letters of ``texts`` and their surroundings; a group never reaches beyond its word."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    codes = np.frombuffer(("\0\0" + "\0".join(texts) + "\0\0").encode("utf-32-le"), dtype="<u4")
    codes = _letters()[codes].astype(np.uint64)
    at = np.flatnonzero(codes)
    here, before, after = codes[at], codes[at - 1], codes[np.minimum(at + 1, len(codes) - 1)]
    first = np.where(before > 0, codes[at - 2], 0)
    three = here * np.uint64(0x9E3779B97F4A7C15) + before * np.uint64(0xC2B2AE3D27D4EB4F) + after * np.uint64(0x165667B19E3779F9)
    four = three + (first + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    groups = np.stack([((x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(49)).astype(np.int64) for x in (three, four)])
    groups[1] += BUCKETS
    script = _SAME[np.searchsorted(SCRIPTS, here, side="right") - 1]
    return Letters(at - 2, groups, script, np.flatnonzero(before == 0), starts)


def _parts(texts: list[str], most: int) -> Iterator[tuple[int, list[str]]]:
    """``texts`` in runs of at most ``most`` characters, or of one text, with the index of the first."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text)
    if texts:
        yield first, texts[first:]


@dataclass
class LanguageModel:
    names: list[str]
    scores: np.ndarray  #: for each bucket the logarithm of its probability in every language
    written: np.ndarray  #: for each script whether a language uses it


def language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either are skipped.

    All rows are counted inside the tasks; what reaches the driver is one number for each language and bucket.
    """
    known = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    ranked = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES)
    names = sorted(r["lang"] for r in ranked.collect())
    width = 2 * BUCKETS + N_SCRIPTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, found = {name: i for i, name in enumerate(names)}, {}
        for batch in batches:
            languages = np.array([number.get(name, -1) for name in batch["lang"].to_pylist()])
            for i in np.unique(languages[languages >= 0]):
                own = batch["text"].filter(pa.array(languages == i)).to_pylist()
                for _, texts in _parts(own, CHARACTERS):
                    letters = read_letters(texts)
                    counts = found.setdefault(int(i), np.zeros(width, dtype=np.int64))
                    counts += np.bincount(np.concatenate((*letters.groups, letters.script + 2 * BUCKETS)), minlength=width)
        for i, counts in found.items():
            held = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(held), i)), pa.array(held), pa.array(counts[held])], names=["language", "bucket", "n"])

    sums = known.mapInArrow(count, "language long, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((width, len(names)))
    counts[sums["bucket"].to_numpy(), sums["language"].to_numpy()] = sums["n"].to_numpy()
    groups, scripts = counts[: 2 * BUCKETS], counts[2 * BUCKETS :]
    total = scripts.sum(0)
    written = scripts >= SCRIPT_SHARE * np.maximum(total, 1)
    written[~written.any(1)] = True  # a script that no language uses rules none out
    return LanguageModel(names, np.log((groups + 0.5) / (total + 0.5 * BUCKETS)).astype(np.float32), written)


def word_scores(letters: Letters, model: LanguageModel) -> np.ndarray:
    """The score of every word under every language; languages not written in its script are all but ruled out."""
    out = np.empty((len(letters.words), len(model.names)), dtype=np.float32)
    edges = np.append(letters.words, len(letters.at))
    step, first = max(1, VALUES // len(model.names)), 0
    while first < len(letters.words):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + step, side="right")) - 1)
        some = slice(edges[first], edges[last])
        values = model.scores[letters.groups[0, some]] + model.scores[letters.groups[1, some]]
        out[first:last] = np.add.reduceat(values, edges[first:last] - edges[first], axis=0)
        first = last
    out[~model.written[letters.script[letters.words]]] -= 1e6
    return out


def best_paths(scores: np.ndarray, counts: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of every word: the Viterbi path of each text, all texts one word at a time.

    ``counts`` has the number of words of each text, whose scores follow each other in ``scores``.
    """
    order = np.argsort(-counts, kind="stable")
    firsts = (np.cumsum(counts) - counts)[order]
    active = len(counts) - np.searchsorted(np.sort(counts), np.arange(counts.max(initial=0)), side="right")
    stays = np.ones(scores.shape, dtype=bool)
    before = np.zeros(len(scores), dtype=np.int16)  # the language to come from after a change
    best = np.zeros((len(counts), scores.shape[1]))
    for t, n in enumerate(active):
        at, now = firsts[:n] + t, best[:n]
        if t:
            top = now.argmax(1)
            changed = now[np.arange(n), top][:, None] - switch
            before[at] = top
            stays[at] = now >= changed
            np.maximum(now, changed, out=now)
        now += scores[at]
    labels = np.zeros(len(scores), dtype=np.int16)
    current = best.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at, label = firsts[:n] + t, current[:n]
        labels[at] = label
        current[:n] = np.where(stays[at, label], label, before[at])
    return labels


def _labelled(texts: list[str], model: LanguageModel) -> Iterator[tuple[str, float, list[dict]]]:
    """Language, its share of the letters, and the spans of every text."""
    letters = read_letters(texts)
    edges = np.append(letters.words, len(letters.at))
    first = np.searchsorted(letters.at[letters.words], letters.starts)
    labels = best_paths(word_scores(letters, model), np.diff(first))
    sizes = np.diff(edges)
    starts, ends = letters.at[edges[:-1]], letters.at[edges[1:] - 1] + 1
    for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
        if a == b:
            yield UNKNOWN, 0.0, []
            continue
        own = labels[a:b]
        shares = np.bincount(own, weights=sizes[a:b]) / sizes[a:b].sum()
        cuts = [a, *(np.flatnonzero(own[1:] != own[:-1]) + a + 1), b]
        spans = [{"start": int(starts[p] - letters.starts[i]), "end": int(ends[q - 1] - letters.starts[i]), "lang": model.names[labels[p]]} for p, q in zip(cuts, cuts[1:])]
        yield model.names[shares.argmax()], float(shares.max()), spans


def labelled_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (its share of the text's letters, 0 to 1) and ``spans`` of every row.

    A span has ``start`` and ``end`` (code points, end exclusive) and ``lang``. Texts that are NULL or have no letters are
    ``und`` with score 0, as are all texts if the model has no language. Other columns are ignored.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)  # at most MAX_LANGUAGES * 256 KB
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = min(CHARACTERS * 4, 4 * VALUES // max(1, len(held.value.names)))
        for batch in batches:
            for first, texts in _parts(pc.fill_null(batch["text"], "").to_pylist(), most):
                found = list(_labelled(texts, held.value)) if held.value.names else [(UNKNOWN, 0.0, [])] * len(texts)
                languages, scores, spans = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))],
                    names=["doc_id", "lang_pred", "score", "spans"],
                )

    ids = dict(documents.dtypes)["doc_id"]
    schema = f"doc_id {ids}, lang_pred string, score double, spans array<struct<start int, end int, lang string>>"
    return documents.select("doc_id", "text").mapInArrow(label, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = labelled_languages(documents, language_model(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
