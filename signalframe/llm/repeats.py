"""Passages of 35 words or more that stand in the corpus more than once, by fingerprints of blocks and windows.

The corpus is indexed as overlapping blocks, each around an anchor: a run of 18 words whose
fingerprint is the least of a 35-word window. What is an anchor depends on the words alone, so a
repeated passage has the same anchors, and the same blocks, wherever it stands, and looking a block up
by its fingerprints compares a document with the whole corpus at once. Blocks that stand elsewhere
too are repeated as a whole. Only in
blocks whose anchor is known but whose whole is not, are single windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.tables import ROW, numbered, stored
from signalframe.llm.words import Words, mix, prefix_sums, run_hash, split_words
from signalframe.sources.tables import read_table

WINDOW = 35
ANCHOR = 18
_REACH = WINDOW - ANCHOR + 1  #: runs of ANCHOR words in a window


def _sliding(f, values: np.ndarray, width: int) -> np.ndarray:
    """``f`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while done * 2 <= width:
        values = f(values[:-done], values[done:])
        done *= 2
    return f(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def blocks(words: Words) -> tuple[np.ndarray, ...]:
    """Document, first and last window, anchor fingerprint and block fingerprint of every block.

    Windows are numbered by their first word, counted over all documents of ``words``.
    """
    n = len(words.hashes)
    if n < WINDOW:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    sums = prefix_sums(words.hashes)
    at = np.arange(n - ANCHOR + 1)
    runs = mix(run_hash(sums, at, at + ANCHOR)) | np.uint64(1)
    document = words.documents
    whole = document[: n - WINDOW + 1] == document[WINDOW - 1 :]
    least = np.where(whole, _sliding(np.minimum, runs, _REACH), 0)
    edge = np.zeros(_REACH - 1, np.uint64)
    anchors = np.flatnonzero(_sliding(np.maximum, np.concatenate((edge, least, edge)), _REACH) == runs)
    first, last = np.full(len(anchors), n), np.full(len(anchors), -1)
    padded = np.concatenate((edge, least, edge))
    for back in range(_REACH):  # the windows whose least run is this anchor
        mine = padded[anchors - back + _REACH - 1] == runs[anchors]
        first = np.where(mine, anchors - back, first)
        last = np.where(mine & (last < 0), anchors - back, last)
    block = mix(run_hash(sums, first, last + WINDOW) + (anchors - first).astype(np.uint64), 3)
    return document[anchors], first, last, runs[anchors], block


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch["text"]):
            document, first, last, anchor, block = blocks(words)
            start = words.offsets[document]
            yield pa.RecordBatch.from_arrays(
                [
                    batch[ROW].take(pa.array(document + words.first)),
                    pa.array((first - start).astype(np.int32)),
                    pa.array((last - start).astype(np.int32)),
                    pa.array(anchor.view(np.int64)),
                    pa.array(block.view(np.int64)),
                ],
                names=[ROW, "first", "last", "anchor", "block"],
            )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """128-bit fingerprints of the windows in ``edges``, each window once, with the number of places it is known to stand for."""
    for batch in batches:
        edges = batch["edges"].to_pylist()
        for words in split_words(batch["text"]):
            sums = [prefix_sums(mix(words.hashes, seed)) for seed in (1, 2)]
            rows, starts, places = [], [], []
            for i in range(len(words.offsets) - 1):
                known: dict[int, int] = {}
                for edge in edges[words.first + i]:
                    for start in range(edge["first"], edge["last"] + 1):
                        known[start] = max(known.get(start, 1), edge["places"])
                rows += [words.first + i] * len(known)
                starts += known.keys()
                places += known.values()
            start = np.array(starts, dtype=np.int64)
            at = start + words.offsets[np.array(rows, dtype=np.int64) - words.first]
            prints = [run_hash(s, at, at + WINDOW).view(np.int64) for s in sums]
            yield pa.RecordBatch.from_arrays(
                [batch[ROW].take(pa.array(rows, pa.int64())), pa.array(start.astype(np.int32)), pa.array(prints[0]), pa.array(prints[1]), pa.array(places, pa.int32())],
                names=[ROW, "first", "w1", "w2", "places"],
            )


def repeated_factors(rows: DataFrame) -> DataFrame:
    """Runs of windows of ``rows`` (``_row``, ``text``) that stand elsewhere too: ``_row``, ``first``, ``last``."""
    index = rows.mapInArrow(_index, f"{ROW} long, first int, last int, anchor long, block long")
    common = index.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    known = stored(index.join(common, "anchor", "left_semi"), "reference-blocks")
    kinds = known.groupBy("anchor", "block").agg(F.count(F.lit(1)).alias("places"), F.min(F.struct(ROW, "first", "last")).alias("one"))
    kinds = stored(kinds, "block-kinds")
    inner = known.join(kinds.where("places > 1").select("anchor", "block"), ["anchor", "block"], "left_semi").select(ROW, "first", "last")
    # Anchors in different surroundings: compare the windows of the blocks seen once, and of one block of each other kind.
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    edges = (
        kinds.join(mixed, "anchor", "left_semi")
        .select("one.*", F.least("places", F.lit(2)).cast("int").alias("places"))
        .groupBy(ROW)
        .agg(F.collect_list(F.struct("first", "last", "places")).alias("edges"))  # within one document
    )
    windows = stored(rows.join(edges, ROW).mapInArrow(_windows, f"{ROW} long, first int, w1 long, w2 long, places int"), "edge-windows")
    again = windows.groupBy("w1", "w2").agg(F.sum("places").alias("n")).where("n > 1").select("w1", "w2")
    outer = windows.join(again, ["w1", "w2"], "left_semi").select(ROW, "first", F.col("first").alias("last"))
    return inner.unionByName(outer)


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words under its factors, kept words joined by one space."""
    for batch in batches:
        rows = []
        for text, factors in zip(pc.fill_null(batch["text"], "").cast(pa.binary()).to_pylist(), batch["factors"].to_pylist()):
            words = text.split()  # bytes: splits at ASCII white space only
            kept, at = [], 0
            for factor in sorted(factors or [], key=lambda f: f["first"]):
                kept += words[at : factor["first"]]
                at = max(at, factor["last"] + WINDOW)
            kept += words[at:]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
        n, removed, cleaned = zip(*rows) if rows else ([], [], [])
        digests = [hashlib.sha256(c).hexdigest() for c in cleaned]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string()), pa.array(cleaned, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
        )


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """The text of every document without the words of passages that stand anywhere else.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text``. Every word under a window of 35 words that starts at
    another place too, in the same document or in any other, is removed; all places of a passage count, the first included.
    A NULL text has no words. Repeated rows are documents of their own and so repeat each other. Other columns are
    ignored; an empty table gives an empty result.
    """
    ids = dict(documents.dtypes)["doc_id"]
    source = numbered(documents, "doc_id", "text")
    factors = repeated_factors(source.select(ROW, "text")).groupBy(ROW).agg(F.collect_list(F.struct("first", "last")).alias("factors"))
    rows = source.join(factors, ROW, "left").select("doc_id", "text", "factors")
    return rows.mapInArrow(_cleaned, f"doc_id {ids}, n_words long, n_removed long, kept_sha256 string, kept_text string")


def passage_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number and digest of the words that stand nowhere else."""
    return without_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept_text")
