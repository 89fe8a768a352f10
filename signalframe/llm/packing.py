"""Packing documents into sequences of a fixed number of tokens.

The plan is made on the histogram of lengths, which has one entry a length however many
documents there are. Patterns of one to three lengths that fill a sequence are fitted to the
histogram by non-negative least squares, their repeat counts rounded down, and what is
left is packed greedily, again length by length. Each piece then finds its place from its
rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.llm.tables import stored
from signalframe.llm.tokens import coder, shared_file, tokenizer_file
from signalframe.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Id that ends every document.
END_ID = 0
#: Patterns offered to the fit, at most; three-document patterns are spread evenly over their lengths.
PATTERNS = 40_000
FIT_STEPS = 400
#: Texts tokenized in one call.
BATCH = 256


def _patterns(counts: np.ndarray) -> np.ndarray:
    """Patterns that fill a sequence exactly, as rows of three lengths (0: none)."""
    full = len(counts) - 1
    held = np.flatnonzero(counts)
    held = held[held > 0]
    pairs = np.array([(a, full - a, 0) for a in held if a >= full - a and counts[full - a]], dtype=np.int64).reshape(-1, 3)
    a, b = np.meshgrid(held, held, indexing="ij")
    a, b = a.ravel(), b.ravel()
    c = full - a - b
    fits = (a >= b) & (b >= c) & (c > 0)
    a, b, c = a[fits], b[fits], c[fits]
    triples = np.stack((a, b, c), 1)[counts[c] > 0]
    step = max(1, -(-len(triples) // PATTERNS))
    return np.concatenate((pairs, triples[::step]))


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares: repeats of each pattern whose lengths come nearest to ``counts``.

    Accelerated projected gradients; the step follows from the largest number of patterns that share a length.
    """
    n = len(counts)
    target = counts.astype(float)
    target[0] = 0
    used = np.bincount(patterns.ravel(), minlength=n)
    used[0] = 0
    step = 1.0 / max(1.0, 3.0 * used.max())
    x = y = np.zeros(len(patterns))
    for k in range(FIT_STEPS):
        fit = sum(np.bincount(patterns[:, j], weights=y, minlength=n) for j in range(3))
        miss = fit - target
        miss[0] = 0
        new = np.maximum(0, y - step * miss[patterns].sum(1))
        y = new + k / (k + 3) * (new - x)
        x = new
    return x


def packing_plan(counts: np.ndarray) -> np.ndarray:
    """Places for every length: rows of length, first rank, sequence, offset; sorted by length and rank.

    ``counts[n]`` is the number of pieces of ``n`` tokens; the last entry is that of full sequences.
    The plan's size depends on the sequence length, not on the number of documents.
    """
    full = len(counts) - 1
    left, taken, sequence, places = counts.astype(np.int64).copy(), np.zeros_like(counts, dtype=np.int64), 0, []

    def place(lengths: list[int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for n in lengths:
            places.append((n, taken[n], sequence, offset))
            taken[n] += times
            left[n] -= times
            offset += n
        sequence += times

    if left[full]:
        place([full], int(left[full]))
    patterns = _patterns(left)
    if len(patterns):
        repeats = np.floor(fitted_repeats(patterns, left)).astype(np.int64)
        for i in np.flatnonzero(repeats):
            lengths = [int(n) for n in patterns[i] if n]
            times = min(int(repeats[i]), *(int(left[n]) // lengths.count(n) for n in lengths))
            if times:
                place(lengths, times)
    while left[1:].any():
        lengths, room, free = [], full, left.copy()
        while room and (fits := np.flatnonzero(free[1 : room + 1])).size:
            n = int(fits[-1]) + 1
            lengths.append(n)
            free[n] -= 1
            room -= n
        place(lengths, min(int(left[n]) // lengths.count(n) for n in set(lengths)))
    return np.array(sorted(places), dtype=np.int64).reshape(-1, 4)


def token_pieces(
    documents: DataFrame, ranks_path: str | None = None, most: int = SEQUENCE_TOKENS, tokenizer_path: str | None = None
) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``ids`` (32-bit little-endian).

    A document is its text's ids and a final ``END_ID``; NULL is an empty text. Only documents of more than
    ``most`` tokens are cut, into pieces of ``most``; what is over is the first piece. The tokenizer file names the added
    tokens; a vocabulary given without one has none.
    """
    if ranks_path is None:
        ranks_path, tokenizer_path = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_path or tokenizer_file("byte_bpe_50k.json")
    ranks = shared_file(documents.sparkSession, ranks_path)
    tokenizer = shared_file(documents.sparkSession, tokenizer_path) if tokenizer_path else None
    ids_type = dict(documents.dtypes)["doc_id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = coder(ranks.value, tokenizer and tokenizer.value)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                rows = []
                for i, ids in enumerate(tokens.encode(pc.fill_null(batch["text"], "").to_pylist())):
                    ids += END_ID.to_bytes(4, "little")
                    n = len(ids) // 4
                    edges = [0, *range(n % most or most, n, most), n]
                    rows += [(i, k, a, b - a, zlib.crc32(part := ids[4 * a : 4 * b]), part) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                doc, piece, start, length, crc, part = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array(part, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {ids_type}, piece int, start long, length long, ids_crc32 long, ids binary"
    )


def packed(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with their place: ``sequence_id`` and ``offset``; sequences have no gaps.

    ``pieces`` needs ``length`` (1 to ``most``). It is stored once, because places depend on the order of its rows.
    """
    held = stored(pieces.withColumn("_id", F.monotonically_increasing_id()).withColumn("_part", F.expr("shiftright(_id, 33)")), "token-pieces")
    counts = np.zeros(most + 1, dtype=np.int64)
    for length, n in held.groupBy("length").count().collect():  # at most one row a length
        counts[length] = n
    plan = packing_plan(counts)
    # Rank among the pieces of equal length: the rank within the partition that wrote them, after those of earlier partitions.
    groups = held.groupBy("length", "_part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    earlier = groups.select("length", "_part", F.coalesce(before, F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_id")) - 1
    ranked = held.withColumn("_local", local).join(earlier, ["length", "_part"]).withColumn("_rank", F.col("_local") + F.col("_before"))
    columns = [c for c in pieces.columns]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = np.searchsorted(plan[:, 0], np.arange(most + 2))
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_rank"))
            at = np.empty(len(length), dtype=np.int64)
            for n in np.unique(length):
                mine = length == n
                lo, hi = firsts[n], firsts[n + 1]
                at[mine] = lo + np.searchsorted(plan[lo:hi, 1], rank[mine], side="right") - 1
            found = {c: batch[c] for c in columns}
            found["sequence_id"] = pa.array(plan[at, 2] + rank - plan[at, 1])
            found["offset"] = pa.array(plan[at, 3])
            yield pa.RecordBatch.from_pydict(found)

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return ranked.select(*columns, "_rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(documents: DataFrame, ranks_path: str | None = None, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document stands in the packed sequences, without the ids themselves.

    Repeated rows are packed as documents of their own; an empty table gives an empty result; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    pieces = token_pieces(documents, ranks_path, tokenizer_path=tokenizer_path)
    return packed(pieces.drop("ids"))


def packed_sequences(documents: DataFrame, ranks_path: str | None = None, tokenizer_path: str | None = None) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids`` (32-bit little-endian, at most 2048 ids)."""
    placed = packed(token_pieces(documents, ranks_path, tokenizer_path=tokenizer_path))
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packed_documents(read_table(spark, tables_dir, "documents"))
