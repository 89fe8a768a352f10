"""Exact duplicates of whole texts, found with counting quotient filters.

Each partition counts the 64-bit fingerprints of its texts in a quotient filter
of its own. The filters are merged block by block; only texts whose fingerprint
was counted more than once are compared byte for byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm import quotient_filter
from signalframe.llm.tables import ROW, held_rows, keep_rows, numbered, opened, stored
from signalframe.operators.broadcast import broadcast_if_small
from signalframe.sources.tables import read_table


def _digests(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    """Each row's text with A-Z in lower case: its fingerprint, SHA-256 and, if asked for, its bytes."""
    for batch in batches:
        texts = [t.lower() for t in pc.fill_null(batch["text"], "").cast(pa.binary()).to_pylist()]
        digests = [hashlib.sha256(t) for t in texts]
        columns = {c: batch[c] for c in batch.schema.names if c != "text"}
        columns["fingerprint"] = pa.array([int.from_bytes(d.digest()[:8], "big", signed=True) for d in digests], pa.int64())
        columns["text_sha256"] = pa.array([d.hexdigest() for d in digests], pa.string())
        if with_text:
            columns["bytes"] = pa.array(texts, pa.binary())
        yield pa.RecordBatch.from_pydict(columns)


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """Values of ``fingerprint`` that occur more than once in ``prints``, with their counts."""
    bits = quotient_filter.quotient_bits(prints.count())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One filter for the partition: 8 bytes a row are held while it is read."""
        values = [b["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        if values:
            found = np.concatenate(values)
            yield quotient_filter.encode(found, np.ones(len(found), np.int64), bits)

    def merge(blocks: pa.Table) -> pa.Table:
        found, counts = quotient_filter.decode(blocks, bits)
        return pa.table({"fingerprint": found[counts > 1].view(np.int64), "count": counts[counts > 1]})

    filters = prints.select("fingerprint").mapInArrow(build, quotient_filter.SCHEMA)
    return filters.groupBy("block").applyInArrow(merge, "fingerprint long, count long")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group the documents whose texts are equal but for the case of A-Z.

    Returns one row for each input row: its row number, ``doc_id``, ``keep_id`` (the
    largest ``doc_id`` of the group), ``group_size``, ``kept`` and ``text_sha256`` (of the
    text in lower case). Exactly one row of a group is kept; among rows that repeat the largest
    ``doc_id`` it is the last one in the order of reading. A NULL text counts as empty, a NULL ``doc_id`` as the smallest.
    Other columns are ignored; an empty table gives an empty result.
    """
    return copy_groups(numbered(documents, "doc_id", "text"))


def copy_groups(rows: DataFrame) -> DataFrame:
    """``exact_duplicates`` of rows with stored numbers (``_row``, ``doc_id``, ``text``)."""
    ids = dict(rows.dtypes)["doc_id"]
    prints = stored(
        rows.mapInArrow(
            lambda batches: _digests(batches, False), f"{ROW} long, doc_id {ids}, fingerprint long, text_sha256 string"
        ),
        "text-digests",
    )
    suspects = broadcast_if_small(stored(repeated_fingerprints(prints).select("fingerprint"), "repeated-fingerprints"))
    texts = rows.select("text").mapInArrow(lambda batches: _digests(batches, True), "fingerprint long, text_sha256 string, bytes binary")
    # Grouping by the bytes themselves is the verification; copies are counted before they are moved.
    verified = (
        texts.join(suspects, "fingerprint", "left_semi")
        .groupBy("text_sha256", "bytes")
        .agg(F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select("text_sha256", "group_size")
    )
    last = prints.groupBy("text_sha256").agg(F.max(F.struct("doc_id", ROW)).alias("last"))
    groups = verified.join(last, "text_sha256")
    return prints.join(groups, "text_sha256", "left").select(
        ROW,
        "doc_id",
        F.when(F.col("last").isNull(), F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("last").isNull() | (F.col(f"last.{ROW}") == F.col(ROW))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row left of each group of equal texts; columns stay as they are."""
    rows = held_rows(documents)
    return keep_rows(rows, copy_groups(opened(rows, "doc_id", "text")).where("kept"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents")).drop(ROW)
