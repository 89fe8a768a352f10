"""Near-duplicate documents by probability Jaccard similarity of their five-word shingles.

A shingle weighs as much as it occurs. ProbMinHash gives every shingle a
Poisson process whose rate is its weight; each arrival lands in a random register, and a register
keeps the shingle that came first. Two documents agree in a register with the probability
Jaccard similarity of their shingles. Arrivals later than the last first one can't change anything, which ends
the process early. Documents that agree in all registers of a band are compared exactly.

Groups of copies may hold any share of the corpus, so no pairs within a group are listed. Texts with equal words count
once. In every bucket the members are first compared with one of them, the one that shares most buckets. Where that
leaves several classes among the others, every pair of members of different classes is compared inside the tasks,
which return one link for each two classes they join. So all pairs that share a bucket are either compared or in one
class already. The comparisons grow with the members outside a bucket's largest class times all its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.components import components, renamed
from signalframe.llm.tables import ROW, held_rows, keep_rows, numbered, opened, stored
from signalframe.llm.words import Words, mix, prefix_sums, run_hash, split_words
from signalframe.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: 24 bands of 5 registers: a pair at the least similarity shares a band with probability 0.9999.
BANDS, BAND_REGISTERS = 24, 5
#: Bytes of shingles in a block of bucket members; a task compares two blocks at a time.
BLOCK_BYTES = 2_000_000


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Document (index) and fingerprint of every shingle; a text of fewer words is one shingle."""
    sums = prefix_sums(words.hashes)
    first, last = words.offsets[:-1], words.offsets[1:]
    count = np.where(last > first, np.maximum(1, last - first - SHINGLE_WORDS + 1), 0)
    doc = np.repeat(np.arange(len(first)), count)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + first[doc]
    return doc, mix(run_hash(sums, start, np.minimum(start + SHINGLE_WORDS, last[doc])))


def weighted(doc: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document, sorted, with their numbers of occurrences."""
    order = np.lexsort((shingle, doc))
    doc, shingle = doc[order], shingle[order]
    first = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (shingle[1:] != shingle[:-1]))))[: len(doc)]
    return doc[first], shingle[first], np.diff(np.append(first, len(doc)))


def prob_min_hash(doc: np.ndarray, item: np.ndarray, weight: np.ndarray, docs: int, registers: int) -> np.ndarray:
    """For each document and register the item whose arrival came first."""
    earliest = np.full(docs * registers, np.inf)
    held = np.zeros(docs * registers, dtype=np.uint64)
    time = np.zeros(len(item))
    step = 0
    while len(item):
        chance = (mix(item, 2 * step + 11) >> np.uint64(11)).astype(np.float64) + 1.0
        time = time + (53 * np.log(2) - np.log(chance)) / weight
        slot = doc * registers + ((mix(item, 2 * step + 12) >> np.uint64(32)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = earliest[slot] == time
        held[slot[won]] = item[won]
        open_ = time < earliest.reshape(docs, registers).max(axis=1)[doc]
        doc, item, weight, time = doc[open_], item[open_], weight[open_], time[open_]
        step += 1
    return held.reshape(docs, registers)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two multisets of shingles: the larger of probability Jaccard and plain Jaccard.

    They are equal unless shingles repeat within a text.
    """
    items, inverse = np.unique(np.concatenate((a, b)), return_inverse=True)
    x = np.bincount(inverse[: len(a)], minlength=len(items)).astype(float)
    y = np.bincount(inverse[len(a) :], minlength=len(items)).astype(float)
    both = (x > 0) & (y > 0)
    plain = both.sum() / max(1, len(items))
    if x.max(initial=0) <= 1 and y.max(initial=0) <= 1:
        return float(plain)
    # For a common item i: the sum over j of max(x_j / x_i, y_j / y_i), from sums in the order of x / y.
    ratio = np.divide(x, y, out=np.full(len(x), np.inf), where=y > 0)
    order = np.argsort(ratio, kind="stable")
    x, y, both = x[order], y[order], both[order]
    above, below = np.cumsum(x[::-1])[::-1], np.cumsum(y) - y
    return float(max(plain, (1 / (above[both] / x[both] + below[both] / y[both])).sum()))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every row with words: a 128-bit fingerprint of its words, and its bands."""
    for batch in batches:
        for words in split_words(batch["text"]):
            n = len(words.offsets) - 1
            doc, item, weight = weighted(*shingles(words))
            registers = prob_min_hash(doc, item, weight, n, BANDS * BAND_REGISTERS).reshape(n, BANDS, BAND_REGISTERS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
            for k in range(BAND_REGISTERS):
                bands = mix(bands ^ registers[:, :, k], k + 1)
            whole = [run_hash(prefix_sums(mix(words.hashes, seed)), words.offsets[:-1], words.offsets[1:]).view(np.int64) for seed in (1, 2)]
            some = np.flatnonzero(np.diff(words.offsets))
            rows = batch[ROW].slice(words.first, n).take(pa.array(some))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(bands[some]).view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([rows, pa.array(whole[0][some]), pa.array(whole[1][some]), lists], names=[ROW, "w1", "w2", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of every row, repeats included, as sorted 32-bit fingerprints."""
    for batch in batches:
        for words in split_words(batch["text"]):
            doc, item = shingles(words)
            small = (item >> np.uint64(32)).astype(np.uint32)
            small = small[np.lexsort((small, doc))]
            cuts = np.searchsorted(doc, np.arange(len(words.offsets))) * 4
            data = small.tobytes()
            sets = pa.array([data[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch[ROW].slice(words.first, len(sets)), pa.array(np.diff(cuts)), sets], names=["id", "bytes", "shingles"])


def _verified(least: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["left"].to_pylist(), batch["right"].to_pylist())
            similar = [similarity(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)) >= least for a, b in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return verify


def _linked(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that are similar."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return stored(compared.mapInArrow(_verified(least), "a long, b long"), "links")


def joining_links(labels: np.ndarray, sets: list[np.ndarray], least: float) -> list[tuple[int, int]]:
    """Pairs of labels to join so that all similar ``sets`` have one label; each pair of sets with different labels is compared."""
    n, held = len(sets), np.array([len(s) for s in sets])
    doc, item, weight = weighted(np.repeat(np.arange(n), held), np.concatenate(sets))
    code = np.unique(item, return_inverse=True)[1]
    holders = np.argsort(code, kind="stable")
    first = np.concatenate(([0], np.cumsum(np.bincount(code))))
    distinct, share = np.bincount(doc, minlength=n), weight / held[doc]
    edges, repeats = np.concatenate(([0], np.cumsum(distinct))), distinct < held
    names, counts = np.unique(labels, return_counts=True)
    now, links = labels.copy(), []
    for a in np.flatnonzero(labels != names[counts.argmax()]):
        own = slice(edges[a], edges[a + 1])
        start, size = first[code[own]], first[code[own] + 1] - first[code[own]]
        at = holders[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]
        both = np.bincount(doc[at], minlength=n)
        other = now != now[a]
        similar = other & (both / (distinct[a] + distinct - both) >= least)
        if repeats.any():
            # Probability Jaccard is at most the sum of the smaller shares.
            bound = np.bincount(doc[at], np.minimum(np.repeat(share[own], size), share[at]), n)
            for b in np.flatnonzero(other & ~similar & (repeats | repeats[a]) & (bound >= least - 1e-9)):
                similar[b] = similarity(sets[a], sets[b]) >= least
        joined = np.unique(now[similar])
        links += [(int(now[a]), int(label)) for label in joined]
        now[np.isin(now, joined)] = now[a]
    return links


def _compared(least: float):
    def compare(block: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint32) for s in block["shingles"].to_pylist()]
        links = joining_links(block["label"].to_numpy(), sets, least)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return compare


def _blocks(members: DataFrame) -> DataFrame:
    """``members`` (``bucket``, ``id``, ``label``, ``bytes``) of buckets with several labels, in pairs of blocks ``i`` and ``j``.

    Any two members of a bucket meet in a pair of blocks, except those of the largest label of a bucket of several blocks.
    """
    labels = members.groupBy("bucket", "label").agg(F.sum("bytes").alias("bytes"))
    sums = labels.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("labels"), F.sum("bytes").alias("all"), F.max("bytes").alias("most"), F.max(F.struct("bytes", "label"))["label"].alias("largest")
    )
    whole = F.col("all") <= BLOCK_BYTES
    rest = F.when(whole, 1).otherwise(F.ceil((F.col("all") - F.col("most")) / BLOCK_BYTES))
    count = F.when(whole, 1).otherwise(rest + F.ceil(F.col("most") / BLOCK_BYTES))
    plan = sums.where("labels > 1").select("bucket", "largest", rest.alias("rest"), count.alias("count"))
    chance, large = F.xxhash64("id", "bucket"), (F.col("label") == F.col("largest")) & (F.col("count") > 1)
    block = F.when(large, F.col("rest") + F.pmod(chance, F.col("count") - F.col("rest"))).otherwise(F.pmod(chance, F.col("rest")))
    dealt = members.join(plan, "bucket").withColumn("block", block)
    others = F.sequence(F.lit(0).cast("long"), F.when(large, F.col("rest")).otherwise(F.col("count")).cast("long") - 1)
    met = F.filter(others, lambda other: (other != F.col("block")) | (F.col("count") == 1))
    pairs = dealt.select("bucket", "id", "label", "block", F.explode(met).alias("other"))
    return pairs.select("bucket", "id", "label", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))


def near_classes(rows: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """``id`` and ``label`` of the rows (``_row``, ``text``) that have a near or exact duplicate; equal labels mark a class."""
    sketches = stored(rows.mapInArrow(_sketch, f"{ROW} long, w1 long, w2 long, bands array<long>"), "sketches")
    texts = stored(
        sketches.groupBy("w1", "w2").agg(F.min(ROW).alias("id"), F.count(F.lit(1)).alias("copies"), F.min_by("bands", ROW).alias("bands")), "texts"
    )
    buckets = texts.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(buckets.join(shared, "bucket"), "buckets")
    fame = stored(members.groupBy("id").agg(F.sum("size").alias("fame")), "bucket-sums")
    sets = stored(
        rows.join(fame.select(F.col("id").alias(ROW)), ROW, "left_semi").mapInArrow(_shingle_sets, "id long, bytes long, shingles binary"), "shingle-sets"
    )
    centres = members.join(fame, "id").groupBy("bucket").agg(F.max(F.struct("fame", "id"))["id"].alias("centre"))
    others = stored(members.join(centres, "bucket").where("id != centre").select("bucket", "id", "centre"), "bucket-members")
    labels = components(_linked(others.select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct(), sets, least))

    # The centres have been compared with all members of their buckets; what is left are pairs of others.
    named = renamed(others.select("bucket", "id", F.col("id").alias("label")), "label", labels)
    blocks = stored(_blocks(named.join(sets.select("id", "bytes"), "id")), "blocks")
    compared = blocks.join(sets.select("id", "shingles"), "id").groupBy("bucket", "i", "j").applyInArrow(_compared(least), "a long, b long")
    links = stored(compared, "links")
    if not links.isEmpty():
        labels = components(labels.select(F.col("id").alias("a"), F.col("label").alias("b")).unionByName(links))
    # Back from texts to rows: copies share the label of their text.
    final = texts.select("w1", "w2", "copies", "id").join(labels, "id", "left").where("copies > 1 OR label IS NOT NULL")
    classes = final.select("w1", "w2", F.coalesce("label", "id").alias("label"))
    return sketches.select(F.col(ROW).alias("id"), "w1", "w2").join(classes, ["w1", "w2"]).select("id", "label")


def near_duplicates(documents: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """The class of near duplicates of every document.

    Returns one row for each input row: its row number, ``doc_id``, ``class_id`` (smallest ``doc_id`` of the class), ``class_size`` and
    ``kept``. Documents are in one class if a chain of links of similarity ``least`` or more joins them. One row of a class is
    kept: that with the smallest ``doc_id`` (NULL last), and the first read of those. Texts without words, NULL
    included, are classes of their own. Other columns are ignored; an empty table gives an empty result.
    """
    return near_groups(numbered(documents, "doc_id", "text"), least)


def near_groups(rows: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """``near_duplicates`` of rows with stored numbers (``_row``, ``doc_id``, ``text``)."""
    ids = rows.select(ROW, "doc_id")
    classes = stored(near_classes(rows.select(ROW, "text"), least), "near-classes")
    named = classes.withColumnRenamed("id", ROW).join(ids, ROW)
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", ROW)
    groups = named.groupBy("label").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("class_size"))
    found = classes.withColumnRenamed("id", ROW).join(groups, "label")
    return ids.join(found, ROW, "left").select(
        ROW,
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1).cast("long")).alias("class_size"),
        (F.col("first").isNull() | (F.col(f"first.{ROW}") == F.col(ROW))).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row left of each class of near duplicates; columns stay as they are."""
    rows = held_rows(documents)
    return keep_rows(rows, near_groups(opened(rows, "doc_id", "text")).where("kept"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop(ROW)
