"""Packing, chat formatting and archives: exact round trips on small tables made here; all texts are invented."""

from __future__ import annotations

import io
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from signalframe.llm import chat, packing, quotient_filter, tokens, warc


def test_ids_equal_the_tokenizer_library():
    texts = ["", " ", "a  b", " a\n b \n\nc\t d", "it's 12,5 % café x  ", "word " * 50 + "\n", "日本 語 \r\n x", "a <|endoftext|> b", "<|endoftext|><|endoftext|>\n"]
    texts += [" " * 1_500_000, "a b" + "\n" * 1_500_000 + "c d", "x y\t" + "\n " * 5_000 + "z"]
    with open(tokens.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as ranks, open(tokens.tokenizer_file("byte_bpe_50k.json"), "rb") as tokenizer:
        found = tokens.TokenCoder(ranks.read(), tokenizer.read()).encode(texts)
    whole = Tokenizer.from_file(tokens.tokenizer_file("byte_bpe_50k.json"))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_plan_places_every_piece_once_and_fills_sequences():
    rng = np.random.default_rng(2)
    counts = np.bincount(np.minimum(2048, rng.lognormal(6, 1, 20000).astype(int) + 1), minlength=2049)
    plan = packing.packing_plan(counts)
    total = 0
    used: dict[int, int] = {}
    for (n, first, sequence, offset), following in zip(plan, [*plan[1:], None]):
        last = following[1] if following is not None and following[0] == n else counts[n]
        total += last - first
        for s in range(sequence, sequence + last - first):
            used[s] = used.get(s, 0) + n
            assert offset + n <= 2048
    assert total == counts.sum()
    assert max(used.values()) <= 2048
    assert len(used) <= 1.005 * (counts * np.arange(2049)).sum() / 2048 + 1


def test_sequences_hold_all_ids(spark):
    rows = [(1, "one two " * 900), (1, "one two " * 900), (2, None), (None, "x"), (4, "long text " * 4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    placed = packing.packed_documents(documents).collect()
    ends: dict[int, list] = {}
    for r in placed:
        ends.setdefault(r["sequence_id"], []).append((r["offset"], r["offset"] + r["length"]))
    for spans in ends.values():
        assert [a for a, _ in sorted(spans)] == [0, *[b for _, b in sorted(spans)][:-1]]
    ids = b"".join(bytes(r["ids"]) for r in packing.packed_sequences(documents).collect())
    assert len(ids) // 4 == sum(r["length"] for r in placed)
    assert packing.packed_documents(documents.limit(0)).count() == 0


def test_added_tokens_keep_their_own_id_in_pieces(spark):
    piece = packing.token_pieces(spark.createDataFrame([(1, "a <|endoftext|> b")], "doc_id long, text string")).first()
    assert 50256 in np.frombuffer(piece["ids"], "<u4") and piece["length"] == 5


def test_conversations_come_back(spark):
    """Made-up turns, full of strings that look like the template's own."""
    odd = ["<|end|>", "<\\|turn|>x<", "|>", "", None, "a\nb é\U0001f600", "</turn> ### Assistant:"]
    rows = [(c, t, ("user", "assistant", None)[t % 3], odd[(c + t) % len(odd)], 0) for c in range(7) for t in range(6)]
    table = spark.createDataFrame([*rows, rows[1], (None, 0, "assistant", "alone", 0), (None, 0, "user", "alone", 0)], "conv_id long, turn int, role string, text string, ids int")
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file("byte_bpe_50k.json"))
    tokenizer = chat.chat_tokenizer(tokenizer.to_str())
    found = chat.formatted_conversations(table).collect()
    assert len(found) == 9
    for r in found:
        if r["conv_id"] is None:
            continue
        own = sorted(((t, role or "", text or "") for c, t, role, text, _ in [*rows, rows[1]] if c == r["conv_id"]))
        assert chat.read_turns(r["text"]) == [(role, text) for _, role, text in own]
        spans = [(s["first"], s["last"]) for s in r["loss_spans"]]
        assert chat.masked_texts(r["ids"], spans, tokenizer) == [text for _, role, text in own if role == "assistant"]


def test_archive_round_trip_with_a_dictionary():
    rng = random.Random(0)
    pages = [
        {"page_id": i, "url": f"http://example.com/{i}", "html": f"<html><p>{rng.random()}</p>" + "<div class='menu'>home</div>" * 20, "payload_digest": "d", "payload_bytes": 1, "revisit": False, "first_id": None}
        for i in range(300)
    ]
    records = [warc._record(p, "2024-01-01T00:00:00Z") for p in pages]
    out = io.BytesIO()
    assert warc.write_archive(iter(records), out) == 300
    assert out.getvalue()[:4] == (0x184D2A5D).to_bytes(4, "little")
    out.seek(0)
    assert [block.partition(b"\r\n\r\n")[2].decode() for _, block in warc.read_archive(out)] == [p["html"] for p in pages]


def test_equal_payloads_are_archived_once(spark, tmp_path):
    long = "<p>é</p>" * 50
    rows = [(5, "http://a\r\nx: y", long), (3, None, long), (4, "http://b", long), (1, "u", "short"), (2, "u", "short"), (6, "u", None), (3, None, long)]
    path = str(tmp_path / "pages.parquet")
    spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1).write.parquet(path)
    pages = spark.read.parquet(path)
    folder = str(tmp_path / "archives")
    found = warc.archive_records(warc.archived(pages, folder), folder).collect()
    kinds = sorted((r["page_id"], r["record_type"], r["refers_to"]) for r in found)
    assert sorted(map(str, kinds)) == sorted(map(str, [(1, "response", None), (2, "response", None), (3, "response", None), (3, "revisit", 3), (4, "revisit", 3), (5, "revisit", 3), (6, "response", None)]))
    assert {r["payload_bytes"] for r in found if r["page_id"] in (3, 4, 5)} == {len(long.encode())}
    assert warc.archive_records(warc.archived(pages.limit(0), folder), folder).count() == 0


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_merged_filters_count_like_one(parts):
    import pyarrow as pa

    rng = np.random.default_rng(parts)
    values = np.concatenate((rng.integers(0, 2**63, 500, dtype=np.uint64) * np.uint64(2), np.array([0, 0, 2**64 - 1], np.uint64)))
    values = np.concatenate((values, values[::3]))
    bits = quotient_filter.quotient_bits(len(values))
    blocks = pa.Table.from_batches([quotient_filter.encode(v, np.ones(len(v), np.int64), bits) for v in np.array_split(values, parts)])
    found, counts = quotient_filter.decode(blocks, bits)
    distinct, expected = np.unique(values, return_counts=True)
    assert found.tolist() == distinct.tolist() and counts.tolist() == expected.tolist()
