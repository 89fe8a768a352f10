"""Conversations as training text with a token mask for the assistant's turns.

A conversation is rendered whole and encoded once. The tokenizer reports where
each token stands in the text; the turns' places are known from rendering, so a binary
search in the sorted token places gives the tokens to train on.

Turns stand between control strings, ``<|turn|>role<|text|>text<|end|>``, each one token of its own. A
``<|`` in a role or text gets a backslash after its ``<`` and one more if it has some, which reading takes away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from signalframe.llm.tokens import tokenizer_file

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"
_TURNS = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)

_tokenizers: dict[int, Tokenizer] = {}


def escaped(text: str) -> str:
    """``text`` without control strings."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def chat_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, with the control strings as tokens after its vocabulary; built once a worker."""
    key = hash(definition)
    if key not in _tokenizers:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.add_special_tokens([AddedToken(t, special=True, normalized=False) for t in (TURN, TEXT, END)])
        _tokenizers[key] = tokenizer
    return _tokenizers[key]


def rendered(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text, and where in it each assistant text stands."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escaped(role)}{TEXT}", escaped(text)
        if role == ASSISTANT:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def token_spans(offsets: np.ndarray, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """For each text span the range of tokens in it; ``offsets`` holds the tokens' starts and ends in order."""
    if not spans or not len(offsets):
        return [(0, 0)] * len(spans)
    starts, ends = np.array(spans).T
    first = np.searchsorted(offsets[:, 1], starts, side="right")
    last = np.searchsorted(offsets[:, 0], ends, side="left")
    return list(zip(first.tolist(), np.maximum(first, last).tolist()))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    return [(unescaped(role), unescaped(body)) for role, body in _TURNS.findall(text)]


def masked_texts(ids: list[int], spans: list[tuple[int, int]], tokenizer: Tokenizer) -> list[str]:
    """The texts under the mask, from the token ids alone."""
    return [unescaped(tokenizer.decode(ids[a:b], skip_special_tokens=False)) for a, b in spans]


def formatted_conversations(conversations: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``text``, ``ids`` and ``loss_spans`` (ranges of ids to train on).

    Turns are ordered by ``turn`` (NULL first), equal ones by role and text; repeated rows are repeated turns. NULL roles and texts
    are empty. Rows without a ``conv_id`` are conversations of one turn. A conversation is held by one task, since
    it is encoded whole. Other columns are ignored.
    """
    with open(tokenizer_path or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = conversations.sparkSession.sparkContext.broadcast(file.read())  # under 2 MB
    ids_type = dict(conversations.dtypes)["conv_id"]
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    turns = (
        conversations.select("conv_id", alone.alias("_alone"), "turn", "role", "text")
        .groupBy("conv_id", "_alone")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    )

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(definition.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                texts, ids, masks = [], [], []
                for conversation in batch["turns"].to_pylist():
                    text, spans = rendered([(t["role"] or "", t["text"] or "") for t in conversation])
                    tokens = tokenizer.encode(text, add_special_tokens=False)
                    texts.append(text)
                    ids.append(tokens.ids)
                    masks.append([{"first": a, "last": b} for a, b in token_spans(np.array(tokens.offsets), spans)])
                span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
                yield pa.RecordBatch.from_arrays(
                    [batch["conv_id"], pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(span))],
                    names=["conv_id", "text", "ids", "loss_spans"],
                )

    return turns.select("conv_id", "turns").mapInArrow(
        render, f"conv_id {ids_type}, text string, ids array<int>, loss_spans array<struct<first int, last int>>"
    )


def conversation_digests(formatted: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Read formatted conversations back: digests of all turns and of the text under the mask.

    ``turns_sha256`` covers role and text of every turn, each followed by a line feed; ``loss_sha256`` the
    assistant's texts, one after the other; ``loss_chars`` and ``formatted_chars`` count code points.
    """
    with open(tokenizer_path or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = formatted.sparkSession.sparkContext.broadcast(file.read())
    ids_type = dict(formatted.dtypes)["conv_id"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(definition.value)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = read_turns(row["text"])
                loss = "".join(masked_texts(row["ids"], [(s["first"], s["last"]) for s in row["loss_spans"]], tokenizer))
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((row["conv_id"], len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(row["text"])))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            types = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)], names=names)

    schema = f"conv_id {ids_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(digest, schema)
