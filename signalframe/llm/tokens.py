"""Token ids of many texts, with the ids of words that come back remembered."""

from __future__ import annotations

import base64
import json
import os
import re
from itertools import chain

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Pre-tokenization of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer runs of white space overflow the stack of tiktoken's pattern matcher; the tokenizer encodes their texts.
LONG_SPACE = re.compile(r"(?<!\s)\s{10000}")
#: Words remembered by a worker; with their ids about 80 MB.
REMEMBERED = 300_000

_coders: dict[tuple[int, int], "TokenCoder"] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenCoder:
    """Byte-level BPE of whole texts as little-endian unsigned 32-bit ids.

    A space between two visible characters always starts a new pre-token, so the words between such
    spaces are encoded one by one and looked up when they return. Texts with other runs of white
    space next to a space are encoded in one piece. Texts that contain an added token of the tokenizer
    file, such as ``<|endoftext|>``, are encoded by the tokenizer itself, which gives that token its own id; so are texts with
    thousands of white space characters in a row.
    """

    def __init__(self, ranks: bytes, tokenizer: bytes | None = None):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.width = np.zeros(max(table.values()) + 1, dtype=np.int64)
        for token, rank in table.items():
            self.width[rank] = len(token)
        self.known: dict[str, bytes | None] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer.decode()) if tokenizer else None
        added = json.loads(tokenizer)["added_tokens"] if tokenizer else []
        self.added = re.compile("|".join(re.escape(token["content"]) for token in added) or r"(?!)")

    def _ids(self, text: str) -> np.ndarray:
        if self.tokenizer and len(text) >= 10000 and LONG_SPACE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4")

    def _learn(self, words: set[str]) -> None:
        """Encode new words, each with the space before it, in one call."""
        plain = [w for w in words if w and not w[0].isspace() and not w[-1].isspace() and not (len(w) > 10000 and LONG_SPACE.search(w))]
        self.known.update(dict.fromkeys(words))  # white space at a word's edge, or much of it: no lookup for its text
        ids = self._ids("".join(f" {w}" for w in plain))
        ends = np.cumsum([len(w.encode()) + 1 for w in plain], dtype=np.int64)
        cuts = np.searchsorted(np.cumsum(self.width[ids]), ends) + 1
        data, at = ids.tobytes(), 0
        for word, cut in zip(plain, (cuts * 4).tolist()):
            self.known[word] = data[at:cut]
            at = cut

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        special = {i: self.tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts) if self.added.search(t)}
        parts = [t.split(" ") for t in texts]
        new = set(chain.from_iterable(parts)) - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(chain.from_iterable(parts))
        self._learn(new)
        out = []
        for i, (text, words) in enumerate(zip(texts, parts)):
            if i in special:
                out.append(np.array(special[i], dtype="<u4").tobytes())
                continue
            ids = [self.known[w] for w in words[1:]]
            out.append(self._ids(text).tobytes() if None in ids else self._ids(words[0]).tobytes() + b"".join(ids))
        return out


def coder(ranks: bytes, tokenizer: bytes | None = None) -> TokenCoder:
    """The worker's coder for a vocabulary and its tokenizer file, built once."""
    key = hash(ranks), hash(tokenizer)
    if key not in _coders:
        _coders[key] = TokenCoder(ranks, tokenizer)
    return _coders[key]


def shared_file(spark: SparkSession, path: str):
    """A vocabulary or tokenizer file (a few MB), read once by the driver program and sent to the executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
