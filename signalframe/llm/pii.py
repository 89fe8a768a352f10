"""Personal data in texts, found by expanding anchors.

One pass of an Aho-Corasick automaton finds the characters and words that
personal data cannot do without: at-signs, plus signs, digits, URL schemes and cues like
"IBAN". At each anchor a small parser expands to the left and right and validates what it found.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from signalframe.sources.tables import read_table

#: Kinds counted in the result, then those that only add spans, in the order of ``spans``.
BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("account", "address", "login", "secret")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Usual spellings, tried where other numbers next to a card or phone number spoil the run of digits.
_PLAIN_CARD = re.compile(r"(?<![0-9.])(?:[0-9]{16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9.])")
_PLAIN_PHONE = re.compile(r"\+[0-9]{1,3}(?:[ -]?\([0-9]{1,4}\))?(?:[ -][0-9]{2,4}){1,4}(?![0-9.])")
_IBAN = re.compile(r"[^A-Za-z0-9]{1,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_LOGIN = re.compile(r"[^\s/@:]{1,64}:[^\s/@]{1,64}@[A-Za-z0-9.-]+")
_SECRET = re.compile(r"[A-Za-z_]{0,8}\s{0,2}[=:]\s{0,2}[\"']?([A-Za-z0-9_+/=-]{20,})")
_HOUSE = re.compile(r"[0-9]{1,5}[A-Za-z]? (?:[A-Z][a-z]+ ){1,3}$")

_CUES = {
    "account": ("IBAN", "Iban", "iban"),
    "address": ("Street", "Avenue", "Road", "Boulevard", "Lane"),
    "login": ("://",),
    "secret": ("token", "Token", "TOKEN", "secret", "Secret", "SECRET", "api_key", "API_KEY", "password", "PASSWORD"),
}


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for text in ["@", "+", *"0123456789"]:
        found.add_word(text, ("digit" if text.isdigit() else text, 1))
    for kind, cues in _CUES.items():
        for cue in cues:
            found.add_word(cue, (kind, len(cue)))
    found.make_automaton()
    return found


_ANCHORS = _anchors()


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 16 <= len(digits) <= 19 and luhn(digits)


def _iban(text: str) -> bool:
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _local_start(text: str, at: int, first: int) -> int:
    """Start of the address characters that end at ``at``, not before ``first``."""
    start = at
    while start > first:
        part = text[max(first, start - 64) : start]
        kept = len(part.rstrip(_LOCAL))
        start -= len(part) - kept
        if kept:
            break
    return start


def personal_data(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Spans (kind, start, end in code points) of the base kinds, and the added ones."""
    base, added = [], []
    done = dict.fromkeys((*BASE_KINDS, *ADDED_KINDS, "digits"), 0)

    def add(kind: str, start: int, end: int) -> None:
        added.append((kind, start, end))
        done[kind] = max(done[kind], end)

    for last, (kind, width) in _ANCHORS.iter(text):
        at = last - width + 1
        if kind == "digit":
            if at < done["digits"]:
                continue
            done["digits"] = _DIGITS.match(text, at).end()
            if at >= done["ip"] and (m := _IP.match(text, at)):
                done["ip"] = m.end()
                if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                    base.append(("ip", at, m.end()))
            if at >= done["card"] and (m := _CARD.match(text, at)):
                done["card"] = m.end()
                if _card(m[0]):
                    base.append(("card", at, m.end()))
                elif m.end() - at > 16:
                    added += [("card", *p.span()) for p in _PLAIN_CARD.finditer(text, at, min(len(text), m.end() + 1)) if p.end() <= m.end() and _card(p[0])]
        elif kind == "@":
            start = _local_start(text, at, done["email"])
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                done["email"] = m.end()
                base.append(("email", start, m.end()))
        elif kind == "+":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                done["phone"] = m.end()
                if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                    base.append(("phone", at, m.end()))
                elif (p := _PLAIN_PHONE.match(text, at)) and 8 <= sum(c.isdigit() for c in p[0]) <= 15:
                    added.append(("phone", at, p.end()))
        elif at >= done[kind]:
            if kind == "account" and (m := _IBAN.match(text, last + 1)) and _iban(m[1]):
                add(kind, *m.span(1))
            elif kind == "address" and (m := _HOUSE.search(text, max(0, at - 80), at)):
                add(kind, m.start(), last + 1)
            elif kind == "login" and (m := _LOGIN.match(text, last + 1)):
                add(kind, *m.span())
            elif kind == "secret" and (m := _SECRET.match(text, last + 1)):
                add(kind, *m.span(1))
    return base, added


def _joined(spans: list[tuple[str, int, int]]) -> str:
    order = {kind: i for i, kind in enumerate(BASE_KINDS + ADDED_KINDS)}
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (order[s[0]], s[1:])))


def personal_data_spans(documents: DataFrame) -> DataFrame:
    """Personal data of every document.

    Returns ``doc_id``, the number of base finds of each kind (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256``
    (of the base spans) and ``spans``: all spans as ``kind:start:end``, comma-joined. A NULL text is empty. Repeated rows
    are searched alike, an empty table gives an empty result, other columns are ignored.
    """
    ids = dict(documents.dtypes)["doc_id"]
    names = ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in pc.fill_null(batch["text"], "").to_pylist():
                base, added = personal_data(text)
                kinds = [kind for kind, _, _ in base]
                rows.append((*map(kinds.count, BASE_KINDS), hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(base + added)))
            types = [pa.int64()] * 4 + [pa.string()] * 2
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=names)

    schema = f"doc_id {ids}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return documents.select("doc_id", "text").mapInArrow(search, schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_spans(read_table(spark, tables_dir, "documents"))
