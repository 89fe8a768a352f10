"""Web archives: WARC records, each its own Zstandard frame, with a dictionary built from the records.

An archive starts with a skippable frame that holds the dictionary, so every
file can be read on its own, from any record's frame. Pages whose payload was already archived become
``revisit`` records that name the record with the payload.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.tables import ROW, numbered, stored
from signalframe.operators.broadcast import broadcast_if_small
from signalframe.session import fresh_dir
from signalframe.sources.tables import read_table

#: Number that starts the skippable frame with the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
#: Records of an archive's start from which its dictionary is built: at most so many bytes.
SAMPLE_BYTES = 4 * 1024 * 1024
#: An archive is closed once it is this large.
ARCHIVE_BYTES = 256 * 1024 * 1024
#: Smaller payloads are always archived in full.
MIN_REVISIT_BYTES = 100

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORD_ID = "<urn:page:{}>"


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all executors share, and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder) if ":" in folder else f"file://{folder}")


def _record(page: dict, date: str) -> bytes:
    """One WARC record; ``first_id`` is set for pages whose payload another record holds."""
    revisit = page["revisit"]
    block = _HTTP.format(page["payload_bytes"]).encode()
    if not revisit:
        block += (page["html"] or "").encode()
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "about:blank")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_RECORD_ID.format('' if page['page_id'] is None else page['page_id'])}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha256:{page['payload_digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {_RECORD_ID.format('' if page['first_id'] is None else page['first_id'])}",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary of some records; empty where they are too few to build one."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, records)) // 8), records, k=1024, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archive(records: Iterator[bytes], out) -> int:
    """Write records to one archive until it is full or they end; returns their number."""
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    words = dictionary(held)
    if words:
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)
    press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words) if words else None)
    n = written = 0
    for record in held:
        written += out.write(press.compress(record))
        n += 1
    while written < ARCHIVE_BYTES and (record := next(records, None)) is not None:
        written += out.write(press.compress(record))
        n += 1
    return n


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive."""
    start = source.read(8)
    words = None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        words = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", start)[1]))
    else:
        source.seek(0)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=words).stream_reader(source, read_across_frames=True), 1 << 16)
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record does not end where its length says")
        yield headers, block


def archived(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives in ``folder``, which all executors share; returns ``path`` and ``records`` of each.

    Of pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one with the smallest ``page_id`` holds it, the others refer
    to it. A NULL ``html`` is an empty payload, a NULL ``page_id`` the smallest; of rows that repeat a page, the first read holds
    the payload. A task that is run again writes new files; the result lists only those that count.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    source = numbered(pages, "page_id", "url", "html")
    digests = source.select(ROW, "page_id", F.sha2(payload, 256).alias("payload_digest"), F.octet_length(payload).alias("_n"))
    first = digests.where(F.col("_n") >= MIN_REVISIT_BYTES).groupBy("payload_digest").agg(F.count(F.lit(1)).alias("_copies"), F.min(F.struct("page_id", ROW)).alias("_first"))
    repeated = broadcast_if_small(stored(first.where("_copies > 1").select("payload_digest", "_first"), "repeated-payloads"))
    rows = source.select(
        "*", F.sha2(payload, 256).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes")
    )
    rows = rows.join(repeated, "payload_digest", "left").select(
        "page_id", "url", "html", "payload_digest", "payload_bytes",
        F.coalesce(F.col(f"_first.{ROW}") != F.col(ROW), F.lit(False)).alias("revisit"),
        F.col("_first.page_id").alias("first_id"),
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        records = (_record(page, date) for batch in batches for i in range(0, batch.num_rows, 100) for page in batch.slice(i, 100).to_pylist())
        for record in records:
            store.create_dir(root, recursive=True)
            path = f"{root}/pages-{uuid.uuid4().hex}.warc.zst"

            def rest(record=record):
                yield record
                yield from records

            with store.open_output_stream(path, compression=None) as out:
                n = write_archive(rest(), out)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([n], pa.int64())})

    return stored(rows.mapInArrow(write, "path string, records long"), "archive-list")


def archive_records(archives: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """Every record of the ``archives`` in ``folder``: page, payload length and digest, record type and the page it refers to.

    The payload of each response is hashed again; one that doesn't match its header is an error.
    """

    def page(record_id: str | None) -> str | None:
        return (record_id or "")[len("<urn:page:") : -1] or None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows = []
                with store.open_input_file(path) as source:
                    for headers, block in read_archive(source):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["warc-payload-digest"].removeprefix("sha256:")
                        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                        if headers["warc-type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                            raise ValueError(f"damaged payload of {headers['warc-record-id']} in {path}")
                        rows.append((page(headers["warc-record-id"]), size, digest, headers["warc-type"], page(headers.get("warc-refers-to"))))
                types = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string())
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    tasks = max(1, archives.count())
    found = archives.repartition(tasks).mapInArrow(
        read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    )
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page below the session's shared folder, then read the archives back."""
    pages = read_table(spark, tables_dir, "pages")
    folder = fresh_dir(spark, "page-archives")
    return archive_records(archived(pages, folder), folder, dict(pages.dtypes)["page_id"])
