"""WARC archives of pages: write, index, and read selected records by byte ranges.

Writing yields an index with one row per record (file, offset, length, URL,
digest). Readers select records in the index alone; the chosen byte ranges are
then sorted and neighbouring ones are fetched with one read. Pages whose
payload another record already holds are written as revisit records that
refer to it and hold no payload.

Archives are gzip files with one member per record, so each record can be
read by itself. They are written through pyarrow's file systems, under a new
name for each attempt of a task: only files of successful attempts are named
in the index.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An archive is closed once it holds this many bytes.
ARCHIVE_BYTES = 64 << 20
#: Ranges at most this far apart are fetched with one read.
GAP_BYTES = 64 << 10
#: A read is not extended beyond this length.
READ_BYTES = 8 << 20

INDEX_SCHEMA = "page_id long, url string, file string, offset long, length long, payload_digest string, record_type string"
RECORD_SCHEMA = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a folder given as URI or absolute path."""
    return fs.FileSystem.from_uri(folder if re.match(r"\w+:", folder) else f"file://{os.path.abspath(folder)}")


def _address_lines(url: str) -> list[str]:
    """The headers for a URL, written as it is.

    One with control characters would break the header: these are
    percent-encoded, percent signs too, and a second header tells so.
    """
    if not re.search(r"[\x00-\x1f\x7f]", url):
        return [f"WARC-Target-URI: {url}"]
    encoded = re.sub(r"[\x00-\x1f\x7f%]", lambda m: f"%{ord(m[0]):02X}", url)
    return [f"WARC-Target-URI: {encoded}", "X-Target-URI-Encoded: yes"]


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> tuple[bytes, str]:
    """One compressed WARC record and its payload digest; with ``refers_to`` a revisit without payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    kind = "response" if refers_to is None else "revisit"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {_record_id(page_id)}", "WARC-Date: 1970-01-01T00:00:00Z",
        *(_address_lines(url) if url is not None else []),
        f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}",
        *([f"WARC-Refers-To: {_record_id(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", "",
    ]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush(), digest


def read_record(data: bytes) -> dict:
    """Fields of one compressed record; the payload is null for a revisit."""
    raw = zlib.decompress(data, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda urn: None if "none" in urn else int(re.search(r"-?\d+", urn)[0])
    kind, url = fields["WARC-Type"], fields.get("WARC-Target-URI")
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2] if kind == "response" else None
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), url) if "X-Target-URI-Encoded" in fields else url,
        "payload": payload,
        "payload_bytes": int(fields["X-Payload-Length"]) if payload is None else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if payload is None else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "record_type": kind,
        "refers_to": number(fields["WARC-Refers-To"]) if kind == "revisit" else None,
    }


def _writer(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for row in range(len(batch)):
                page_id, url, refers_to = (batch[c][row].as_py() for c in ("page_id", "url", "refers_to"))
                html = batch["html"][row].as_py()
                record, digest = write_record(page_id, url, (html or "").encode(), refers_to)
                if out is None:
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record)
                rows.append((page_id, url, name, at, len(record), digest, "response" if refers_to is None else "revisit"))
                at += len(record)
                if at >= ARCHIVE_BYTES:
                    out.close()
                    out = None
            yield _batch(rows, INDEX_TYPES)
        if out is not None:
            out.close()

    return run


INDEX_TYPES = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string())])
RECORD_TYPES = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages with ``refers_to``: the smallest page_id with the same payload, null for that page itself.

    Payloads under ``least_bytes`` are never shared. A null html is an empty
    payload. Rows without page_id refer to others but are referred to only by
    each other, as responses. Only digests are shuffled to find the
    originals; a payload that very many pages share is combined before the
    shuffle.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.when(F.octet_length(html) >= least_bytes, F.sha1(html.cast("binary"))).alias("_sha1"))
    # Payloads that occur once need no partner, so only repeated ones are joined back.
    first = own.where("_sha1 is not null").groupBy("_sha1").agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return own.join(first, "_sha1", "left").withColumn("refers_to", F.when(F.coalesce(F.col("page_id") != F.col("_first"), F.lit(True)), F.col("_first"))).drop("_sha1", "_first")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record per page (page_id, url, html) to archives in ``folder``, and their index to ``folder``/index."""
    store, root = _open_folder(folder)
    store.create_dir(root, recursive=True)
    mark_revisits(pages, least_bytes).mapInArrow(_writer(folder), INDEX_SCHEMA).write.parquet(f"{folder}/index")


def _reader(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        name, source = None, None
        for batch in batches:
            files, offsets, lengths = (batch[c].to_pylist() for c in ("file", "offset", "length"))
            start = 0
            while start < len(files):
                end, stop = start + 1, offsets[start] + lengths[start]
                while end < len(files) and files[end] == files[start] and offsets[end] - stop <= GAP_BYTES and offsets[end] + lengths[end] - offsets[start] <= READ_BYTES:
                    stop = max(stop, offsets[end] + lengths[end])
                    end += 1
                if files[start] != name:
                    if source is not None:
                        source.close()
                    name, source = files[start], store.open_input_file(f"{root}/{files[start]}")
                data = source.read_at(stop - offsets[start], offsets[start])
                at = offsets[start]
                yield _batch([tuple(read_record(data[offsets[i] - at : offsets[i] - at + lengths[i]]).values()) for i in range(start, end)], RECORD_TYPES)
                start = end
        if source is not None:
            source.close()

    return run


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that ``selected`` rows of an index name, read by sorted and merged byte ranges."""
    parts = int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = selected.select("file", "offset", "length").repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(_reader(folder), RECORD_SCHEMA)
