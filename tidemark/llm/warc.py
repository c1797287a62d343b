"""Web archives in Zstandard: one frame for each record, a dictionary in front.

An archive starts with a skippable frame that holds the dictionary all its
records are compressed with, then has one frame for each WARC record, so a
reader can decode any record alone. Pages with equal payloads are stored once;
the others are ``revisit`` records that name the first.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_output_dir

DICTIONARY_MAGIC = 0x184D2A5D
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST_SCHEMA = "path string, n_records long"
RECORD_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, payload binary")


def mark_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Payload, digest and record type of each page (page_id, url, html).

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest page_id is the response and ``refers_to`` of the others. Rows
    that repeat that page are responses too. A null html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    firsts = (
        pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
        .where(F.col("size") >= min_bytes)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where(F.col("n") > 1).select("digest", "first")
    )
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return records.join(firsts, "digest", "left").select("page_id", "url", "payload", "digest", first.alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on ``samples``, or none where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples) if len(samples) > 8 else None
    except zstandard.ZstdError:
        return None


def write_archives(records: DataFrame, folder: str, archive_bytes: int = 64 << 20, dictionary_bytes: int = 64 << 10,
                   sample_bytes: int = 4 << 20) -> DataFrame:
    """Write the rows of :func:`mark_revisits` as archives below ``folder``.

    An archive ends after ``archive_bytes`` of records. Its dictionary is trained
    on its first ``sample_bytes``. Names are new for each attempt of a task, and
    the manifest (path, n_records), itself a table in ``folder``, lists only what
    successful tasks wrote, so a task that runs again leaves no record twice.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for part in range(0, b.num_rows, 256) for r in
                zip(*(b.slice(part, 256)[c].to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to"))))
        waiting = next(rows, None)
        while waiting is not None:
            samples, held = [], 0
            while waiting is not None and held < sample_bytes:
                samples.append(_record(*waiting, date))
                held += len(samples[-1])
                waiting = next(rows, None)
            known = _dictionary(samples, dictionary_bytes)
            pack = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True).compress
            fs, place = pafs.FileSystem.from_uri(folder)
            name = f"{uuid.uuid4().hex}.warc.zst"
            with fs.open_output_stream(f"{place}/{name}") as out:
                if known is not None:
                    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(known.as_bytes())) + known.as_bytes())
                n = len(samples)
                for record in samples:
                    out.write(pack(record))
                del samples
                while waiting is not None and held < archive_bytes:
                    record = _record(*waiting, date)
                    out.write(pack(record))
                    n, held, waiting = n + 1, held + len(record), next(rows, None)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [n]})

    fs, place = pafs.FileSystem.from_uri(folder)
    fs.create_dir(place, recursive=True)
    records.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return records.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _frames(stream, chunk: int = 1 << 16) -> Iterator[bytes]:
    """The records of one archive, each from its own frame."""
    data = stream.read(8)
    known = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", data[4:])[0]
        content = stream.read(size)
        if len(content) != size:
            raise ValueError("the dictionary frame is cut short")
        if content[:4] == zstandard.FRAME_HEADER:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        known, data = zstandard.ZstdCompressionDict(content), stream.read(chunk)
    reader = zstandard.ZstdDecompressor(dict_data=known)
    while data:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the last record is cut short")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(chunk)
        yield b"".join(parts)
        data = data or stream.read(chunk)


def _fields(head: bytes, first: bytes) -> dict[str, str]:
    lines = head.split(b"\r\n")
    if not lines[0].startswith(first):
        raise ValueError(f"{lines[0][:40]!r} where {first!r} starts a header")
    pairs = (line.decode().partition(":") for line in lines[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def parse_record(record: bytes) -> dict:
    """One WARC record as a row of ``RECORD_SCHEMA``; raises ValueError if its headers, lengths or digest disagree."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head, b"WARC/1.")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block has {len(rest) - 4} bytes, its header says {size}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    stated = int(_fields(http, b"HTTP/1.")["content-length"])
    digest, kind = fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"]
    if kind == "response" and (len(payload) != stated or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload is not what its headers state")
    return {"page_id": _page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "payload_bytes": stated,
            "payload_digest": digest, "record_type": kind, "refers_to": _page(fields.get("warc-refers-to")),
            "payload": payload if kind == "response" else None}


def read_archives(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives that ``manifest`` (path, n_records) lists.

    Archives are read as streams, a record at a time. Damage (a cut frame, a
    wrong length or digest, a missing record) fails the job. Revisit records
    have no payload; without ``with_payload`` responses leave it out too.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, expected in ((r["path"], r["n_records"]) for b in batches for r in b.to_pylist()):
            fs, place = pafs.FileSystem.from_uri(path)
            rows, held, n = [], 0, 0
            with fs.open_input_stream(place) as stream:
                for record in _frames(stream):
                    rows.append(parse_record(record))
                    if not with_payload:
                        rows[-1]["payload"] = None
                    n, held = n + 1, held + len(record)
                    if len(rows) >= 5000 or held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
            if n != expected:
                raise ValueError(f"{path} has {n} records, the manifest says {expected}")
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    # An archive for each task, however few bytes the manifest itself has.
    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(parts, "path").mapInArrow(read, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives in a new shared folder; returns the manifest."""
    return write_archives(mark_revisits(pages), new_output_dir(spark, "warc"))
