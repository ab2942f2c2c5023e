"""Web archives: pages written as one compressed member per record and read back one after another."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.storage import create_file, open_stream

READ_AT_ONCE = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_NAME = "urn:x-page:"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def digest_text(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<{RECORD_NAME}{'none' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    text = (name or "").strip("<>").removeprefix(RECORD_NAME)
    return None if text in ("", "none") else int(text)


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
                  date: str) -> bytes:
    """One record as a compressed member; a revisit keeps the response's headers and leaves out its payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (b"" if revisit else payload)
    target = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or "")
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _name(page_id)),
              ("WARC-Date", date), ("WARC-Target-URI", target), ("WARC-Payload-Digest", digest_text(payload)),
              ("WARC-Block-Digest", digest_text(block)), ("Content-Type", "application/http; msgtype=response")]
    if revisit:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _name(refers_to))]
    fields.append(("Content-Length", str(len(block))))
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(header.encode() + block + b"\r\n\r\n") + member.flush()


def _members(stream) -> Iterator[bytes]:
    """The decompressed members of a file; only the current one is held."""
    waiting = b""
    while True:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            waiting = waiting or stream.read(READ_AT_ONCE)
            if not waiting:
                if parts:
                    raise ValueError("the archive ends inside a record")
                return
            parts.append(member.decompress(waiting))
            waiting = b""
        waiting = member.unused_data
        yield b"".join(parts)


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record; lengths and digests are checked."""
    for data in _members(stream):
        header, found, rest = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        block = rest[:length]
        if not found or not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
            raise ValueError("a record's length does not match its content")
        if digest_text(block) != fields["WARC-Block-Digest"]:
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        yield fields, block


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write every page as a record and return the table of archive files.

    Of pages with equal payloads the one with the largest id is the response and all
    others are revisits that refer to it. Null payloads count as empty. Rows that repeat
    the largest id are each written as a response; a null id counts as smaller than any
    other. Ids are integers; other columns are ignored.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    rows.groupBy("digest").agg(F.max("id").alias("lead")).write.parquet(f"{folder}/leads")
    leads = spark.read.parquet(f"{folder}/leads")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, uri, records = None, None, 0
        for batch in batches:
            for page_id, url, text, lead in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None:
                    out, uri = create_file(folder, ".warc.gz")
                out.write(encode_record(page_id, url, text.encode("utf-8", "replace"), lead, page_id != lead, date))
                records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"uri": uri, "records": records}])

    written = (rows.join(leads, "digest").select("id", "url", "payload", "lead")
               .mapInArrow(write, "uri string, records long"))
    written.write.parquet(f"{folder}/archives")
    return spark.read.parquet(f"{folder}/archives")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives, each file read from front to back with one record in memory.

    Returns page_id, url, record_type, refers_to, payload_digest, payload_bytes (of the full
    payload, for revisits too) and payload (null for revisits, or everywhere without ``with_payload``).
    """
    columns = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                         ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                         ("payload", pa.binary())])

    def describe(fields: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        response = fields["WARC-Type"] == "response"
        if response and (len(payload) != size or digest_text(payload) != fields["WARC-Payload-Digest"]):
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
        return {"page_id": _page_id(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
                "record_type": fields["WARC-Type"], "refers_to": _page_id(fields.get("WARC-Refers-To")),
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": size,
                "payload": payload if response and with_payload else None}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                with open_stream(uri) as stream:
                    rows, size = [], 0
                    for fields, block in read_records(stream):
                        rows.append(describe(fields, block))
                        size += len(block) if with_payload else 100
                        if size > READ_AT_ONCE:
                            yield pa.RecordBatch.from_pylist(rows, columns)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, columns)

    files = archives.select("uri")
    return files.repartition(max(1, files.count())).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
              "payload_bytes long, payload binary")
