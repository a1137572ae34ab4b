"""Web archives: one gzip member per record, written and read by parallel tasks.

The reader goes through an archive once, in bounded pieces: it inflates member by member,
frames each record by its content length and checks digests as the payload passes.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroll.llm.shared_files import file_system

READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, verified boolean, payload binary"


def _record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    head = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as records into archives under `folder`; returns (path, records).

    pages: record_id (text without white space; null gets a random one that reads back as null), url, payload (binary; null: empty) and
    refers_to (the record that has the same payload, or null). A page that refers to another
    becomes a revisit record without the payload, all others response records. Each task
    writes one archive under a name of its own, and only archives that are returned count, so
    a repeated task adds no record. Line breaks and other controls in a url are percent-encoded.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(folder)
        name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    payload = row["payload"] or b""
                    url = row["url"] and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["url"])
                    digest = "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()
                    fields = {
                        "WARC-Record-ID": f"<{_urn(row['record_id'])}>", "WARC-Target-URI": url or None,
                        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": digest, "WARC-Payload-Length": str(len(payload)),
                    }
                    head = HTTP_HEAD % len(payload)
                    if row["refers_to"] is None:
                        out.write(_record("response", fields, head + payload))
                    else:
                        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{row['refers_to']}>"}
                        out.write(_record("revisit", fields, head))
                    records += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    columns = [F.col(c).cast("string").alias(c) for c in ("record_id", "url", "refers_to")]
    return pages.select(*columns, F.col("payload").cast("binary").alias("payload")).mapInArrow(write, "path string, records long")


class _Inflated:
    """The bytes of all gzip members of a stream, inflated as they are asked for."""

    def __init__(self, read: Callable[[int], bytes]):
        self.read_more, self.packed, self.plain = read, b"", bytearray()
        self.member = zlib.decompressobj(31)

    def _fill(self) -> bool:
        if self.member.eof:
            self.packed = self.member.unused_data
            self.member = zlib.decompressobj(31)
        self.packed = self.packed or self.read_more(READ_BYTES)
        if not self.packed:
            return False
        self.plain += self.member.decompress(self.packed, READ_BYTES)
        self.packed = self.member.unconsumed_tail
        return True

    def take(self, most: int) -> bytes:
        """Up to `most` bytes, and none only at the end."""
        while not self.plain and self._fill():
            pass
        out = bytes(self.plain[:most])
        del self.plain[:most]
        return out

    def until(self, mark: bytes) -> bytes:
        """All bytes up to and with the mark, or what is left."""
        at = -1
        while (at := self.plain.find(mark)) < 0 and self._fill():
            pass
        return self.take(at + len(mark) if at >= 0 else len(self.plain))


def read_records(read: Callable[[int], bytes], with_payload: bool = True) -> Iterator[dict]:
    """The records of an archive, in order, from a function that reads its next bytes.

    `verified` tells whether a response has its stated length and payload digest (null if it
    states no digest, and for revisits). Raises ValueError where a record does not start
    with a version line.
    """
    data = _Inflated(read)
    while head := data.until(b"\r\n\r\n"):
        if not head.startswith(b"WARC/"):
            raise ValueError(f"no record starts at {head[:40]!r}")
        lines = head.decode(errors="replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if ":" in line)}
        left = int(fields.get("content-length", 0))
        http = data.until(b"\r\n\r\n") if left and fields.get("content-type", "").startswith("application/http") else b""
        left -= len(http)
        digest, size, pieces = hashlib.sha1(), 0, []
        while size < left and (piece := data.take(min(READ_BYTES, left - size))):
            digest.update(piece)
            size += len(piece)
            if with_payload:
                pieces.append(piece)
        whole = size == left and data.until(b"\r\n\r\n") == b"\r\n\r\n"
        stated = fields.get("warc-payload-digest")
        revisit = fields.get("warc-type") == "revisit"
        found = "sha1:" + b32encode(digest.digest()).decode()
        yield {
            "record_id": _id(fields.get("warc-record-id")), "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": _id(fields.get("warc-refers-to")),
            "payload_bytes": int(fields.get("warc-payload-length", 0)) if revisit else size,
            "payload_digest": _hex(stated) if revisit else digest.hexdigest(),
            "verified": None if revisit or stated is None else whole and stated == found,
            "payload": b"".join(pieces) if with_payload and not revisit else None,
        }


def _hex(digest: str | None) -> str | None:
    """A stated SHA-1 digest in lower-case hex."""
    return digest and b32decode(digest.removeprefix("sha1:")).hex()


def _urn(record_id: str | None) -> str:
    return f"urn:uuid:{uuid.uuid4()}" if record_id is None else f"urn:page:{record_id}"


def _id(text: str | None) -> str | None:
    return text and (None if text.startswith("<urn:uuid:") else text.strip("<>").removeprefix("urn:page:"))


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives in column `path`; each archive is read by one task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split(" ")[0] for x in RECORD.split(", ")]
        kinds = {"payload_bytes": pa.int64(), "verified": pa.bool_(), "payload": pa.binary()}
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = file_system(path)
                with store.open_input_stream(name, compression=None) as data:
                    some, size = [], 0
                    for record in read_records(data.read, with_payload):
                        some.append(record)
                        size += 500 + len(record["payload"] or b"")
                        if size > 8 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(some, schema)
                            some, size = [], 0
                    if some:
                        yield pa.RecordBatch.from_pylist(some, schema)

    return archives.select("path").mapInArrow(read, RECORD)


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """(record_id, url, payload, refers_to) of pages: page_id, url, html.

    Of pages with equal html of at least `least_bytes` bytes, that with the largest page_id
    is stored whole and the others refer to it. Null html is empty. Pages without an id are
    always stored whole; rows that share an id and html are one page twice, both whole.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    marked = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    long = F.octet_length("payload") >= least_bytes
    copies = marked.where(long).groupBy("digest").agg(F.max("page_id").alias("last"), F.min("page_id").alias("least")).where("least < last")
    later = (F.col("last") != F.col("page_id")) & long
    return marked.join(copies.select("digest", "last"), "digest", "left").select(
        F.col("page_id").alias("record_id"), "url", "payload", F.when(later, F.col("last")).alias("refers_to")
    )
