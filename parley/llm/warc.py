"""Web archives: pages to WARC files with revisit records, and back through a sequential reader."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.common import file_tasks, filesystem, look_up, stored

#: Bytes read from an archive at once.
CHUNK = 1 << 18

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:x-page:"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def digest_text(sha1: bytes) -> str:
    """A SHA-1 digest as archives write it, in bare upper-case base32."""
    return base64.b32encode(sha1).decode()


def record_bytes(page_id: object, url: str | None, payload: bytes, revisits: object | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response with the same one."""
    head = HTTP_HEAD % len(payload)
    block = head + (payload if revisits is None else b"")
    fields = {
        "WARC-Type": "response" if revisits is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "about:blank").split()),
        "WARC-Payload-Digest": "sha1:" + digest_text(hashlib.sha1(payload).digest()),
        "WARC-Block-Digest": "sha1:" + digest_text(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisits is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{PAGE_ID}{revisits}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def members(source: BinaryIO) -> Iterator[bytes]:
    """The uncompressed gzip members of a stream, one after the other, read in small steps."""
    held = source.read(CHUNK)
    while held:
        machine, parts = zlib.decompressobj(wbits=31), []
        while not machine.eof:
            if not held:
                raise ValueError("the archive ends inside a record")
            parts.append(machine.decompress(held))
            held = machine.unused_data if machine.eof else source.read(CHUNK)
        yield b"".join(parts)
        held = held or source.read(CHUNK)


def parse_record(member: bytes) -> dict:
    """Fields and payload of a record, framed by its content length and checked against its digests."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields["Content-Length"])
    block = rest[:size]
    if not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n":
        raise ValueError("a record is not framed by its content length")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    whole = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    ok = fields["WARC-Block-Digest"] == "sha1:" + digest_text(hashlib.sha1(block).digest()) and (
        revisit or (digest == digest_text(hashlib.sha1(payload).digest()) and len(payload) == whole))
    return {"id": fields["WARC-Record-ID"][1:-1].removeprefix(PAGE_ID), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "payload": None if revisit else payload, "payload_bytes": whole,
            "payload_digest": digest, "refers_to": fields.get("WARC-Refers-To", "")[1:-1].removeprefix(PAGE_ID), "intact": ok}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "2025-01-01T00:00:00Z",
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every page as a record, one gzip member each; the list of archives.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one
    with the largest id is a response and the others revisit it.  A null
    payload counts as empty and a null address becomes ``about:blank``; a
    page with a null id, or one that repeats the largest id, is a response.
    Pages that share an id but not a payload are told apart by the payload.
    Tasks write under names of their own; only listed archives count.
    """
    page = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    page = page.withColumn("code", F.xxhash64("html"))
    digests = stored(page.where(F.octet_length("html") >= min_revisit_bytes)
                     .select("id", "code", F.sha2(F.col("html").cast("binary"), 256).alias("digest")), "page-digests")
    groups = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    # The stored list's size decides whether the pages must be moved for it.
    revisits = stored(look_up(digests, groups, "digest", "id").where("id < refers_to").select("id", "code", "refers_to").distinct(), "revisits")

    def write(batches):
        import pyarrow as pa

        files, root = filesystem(folder)
        path, out, n = f"{root}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(path, compression=None)
                machine = zlib.compressobj(4, wbits=31)
                page_id, url, html, revisited = row
                out.write(machine.compress(record_bytes(page_id, url, html.encode(), revisited, date)) + machine.flush())
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "n_records": n}])

    written = page.join(revisits, ["id", "code"], "left").select("id", "url", "html", "refers_to")
    return stored(written.mapInArrow(write, "path string, n_records long"), "archives")


def read_archives(archives: DataFrame, id_type: str = "long", with_payload: bool = True) -> DataFrame:
    """Read listed archives record by record.

    ``(page_id, url, record_type, payload, payload_bytes, payload_digest,
    refers_to, intact)``: size and digest are those of the full payload, which
    a revisit doesn't repeat; ``intact`` tells whether digests and lengths
    hold.  ``with_payload=False`` leaves the payloads out.
    """
    names = ["id", "url", "record_type", *(["payload"] if with_payload else []), "payload_bytes", "payload_digest", "refers_to", "intact"]
    kinds = {"payload": "binary", "payload_bytes": "long", "intact": "boolean"}

    def read(batches):
        import pyarrow as pa

        types = {"binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}
        schema = pa.schema({n: types.get(kinds.get(n), pa.string()) for n in names})
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, inner = filesystem(path)
                with files.open_input_stream(inner, compression=None) as source:
                    rows, size = [], 0
                    for member in members(source):
                        rows.append(parse_record(member))
                        size += len(member) if with_payload else 300
                        if size > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    records = file_tasks(archives.select("path")).mapInArrow(read, ", ".join(f"{n} {kinds.get(n, 'string')}" for n in names))
    number = lambda name: F.nullif(name, F.lit("")).cast(id_type)
    return records.withColumns({"id": number("id"), "refers_to": number("refers_to")}).withColumnRenamed("id", "page_id")
