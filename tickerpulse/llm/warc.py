"""Write web pages as WARC archives and read archives record by record.

Each record is a gzip member of its own. Of records with equal payloads the one with the
smallest id is a ``response``; the others are ``revisit`` records that name it and leave
the payload out. Spark's text writer and reader carry the bytes, so archives can lie on any
storage that Spark reaches, and a lost task leaves no file behind. The files
are gzipped WARC whatever their names end in.

Members begin with the same ten bytes, which serve the reader as its line separator: a
large archive is read by many tasks, each going through its part in order. A member is
inflated piece by piece; the content length tells where a record ends, and the block's
digest is checked, as is the payload's where it is present.

Nulls and odd rows: a null page counts as an empty payload and a null URL gives no target
header; a null id is never another record's response while a non-null one exists; rows
that repeat the smallest id are all responses; an empty table gives no records.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BytesIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.rows import joined_to_groups, read_table, small_arrow_batches, stored
from tickerpulse.session import job_folder

FILE_RECORDS = 1_000_000
MEMBER_START = zlib.compress(b"", wbits=31)[:10]
READ_BYTES = 1 << 20
URN = "urn:page:"
RECORD = "record_id string, refers_to string, url string, record_type string, payload_bytes long, payload_digest string, digest_ok boolean, payload binary"
URL_SIGNS = "!#$%&'()*+,/:;=?@[]~"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: object, url: str | None, payload: bytes, refers_to: object, revisit: bool, date: str) -> bytes:
    """One record as a gzip member."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    def named(i: object) -> str:
        return f"<{URN}{'' if i is None else i}>"

    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": named(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=URL_SIGNS),
        "WARC-Refers-To": named(refers_to) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None) + "\r\n"
    pack = zlib.compressobj(wbits=31)
    return pack.compress(text.encode() + block + b"\r\n\r\n") + pack.flush()


def one_zero_short(member: bytes) -> bytes:
    """A gzip member without its last byte, the highest of the content's length, which the
    text writer puts back as its line end. From 16 MB on that byte is not zero, and an
    empty member follows."""
    return (member if member[-1] == 0 else member + zlib.compress(b"", wbits=31))[:-1]


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", file_records: int = FILE_RECORDS) -> None:
    """Write a record per row into the new ``folder``. Equal payloads of fewer than
    ``revisit_from`` bytes are all responses."""
    small_arrow_batches(pages.sparkSession)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    firsts = stored(rows.groupBy("sha").agg(F.min("id").alias("first"), F.count("*").alias("held")), "first_payloads")
    again = ~F.col("id").eqNullSafe(F.col("first")) & (F.length("payload") >= revisit_from)
    joined = joined_to_groups(rows, firsts, ["sha"], "held")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    @F.arrow_udf("binary")
    def packed_record(ids: pa.Array, urls: pa.Array, payloads: pa.Array, first: pa.Array, revisit: pa.Array) -> pa.Array:
        columns = (c.to_pylist() for c in (ids, urls, payloads, first, revisit))
        return pa.array([one_zero_short(record(*row, date)) for row in zip(*columns)], pa.binary())

    lines = joined.select(packed_record("id", "url", "payload", "first", again).cast("string").alias("value"))
    lines.write.option("lineSep", "\0").option("maxRecordsPerFile", file_records).text(folder)


def inflated(stream, size: int = READ_BYTES) -> Iterator[bytes]:
    """The content of a file of gzip members, in pieces of bounded size."""
    member, data = zlib.decompressobj(wbits=31), b""
    while data := data or stream.read(size):
        yield member.decompress(data, size)
        data = member.unconsumed_tail or member.unused_data
        if member.eof:
            member = zlib.decompressobj(wbits=31)


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record."""
    held = bytearray()

    def fill(enough) -> bool:
        while not enough():
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(lambda: b"\r\n\r\n" in held):
        end = held.index(b"\r\n\r\n")
        lines = held[:end].decode().split("\r\n")
        head = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        size = end + 4 + int(head["content-length"])
        if not fill(lambda: len(held) >= size + 4):
            raise EOFError("the archive ends within a record")
        yield head, bytes(held[end + 4 : size])
        del held[: size + 4]


def parsed(head: dict[str, str], block: bytes) -> dict:
    """A row for one record; ``payload`` is null for a revisit."""
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next((int(v) for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")) if k.lower() == b"content-length"), len(payload))
    whole = head["warc-type"] != "revisit"
    claimed = head["warc-payload-digest"].removeprefix("sha1:")
    right = head["warc-block-digest"] == f"sha1:{digest(block)}" and (not whole or claimed == digest(payload))

    def bare(name: str) -> str | None:
        return head.get(name, "").strip("<>").removeprefix(URN) or None

    return {
        "record_id": bare("warc-record-id"),
        "refers_to": bare("warc-refers-to"),
        "url": head.get("warc-target-uri"),
        "record_type": head["warc-type"],
        "payload_bytes": length,
        "payload_digest": claimed,
        "digest_ok": right,
        "payload": payload if whole else None,
    }


def read_archives(spark: SparkSession, folder: str, member_start: bytes = MEMBER_START, rows_at_once: int = 500) -> DataFrame:
    """The records of all archives in a folder. ``member_start`` is how each gzip member
    begins; archives of other writers may need their own."""
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORD.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for member in batch["member"]:
                for head, block in records(inflated(BytesIO(member_start + member.as_py()))):
                    rows.append(parsed(head, block))
                    if len(rows) == rows_at_once:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    small_arrow_batches(spark)
    lines = spark.read.option("lineSep", member_start.decode("latin-1")).option("encoding", "ISO-8859-1").text(folder)
    return lines.select(F.col("value").cast("binary").alias("member")).filter(F.length("member") > 0).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and report each record as it is read back."""
    folder = job_folder(spark, "warc")
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "digest_ok",
    )
