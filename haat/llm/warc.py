"""Web archives: a writer of one gzip member per record, and a splittable reader.

A task of the reader gets a range of bytes of one file.  It looks for the gzip magic, checks
a candidate by decoding its first bytes to a WARC header, and then follows the members one
after the other.  It owns the records that start inside its range, and reads past the end
of the range to finish the last of them."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haat.llm.storage import materialise
from haat.session import work_dir

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 32 << 20
CHUNK = 1 << 18
RECORD_ID = "urn:page:"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path`` and the path inside it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def payload_digest(column: str):
    """Upper-case base32 SHA-1 of a binary column, in Spark's own functions: five bytes at a time
    are eight digits of base 32, whose digits are then renamed."""
    part = lambda k: F.lpad(F.conv(F.substring(F.sha1(column), 10 * k + 1, 10), 16, 32), 8, "0")
    return F.translate(F.concat(*map(part, range(4))), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One record.  ``first``: the page whose response this one revisits; then the HTTP headers
    stay, with the payload's length, and the payload is left out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
             f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if first is not None:
        lines += [f"WARC-Refers-To: <{RECORD_ID}{first}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``,
    which all executors must reach.  Returns ``path``, ``bytes`` and ``records`` of each archive.

    Of equal payloads of at least ``revisit_from`` bytes, the one with the smallest id is a
    response and the others revisit it; rows that repeat that id are responses too, and so is
    every payload of which no row has an id.  A null page is an empty payload.  A task that is
    run again writes a new file, and only the file of the run that succeeded is listed."""
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", payload_digest("payload"))
    repeated = (rows.where(F.length("payload") >= revisit_from).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(repeated, "digest", "left").withColumn(
        "first", F.when((F.col("first") != F.col("page_id")) | F.col("page_id").isNull(), F.col("first")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name, size, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    known = lambda x: None if pd.isna(x) else int(x)
                    packer = zlib.compressobj(4, wbits=31)
                    member = packer.compress(record(known(row.page_id), row.url, row.payload, row.digest, known(row.first), date)) + packer.flush()
                    out.write(member)
                    size, count = size + len(member), count + 1
        yield pd.DataFrame({"path": [name], "bytes": [size], "records": [count]})

    return materialise(rows.select(F.col("page_id").cast("string"), "url", "payload", "digest", F.col("first").cast("string"))
                       .mapInPandas(write, "path string, bytes long, records long"), "archives")


class Members:
    """Gzip members of a file from a position on, with a bounded window in memory."""

    def __init__(self, file, at: int):
        self.file, self.at, self.window = file, at, b""

    def _fill(self, n: int) -> bool:
        while len(self.window) < n:
            self.file.seek(self.at + len(self.window))
            more = self.file.read(CHUNK)
            if not more:
                return False
            self.window += more
        return True

    def _skip(self, n: int) -> None:
        self.window, self.at = self.window[n:], self.at + n

    def seek_record(self, end: int) -> bool:
        """Move to the next member that starts before ``end`` and holds a WARC record."""
        while self.at < end:
            self._fill(CHUNK)
            found = self.window.find(MAGIC)
            if found < 0:
                if len(self.window) < CHUNK:
                    return False
                self._skip(len(self.window) - 2)
                continue
            self._skip(found)
            if self.at < end and self._starts_record():
                return True
            self._skip(1)
        return False

    def _starts_record(self) -> bool:
        self._fill(4096)
        try:
            return zlib.decompressobj(wbits=31).decompress(self.window[:4096], 64).startswith(b"WARC/1.")
        except zlib.error:
            return False

    def next(self) -> bytes:
        """The content of the member here; moves to its end."""
        unpack, out = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            if not self.window and not self._fill(1):
                raise EOFError(f"a record is cut off at byte {self.at}")
            out.append(unpack.decompress(self.window))
            self._skip(len(self.window) - len(unpack.unused_data))
        return b"".join(out)


def parse(content: bytes) -> dict:
    """Fields of a page's record."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    length = int(dict(line.split(b": ", 1) for line in http.split(b"\r\n")[1:])[b"Content-Length"]) if revisit else len(payload)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: fields.get(name, "").strip("<>").removeprefix(RECORD_ID) or None
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "payload_bytes": length, "payload_digest": digest, "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload}


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of archives (``path``, ``bytes``): ``page_id``, ``url``, ``record_type``,
    ``payload_bytes`` and ``payload_digest`` (both of the full payload), ``refers_to`` and
    ``payload`` (null for revisits).  An archive is read in ranges of ``split_bytes``."""
    ranges = (archives.where("bytes > 0").select("path", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start")))
    # The ranges are a tiny table, which Spark would merge into one task without a number.
    ranges = ranges.repartition(max(1, ranges.count()), "path", "start")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    members, rows, held = Members(file, start), [], 0
                    while members.seek_record(start + split_bytes):
                        rows.append(parse(members.next()))
                        held += len(rows[-1]["payload"] or b"")
                        if held > 4 << 20 or len(rows) >= 5000:
                            yield pd.DataFrame(rows)
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows)

    schema = "page_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"
    return ranges.mapInPandas(read, schema).withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the cluster's shared folder and read them back."""
    return read_archives(write_archives(pages, work_dir(pages.sparkSession, "warc")))
