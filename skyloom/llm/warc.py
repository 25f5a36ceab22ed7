"""Web archives (WARC 1.1): writes pages as records and reads archives back, one record at a time.

Each record is a gzip member of its own, so tools can start reading at any record.  Of several pages with the
same long payload only one is stored as a response; the others are `revisit` records that name it.  The reader
inflates an archive piece by piece, takes as many bytes as a record announces and checks them against its digest.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.common import stored
from skyloom.operators.joins import director_join
from skyloom.session import new_location

#: Size from which an archive is closed and the next one begun.  Spark reads a file of archives as one value.
ARCHIVE_BYTES = 32 << 20
#: Bytes handed to the decompressor, and taken from it, at a time.
PIECE = 1 << 17
#: Bytes of records that a task hands on at a time.
BATCH = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = pa.schema([
    ("archive", pa.string()), ("position", pa.int64()), ("record_type", pa.string()), ("page_id", pa.int64()),
    ("refers_to", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("payload", pa.binary()), ("problem", pa.string())])


# ------------------------------------------------------------------ writing


def _head(first: str, fields: Iterable[tuple[str, object]]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields if value is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the page which has the same one."""
    again = refers_to is not None
    http = _head("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    block = http if again else http + payload
    # A line break in a URL would end its field.
    uri = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    head = _head("WARC/1.1", [
        ("WARC-Type", "revisit" if again else "response"), ("WARC-Record-ID", _page_uri(page_id)), ("WARC-Target-URI", uri),
        ("WARC-Date", date), ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("WARC-Refers-To", _page_uri(refers_to) if again else None), ("WARC-Profile", PROFILE if again else None),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))])
    return head + block + b"\r\n\r\n"


def _member(data: bytes) -> bytes:
    """`data` as a gzip member without its last byte, which is zero and which the text writer adds.

    Members end with the size of their data, so this byte is zero below 16 MB.  A larger one stays whole; the
    zero after it is padding, which gzip readers skip.
    """
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    made = gzip.compress(data) + gzip.flush()
    return made[:-1] if made[-1] == 0 else made


def write_archives(pages: DataFrame, shortest: int = 1000, archive_bytes: int = ARCHIVE_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> str:
    """Writes a record for each row of `pages` (page_id, url, html) and returns the folder of the archives.

    Every file below the folder is an archive, whatever its name ends in.
    Payloads of at least `shortest` bytes are stored once: the row with the largest page_id is the response and
    the others revisit it.  A null html is an empty payload, a null url leaves its field out, and control
    characters and spaces in a url are percent-encoded.  A row without page_id is stored as a revisit only if a
    row with one has the same payload.  Rows that share page_id and payload are alike.  Other columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    groups = rows.where(F.length("payload") >= shortest).groupBy("digest").agg(
        F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1 and keeper is not null").drop("n")
    linked = director_join(rows, stored(groups, "repeated-payloads"), "digest", how="left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("keeper").eqNullSafe(F.col("page_id")), F.col("keeper")).alias("refers_to"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = size = 0
        for batch in batches:
            made, numbers, held = [], [], 0
            for row in zip(*(batch.column(i) for i in range(5)), strict=True):
                page_id, url, data, digest, refers_to = (v.as_py() for v in row)
                made.append(_member(record(page_id, url, data, digest, refers_to, date)))
                numbers.append(archive)
                size, held = size + len(made[-1]), held + len(made[-1])
                if size >= archive_bytes:
                    archive, size = archive + 1, 0
                if held >= BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(made, pa.binary())], ["archive", "member"])
                    made, numbers, held = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(made, pa.binary())], ["archive", "member"])

    path = new_location(spark, "archives")
    # The text writer stores the bytes of a string as they are, and commits files only of tasks that ended.
    linked.mapInArrow(members, "archive int, member binary").select("archive", F.col("member").cast("string")).write.partitionBy(
        "archive").option("lineSep", "\0").text(path)
    return path


# ------------------------------------------------------------------ reading


def inflate(pieces: Iterable[bytes]) -> Iterator[bytes | None]:
    """The data of concatenated gzip members, at most a piece at a time, with None after each member."""
    stream = None
    for piece in pieces:
        while piece:
            if stream is None:
                piece = piece.lstrip(b"\0")
                if not piece:
                    break
                stream = zlib.decompressobj(31)
            data = stream.decompress(piece, PIECE)
            if data:
                yield data
            piece = stream.unused_data if stream.eof else stream.unconsumed_tail
            if stream.eof:
                yield None
                stream = None
    if stream is not None:
        raise EOFError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    """Field names in lower case and their values; the first line is left out."""
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _page_id(uri: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


class RecordReader:
    """Takes the data of one record as it comes and keeps no more than its payload."""

    def __init__(self, keep: bool):
        self.keep, self.wait, self.fields, self.http = keep, bytearray(), None, None
        self.left, self.size, self.sha1, self.parts = 0, 0, hashlib.sha1(), []

    def add(self, data: bytes) -> None:
        if self.http is None:
            self.wait += data
            if self.fields is None and (end := self.wait.find(b"\r\n\r\n")) >= 0:
                if not self.wait.startswith(b"WARC/"):
                    raise ValueError("not a WARC record")
                self.fields = _fields(bytes(self.wait[:end]))
                self.left = int(self.fields.get("content-length", "0"))
                del self.wait[:end + 4]
            if self.fields is None:
                return
            if not self.fields.get("content-type", "").startswith("application/http"):
                self.http = {}
            elif (end := self.wait.find(b"\r\n\r\n", 0, self.left)) >= 0:
                self.http = _fields(bytes(self.wait[:end]))
                self.left -= end + 4
                del self.wait[:end + 4]
            else:
                return
            data, self.wait = bytes(self.wait), bytearray()
        payload, rest = data[:self.left], data[self.left:]
        self.left -= len(payload)
        self.size += len(payload)
        self.sha1.update(payload)
        if self.keep:
            self.parts.append(payload)
        self.wait += rest

    def row(self) -> dict:
        """The record once all its data have come; `problem` says what is wrong with it."""
        if self.http is None:
            return {"problem": "the record has no complete head"}
        algorithm, _, digest = self.fields.get("warc-payload-digest", "").partition(":")
        named = base64.b32decode(digest).hex() if algorithm == "sha1" and digest else None
        kind = self.fields.get("warc-type")
        again = kind == "revisit"
        problem = None
        if self.left or self.wait != b"\r\n\r\n":
            problem = "the length is not the announced one"
        elif not again and named not in (None, self.sha1.hexdigest()):
            problem = "the payload does not have the announced digest"
        return {
            "record_type": kind, "page_id": _page_id(self.fields.get("warc-record-id")),
            "refers_to": _page_id(self.fields.get("warc-refers-to")), "url": self.fields.get("warc-target-uri"),
            "payload_bytes": int(self.http.get("content-length", 0)) if again else self.size,
            "payload_digest": named if again else self.sha1.hexdigest(),
            "payload": b"".join(self.parts) if self.keep and not again else None, "problem": problem}


def read_records(pieces: Iterable[bytes], payloads: bool = True) -> Iterator[dict]:
    """The records of one archive, from its bytes in order."""
    reader = None
    try:
        for data in inflate(pieces):
            if data is None:
                if reader is not None:
                    yield reader.row()
                reader = None
            else:
                reader = reader or RecordReader(payloads)
                reader.add(data)
    except (EOFError, ValueError, zlib.error) as error:
        yield {"problem": f"the rest of the archive can't be read: {error}"}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row for each record of all archives below `path`.

    archive (the file), position (in it, from 0), record_type, page_id, refers_to, url, payload_bytes and
    payload_digest (SHA-1 in hex) of the full payload, payload (null for revisits, and if `payloads` is off) and
    problem: null, or what is wrong with the record.  Where an archive is damaged, one row says so and ends it.
    """
    cut = F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.length("content") - 1) / F.lit(PIECE))).cast("int")),
                      lambda i: F.substring("content", i * PIECE + 1, F.lit(PIECE)))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        F.col("path").alias("archive"), F.explode(cut).alias("piece"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coming = ((a.as_py(), p.as_py()) for batch in batches for a, p in zip(batch.column(0), batch.column(1), strict=True))
        made, held = [], 0
        for name, own in itertools.groupby(coming, key=lambda pair: pair[0]):
            for position, row in enumerate(read_records((piece for _, piece in own), payloads)):
                made.append({**row, "archive": name, "position": position})
                held += len(row.get("payload") or b"") + 200
                if held >= BATCH:
                    yield pa.RecordBatch.from_pylist(made, RECORDS)
                    made, held = [], 0
        yield pa.RecordBatch.from_pylist(made, RECORDS)

    return files.mapInArrow(records, "archive string, position long, record_type string, page_id long, refers_to long, url string, "
                                     "payload_bytes long, payload_digest string, payload binary, problem string")


def archived_pages(records: DataFrame) -> DataFrame:
    """(page_id, url, html) of every response and revisit; revisits get the payload of the record they name."""
    stored_once = records.where("record_type = 'response'")
    again = records.where("record_type = 'revisit'").select("page_id", "url", "payload_digest")
    named = stored_once.join(again.select("payload_digest").distinct(), "payload_digest", "left_semi")
    full = named.groupBy("payload_digest").agg(F.first("payload").alias("payload"))
    pages = stored_once.select("page_id", "url", "payload").unionByName(
        director_join(again, full, "payload_digest", how="left").drop("payload_digest"))
    return pages.select("page_id", "url", F.col("payload").cast("string").alias("html"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, reads the archives back and returns what each record says."""
    path = write_archives(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")
