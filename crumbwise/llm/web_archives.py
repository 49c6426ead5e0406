"""Convert web archives in the old ARC format to WARC, and read WARC archives.

An ARC archive begins with a version block.  Its second line names the fields of all later record headers, which differ
between versions 1 and 2; each record is one header line, whose last field declares the length of what follows.  A WARC
archive has named headers instead, and for what ARC lacks they are made up here: record identifiers, ISO times,
record types, and digests of block and payload.  A record whose payload another one already holds becomes a
``revisit`` that refers to it and leaves the payload out.

Archives are read and written by Spark, so they can lie wherever Spark reads.  Each archive is one task's work, read
as a stream of records; by convention archives have some 100 MB.  An identifier follows from the archive's name and the
record's place in it, so a task that runs again gives the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbwise.llm.graph import durable

END = "\r\n\r\n"
BATCH_BYTES = 1 << 22
BROADCAST_REVISITS = 100_000  # about 20 MB with the addresses they refer to

V1_FIELDS = "URL IP-address Archive-date Content-type Archive-length"
# Addresses and content types may hold spaces, so fields are told apart by their forms.
FORMS = {"URL": r"\S.*?", "Archive-date": r"\d{4,14}", "Content-type": r".*?", "Result-code": r"\d+|-", "Offset": r"\d+|-", "Archive-length": r"\d+"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Record:
    """A record of either format: where it begins, its header fields, and its block, with an HTTP head taken apart."""

    offset: int
    fields: dict[str, str]
    block: bytes
    http: dict[str, str] | None = field(init=False)
    payload: bytes = field(init=False)

    def __post_init__(self):
        self.http, self.payload = None, self.block
        if self.block.startswith(b"HTTP/"):
            cut = re.search(rb"\r?\n\r?\n", self.block)
            head, self.payload = (self.block[:cut.start()], self.block[cut.end():]) if cut else (self.block, b"")
            lines = head.decode("utf-8", "replace").splitlines()[1:]
            self.http = {k.strip().lower(): v.strip() for k, colon, v in (x.partition(":") for x in lines) if colon}


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def opened(content) -> BinaryIO:
    """A stream over an archive's content, compressed or not."""
    stream = pa.BufferReader(content)
    return gzip.GzipFile(fileobj=stream) if content[:2].to_pybytes() == b"\x1f\x8b" else io.BufferedReader(stream)


def header_pattern(names: str) -> re.Pattern:
    """Matches a record's header line, given the names of its fields."""
    return re.compile(" ".join(f"(?P<f{k}>{FORMS.get(name, r'\S+')})" for k, name in enumerate(names.split())) + r"\s*")


def _lines(stream: BinaryIO) -> Iterator[tuple[int, str]]:
    """The lines from here on that aren't blank, each with its place; decoded byte by byte."""
    while True:
        at = stream.tell()
        line = stream.readline()
        if not line:
            return
        if line.strip():
            yield at, line.decode("latin-1").rstrip("\r\n")


def arc_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an ARC archive after its version block.

    Lines that are no header where one is due, as after a wrong length, are passed over.  A block that ends early keeps
    what there is.
    """
    names = V1_FIELDS
    pattern = header_pattern(names)
    for at, line in _lines(stream):
        if line.startswith("filedesc:"):
            about = stream.read(int(line.split()[-1])).decode("latin-1").splitlines()
            names = about[1] if len(about) > 1 and about[1].split()[-1:] == ["Archive-length"] else V1_FIELDS
            pattern = header_pattern(names)
        elif found := pattern.fullmatch(line):
            fields = dict(zip(names.split(), found.groups(), strict=True))
            yield Record(at, fields, stream.read(int(fields["Archive-length"])))


def warc_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of a WARC archive."""
    for at, line in _lines(stream):
        if not line.startswith("WARC/"):
            continue
        fields = {}
        while head := stream.readline().decode("utf-8", "replace").strip():
            name, _, value = head.partition(":")
            fields[name.lower()] = value.strip()
        yield Record(at, fields, stream.read(int(fields.get("content-length", 0))))


def record_id(archive: str, offset: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}>"


def iso_time(date: str) -> str:
    """An ARC date, of year to second or shorter, as WARC writes it."""
    d = date + "00000101000000"[len(date):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def warc_record(archive: str, r: Record, original: dict | None = None) -> bytes:
    """An ARC record as a WARC record, without its end mark; with an ``original``, as a revisit of that."""
    block = r.block[:len(r.block) - len(r.payload)] if original else r.block
    heads = {
        "WARC-Type": "revisit" if original else "resource" if r.http is None else "response",
        "WARC-Record-ID": record_id(archive, r.offset),
        "WARC-Date": iso_time(r.fields["Archive-date"]),
        "WARC-Target-URI": r.fields["URL"],
        "WARC-IP-Address": r.fields["IP-address"],
        "WARC-Payload-Digest": f"sha1:{sha1(r.payload)}",
        "WARC-Block-Digest": f"sha1:{sha1(block)}",
    }
    if original:
        heads |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(original["archive"], original["offset"]),
                  "WARC-Refers-To-Target-URI": original["url"], "WARC-Refers-To-Date": iso_time(original["date"])}
    if len(r.block) < int(r.fields["Archive-length"]):
        heads["WARC-Truncated"] = "unspecified"
    heads["Content-Type"] = r.fields["Content-type"] if r.http is None else "application/http;msgtype=response"
    heads["Content-Length"] = str(len(block))
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in heads.items() if v not in ("-", ""))]
    return ("\r\n".join(lines) + END).encode("latin-1") + block


def _batches(rows: Iterator[tuple], schema: pa.Schema, size) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``BATCH_BYTES``, where ``size`` gives a row's bytes."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def _contents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select(F.col("path").alias("archive"), "content")


def arc_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the ARC archives in a folder: archive, offset, url, date, http (its head's fields, with
    lower-case names), payload_bytes and payload_digest."""
    names = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("url", pa.string()), ("date", pa.string()),
                       ("http", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def run(batches):
        rows = ((archive.as_py(), r.offset, r.fields["URL"], r.fields["Archive-date"], list((r.http or {}).items()), len(r.payload), sha1(r.payload))
                for batch in batches for archive, content in zip(*batch.columns, strict=True) for r in arc_records(opened(content.as_buffer())))
        yield from _batches(rows, names, lambda row: 1000)

    return _contents(spark, folder).mapInArrow(
        run, "archive string, offset long, url string, date string, http map<string,string>, payload_bytes long, payload_digest string")


def revisits(index: DataFrame, keep: Column, least: int) -> DataFrame:
    """The records that refer to another one with an equal payload: archive, offset, and ``original``.

    Of equal payloads of ``least`` bytes or more, the record with the greatest ``keep`` holds the payload; ties go to the
    first archive and offset.  One row stands for all equal payloads in the join, and its other side is shuffled for
    it alone, so Spark splits the records of a payload that very many share.
    """
    place = F.struct("archive", "offset", "url", "date")
    records = index.where(F.col("payload_bytes") >= least).withColumn("keep", keep)
    first = (records.groupBy("payload_digest", "keep").agg(F.min(place).alias("original"), F.count("*").alias("n"))
             .groupBy("payload_digest").agg(F.max_by("original", F.struct(F.col("keep").isNotNull(), "keep")).alias("original"), F.sum("n").alias("n"))
             .where("n > 1").select(F.lower("payload_digest").alias("digest"), "original"))
    return (records.join(first, F.lower("payload_digest") == F.col("digest"))
            .where("archive <> original.archive OR offset <> original.offset").select("archive", "offset", "original"))


def convert(spark: SparkSession, arc_folder: str, warc_folder: str, keep: Column | None = None, least: int = 1) -> None:
    """Write the ARC archives of a folder as gzipped WARC archives, one for each, to a new folder.

    ``keep`` says which of several records with equal payloads holds it: the one where this column of ``arc_index`` is
    greatest, by default the one crawled first.  Payloads below ``least`` bytes are always written.  Records that aren't
    HTTP responses become resources.  Empty archives and folders give empty ones.
    """
    keep = -F.rpad("date", 14, "0").cast("long") if keep is None else keep
    again = durable(revisits(durable(arc_index(spark, arc_folder)), keep, least))
    lists = again.groupBy("archive").agg(F.collect_list(F.struct("offset", "original")).alias("revisits"))  # at most an archive's records
    if again.count() <= BROADCAST_REVISITS:
        lists = F.broadcast(lists)

    def run(batches):
        def rows():
            for batch in batches:
                for archive, content, found in zip(*batch.columns, strict=True):
                    archive, originals = archive.as_py(), {x["offset"]: x["original"] for x in found.as_py() or ()}
                    for r in arc_records(opened(content.as_buffer())):
                        yield (warc_record(archive, r, originals.get(r.offset)),)

        yield from _batches(rows(), pa.schema([("record", pa.binary())]), lambda row: len(row[0]))

    records = _contents(spark, arc_folder).join(lists, "archive", "left").mapInArrow(run, "record binary")
    # The text writer puts down a string's bytes as they are, and the end mark of a record after each.
    records.select(F.col("record").cast("string")).write.option("lineSep", END).option("compression", "gzip").text(warc_folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the WARC archives in a folder.

    Columns: record_id, record_type, url, time, http (its head's fields), payload_bytes, payload_digest (SHA-1 in base32,
    of the payload as read), refers_to (a revisit's original record) and original_http (that record's ``http``).  A revisit
    has its original's payload_bytes and payload_digest; these and original_http are null if that record isn't there.
    """
    names = pa.schema([(c, pa.string()) for c in ("record_id", "record_type", "url", "time")] + [
        ("http", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string())])

    def run(batches):
        rows = ((*(r.fields.get(c) for c in ("warc-record-id", "warc-type", "warc-target-uri", "warc-date")), list((r.http or {}).items()),
                 len(r.payload), sha1(r.payload), r.fields.get("warc-refers-to"))
                for batch in batches for _, content in zip(*batch.columns, strict=True) for r in warc_records(opened(content.as_buffer())))
        yield from _batches(rows, names, lambda row: 1000)

    found = durable(_contents(spark, folder).mapInArrow(
        run, "record_id string, record_type string, url string, time string, http map<string,string>, payload_bytes long, payload_digest string, refers_to string"))
    held = found.where("refers_to IS NULL").select(
        F.col("record_id").alias("held"), F.col("http").alias("original_http"),
        *(F.col(c).alias(f"_{c}") for c in ("payload_bytes", "payload_digest")))
    both = found.join(held, F.col("refers_to") == F.col("held"), "left")
    own = F.col("refers_to").isNull()
    return both.select("record_id", "record_type", "url", "time", "http",
                       *(F.when(own, F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in ("payload_bytes", "payload_digest")), "refers_to", "original_http")
