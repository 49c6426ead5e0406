"""ARC archives written by hand, converted and read back."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from crumbwise.llm.web_archives import arc_records, convert, read_warc, warc_records

V1 = b"URL IP-address Archive-date Content-type Archive-length"
V2 = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def archive(version: int, records) -> bytes:
    """An ARC archive of made-up records (url, date, content type, block)."""
    more = b" 200 AB12 - 77 x.arc" if version == 2 else b""
    about = b"%d 0 test\n%s\n" % (version, V2 if version == 2 else V1)
    out = b"filedesc://x.arc 0.0.0.0 20010101000000 text/plain%s %d\n%s" % (more, len(about), about)
    for url, date, kind, block in records:
        out += b"\n%s 192.0.2.7 %s %s%s %d\n%s" % (url, date, kind, more, len(block), block)
    return out + b"\n"


def page(payload: bytes, name: bytes = b"a") -> bytes:
    return b"HTTP/1.0 200 OK\r\nX-Name: " + name + b"\r\n\r\n" + payload


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


TRICKY = b"\xff\x00caf\xe9\r\n\r\nWARC/1.1\r\nhttp://x 1.1.1.1 20010101 text/html 5\n"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "arc").mkdir()
    one = archive(1, [(b"http://a/x y", b"20010203040506", b"text/html; charset=x", page(b"same", b"p1")),
                      (b"http://b/", b"2002", b"text/html", page(TRICKY, b"p2")),
                      (b"dns:b", b"20020101", b"text/dns", b"b. 1 IN A 192.0.2.1"),
                      (b"http://c/", b"20030101000000", b"text/html", page(b"", b"p3"))])
    two = archive(2, [(b"http://d/", b"20000101000000", b"text/html", page(b"same", b"p4")),
                      (b"http://e/", b"20050101000000", b"text/html", page(b"", b"p5")),
                      (b"http://f/", b"20050101000000", b"no-type", page(b"same", b"p6"))])
    (tmp_path / "arc" / "one.arc").write_bytes(one)
    (tmp_path / "arc" / "two.arc.gz").write_bytes(gzip.compress(two))
    (tmp_path / "arc" / "empty.arc").write_bytes(archive(1, []))
    return tmp_path


def converted(spark, folder, **how):
    convert(spark, f"{folder}/arc", f"{folder}/warc", **how)
    rows = read_warc(spark, f"{folder}/warc").collect()
    return {(r.http or {}).get("x-name", r.url): r for r in rows}


def test_payloads_survive_and_equal_ones_are_written_once(spark, folder):
    rows = converted(spark, folder)
    payloads = {"p1": b"same", "p2": TRICKY, "p3": b"", "p4": b"same", "p5": b"", "p6": b"same", "dns:b": b"b. 1 IN A 192.0.2.1"}
    assert {k: (r.payload_bytes, r.payload_digest) for k, r in rows.items()} == {k: (len(p), digest(p)) for k, p in payloads.items()}
    assert {k: r.record_type for k, r in rows.items()} == {
        "p1": "revisit", "p2": "response", "p3": "response", "p4": "response", "p5": "response", "p6": "revisit", "dns:b": "resource"}
    assert {rows[k].original_http["x-name"] for k in ("p1", "p6")} == {"p4"}
    assert rows["p1"].refers_to == rows["p4"].record_id
    assert rows["p1"].url == "http://a/x y" and rows["p1"].time == "2001-02-03T04:05:06Z" and rows["p2"].time == "2002-01-01T00:00:00Z"
    assert len({r.record_id for r in rows.values()}) == 7


def test_which_record_keeps_the_payload_is_a_choice(spark, folder):
    rows = converted(spark, folder, keep=F.col("http")["x-name"], least=0)
    assert {k: r.original_http["x-name"] for k, r in rows.items() if r.record_type == "revisit"} == {"p1": "p6", "p4": "p6", "p3": "p5"}


def test_written_archives_keep_every_byte(spark, folder):
    convert(spark, f"{folder}/arc", f"{folder}/warc")
    records = [r for f in (folder / "warc").glob("part-*") for r in warc_records(io.BytesIO(gzip.decompress(f.read_bytes())))]
    assert TRICKY in {r.payload for r in records}
    assert all(r.fields["warc-block-digest"] == f"sha1:{digest(r.block)}" for r in records)


def test_damaged_archives():
    good = archive(1, [(b"http://a/", b"20010101", b"text/html", page(b"one")), (b"http://b/", b"20010101", b"text/html", page(b"two"))])
    longer = good.replace(b"one\n", b"one and more\nthan declared\n")
    assert [r.payload for r in arc_records(io.BytesIO(longer))] == [b"one", b"two"]
    assert [r.payload for r in arc_records(io.BytesIO(good[:-2]))] == [b"one", b"tw"]
    assert list(arc_records(io.BytesIO(b""))) == []
