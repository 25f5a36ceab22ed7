"""Web archives: round trips and damaged files, on pages made up for the tests."""

import glob
import gzip
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from skyloom.llm import warc

LONG = "<p>" + "word " * 400 + "</p>"
PAGES = [
    (1, "http://a.example/", LONG), (2, "http://b.example/x y\r\nWARC-Type: none", LONG), (3, "http://c.example/é", LONG + "é"),
    (4, None, "short"), (5, "http://e.example/", "short"), (6, "http://f.example/", None), (7, "http://g.example/", ""),
    (None, "http://h.example/", LONG), (9, "http://i.example/", "\r\n\r\nWARC/1.1\r\n" * 200), (1, "http://a.example/", LONG)]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(*p, "mine", 3) for p in PAGES]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string, archive int").repartition(3)


def test_equal_long_payloads_are_stored_once(spark, pages):
    got = warc.read_archives(spark, warc.write_archives(pages)).collect()
    keeper = {}
    for i, _, html in PAGES:
        keeper[html] = max(i or 0, keeper.get(html, 0))
    want = []
    for i, _, html in PAGES:
        data = (html or "").encode()
        again = len(data) >= 1000 and keeper[html] != i
        want.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", keeper[html] if again else None))
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got]
    assert sorted(found, key=str) == sorted(want, key=str) and not any(r.problem for r in got)


def test_pages_come_back_whole(spark, pages):
    path = warc.write_archives(pages, archive_bytes=300)
    records = warc.read_archives(spark, path)
    assert records.select("archive").distinct().count() > 3
    url = lambda u: u and re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", u)
    back = sorted(map(tuple, warc.archived_pages(records).collect()), key=str)
    assert back == sorted([(i, url(u), h or "") for i, u, h in PAGES], key=str)


def test_other_tools_can_read_the_archives(spark, pages):
    path = warc.write_archives(pages)
    files = glob.glob(f"{path.removeprefix('file:')}/**/part-*", recursive=True)
    records = b"".join(gzip.open(f).read() for f in files).split(b"\r\n\r\nWARC/1.1\r\nWARC-Type")
    assert len(records) == len(PAGES)


def test_records_over_16_mb_end_in_padding(spark):
    html = "".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(270_000))
    pages = spark.createDataFrame([(1, "u", html), (2, "u", "x")], "page_id long, url string, html string").coalesce(1)
    got = warc.read_archives(spark, warc.write_archives(pages, archive_bytes=1 << 30)).orderBy("page_id").collect()
    assert [(r.payload_bytes, r.problem) for r in got] == [(len(html), None), (1, None)] and got[0].payload == html.encode()


def test_damage_is_reported():
    digest = hashlib.sha1(b"payload").hexdigest()
    good = gzip.compress(warc.record(1, "u", b"payload", digest, None, "2020-01-01T00:00:00Z"))
    changed = gzip.compress(warc.record(2, "u", b"another", digest, None, "2020-01-01T00:00:00Z"))
    longer = gzip.compress(warc.record(3, "u", b"payload", digest, None, "2020-01-01T00:00:00Z") + b"more")
    data = good + changed + longer + b"\0\0" + good + good[:-20]
    for size in (1, 7, len(data)):
        rows = list(warc.read_records(data[i:i + size] for i in range(0, len(data), size)))
        assert [r["problem"] is None for r in rows] == [True, False, False, True, False]
        assert "digest" in rows[1]["problem"] and "length" in rows[2]["problem"] and "ends" in rows[4]["problem"]
    assert "problem" in next(iter(warc.read_records([b"no gzip data"])))


def test_no_pages_give_no_records(spark, pages):
    assert warc.read_archives(spark, warc.write_archives(pages.where(F.lit(False)))).count() == 0
