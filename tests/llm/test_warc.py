"""Round trips through WARC files; all pages are made up for the tests."""

import hashlib
import random

import pytest

from lumbung.llm import warc
from lumbung.llm.storage import new_folder

SCHEMA = "page_id long, url string, html string, digest string"


def quoted(page_id: int, text: str) -> str:
    """A whole WARC record, as a page about web archives might quote it."""
    return f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{page_id}>\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n"


def pages():
    draw = random.Random(3)
    long = "é" * 50
    made = [long, long[:-1], "x" * 99, "x" * 99, "x" * 100, "x" * 100, None, "", "", long, "a\r\n\r\nb", "\r\n\r\n"]
    made += [quoted(1, "hello"), "WARC/1.0\r\n" * 3, "ab" + quoted(2, quoted(3, "z" * 40)) + quoted(4, "y"), quoted(9, "q")[:-6]]
    made += ["".join(draw.choices(["WARC/1.0\r\n", quoted(5, "k"), "Content-Length: 7\r\n\r\n", "text ", "\r\n"], k=9)) for _ in range(60)]
    urls = ["http://a.example/", None, "http://b.example/\r\nWARC/1.0\r\nx"]
    return [(i, urls[i % 3], html, "old") for i, html in enumerate(made)]


@pytest.mark.parametrize("split", ["134217728", "700"])
def test_pages_come_back_whole_whatever_they_quote(spark, split):
    rows = pages()
    draw = random.Random(4)
    shuffled = draw.sample(rows, len(rows))
    path = new_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(shuffled, SCHEMA).coalesce(2), path)
    first = {}
    for i, _, html, _ in rows:
        first.setdefault(html or "", i)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = {r.page_id: r for r in warc.read_pages(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(found) == [r[0] for r in rows]
    for i, url, html, _ in rows:
        content, r = (html or "").encode(), found[i]
        whole = len(content) < 100 or first[html] == i
        assert (r.payload_bytes, r.payload_digest) == (len(content), hashlib.sha256(content).hexdigest())
        assert r.record_type == ("response" if whole else "revisit")
        assert r.refers_to == (None if whole else first[html])
        assert r.payload == (content if whole else None)


def test_odd_tables(spark):
    rows = [(None, None, "n" * 200, None), (7, "u", "n" * 200, None), (7, "u", "n" * 200, None), (8, "u", "n" * 200, None)]
    path = new_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), path)
    found = [(r.page_id, r.record_type, r.refers_to) for r in warc.read_pages(spark, path).collect()]
    assert sorted(found, key=repr) == [(7, "response", None)] * 2 + [(8, "revisit", 7), (None, "revisit", 7)]
    empty = new_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame([], SCHEMA), empty)
    assert warc.read_pages(spark, empty).count() == 0


def test_a_damaged_file_is_refused(spark):
    path = new_folder(spark, "archives")
    record = quoted(1, "hello")
    spark.createDataFrame([(record[:-8],)], "value string").write.option("lineSep", "\r\n\r\n").text(path)
    with pytest.raises(warc.DamagedArchive):
        warc.read_records(spark, path)
