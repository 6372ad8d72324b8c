import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from textbayes.llm.warc import chunk_table, read_archives, with_revisits, write_archives

SCHEMA = "page_id long, url string, html string, refers_to string"
DATE = "2026-01-01T00:00:00Z"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 20])
def test_archives_give_back_every_page(spark, scratch, chunk_bytes):
    line = "\r\n\r\nWARC/1.0\r\n"
    bodies = ["<p>é</p>" * 40, "WARC/1.0\r\n", line, "x" + line * 3, "a\r\n\r\n", "\n", "", None, "same", "same", "same", "日" * 50, "a\nWARC/1.0", "WARC/1.0\r\n" * 3]
    rows = [(i, f"http://h/{i} \n" if i else None, html, "clash") for i, html in enumerate(bodies)]
    pages = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    write_archives(with_revisits(pages.drop("refers_to")), f"{scratch}/a", DATE, chunk_bytes)
    found = {row.page_id: tuple(row)[1:] for row in read_archives(spark, f"{scratch}/a").collect()}
    later = {6: 7, 8: 10, 9: 10}
    assert found == {
        i: (len((html or "").encode()), digest(html), "revisit" if i in later else "response", later.get(i)) for i, html in enumerate(bodies)
    }
    first = gzip.decompress(next(Path(f"{scratch}/a").glob("part-*.gz")).read_bytes())
    assert first.startswith(b"WARC/1.0\r\nWARC-Type: ") and first.endswith(b"\r\n\r\n")


def test_payloads_are_rows_of_bounded_chunks(spark):
    pages = spark.createDataFrame([(1, "u", "abcdefg", None), (2, "u", "é" * 3, "1"), (3, None, None, None)], SCHEMA)
    found = [(row.page_id, row.n_bytes, row.number, bytes(row.chunk)) for row in chunk_table(pages, 3).collect()]
    e = "é".encode()
    assert sorted(found) == [(1, 7, 0, b"abc"), (1, 7, 1, b"def"), (1, 7, 2, b"g"), (2, 6, 0, e + e[:1]), (2, 6, 1, e[1:] + e), (3, 0, 0, b"")]


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abc", ""), (4, "u", "abc", "")], SCHEMA)
    found = {row.page_id: row.refers_to for row in with_revisits(pages.drop("refers_to"), least_bytes=3).collect()}
    assert found == {1: None, 2: None, 3: 4, 4: None}


def test_repeated_pages_and_pages_without_id(spark, scratch):
    rows = [(1, "u", "ab"), (1, "u", "ab"), (None, "u", "ab"), (None, None, None), (-2, "u", "ab")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(with_revisits(pages), f"{scratch}/a", DATE)
    found = [(row.page_id, row.payload_bytes, row.refers_to) for row in read_archives(spark, f"{scratch}/a").collect()]
    assert sorted(found, key=repr) == [(-2, 2, 1), (1, 2, None), (1, 2, None), (None, 0, None), (None, 2, None)]


def test_no_pages(spark, scratch):
    write_archives(with_revisits(spark.createDataFrame([], SCHEMA).drop("refers_to")), f"{scratch}/none", DATE)
    assert read_archives(spark, f"{scratch}/none").collect() == []
