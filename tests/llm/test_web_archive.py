"""Archives: exact round trips of payload sizes and digests."""

import gzip
import hashlib
from pathlib import Path

import pytest

from demographix.llm.web_archive import chunks, read_archive, write_archive

LONG = "<p>long page é</p>" * 60
# Made-up pages: copies, empty ones, one over many chunks, and some that hold archive text themselves.
PAGES = [
    (1, "http://a/1", LONG), (2, "http://a/2", LONG), (9, None, LONG), (3, "http://a/ 3\r\n", None), (4, "u", ""),
    (5, "u", "short"), (6, "u", "short"), (7, "u", "é" * 200_000), (8, "u", "WARC/1.1\r\n" + LONG),
    (10, "u", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40), (11, "u", "end\r\n\r\nWARC/1.1"),
    (12, "u", "\r\n\r\n"), (5, "u", "short"),
]


def test_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    write_archive(pages.repartition(3), f"{scratch_dir}/warc")
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        refers_to = 9 if page_id in (1, 2) else None
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(),
                         "revisit" if refers_to else "response", refers_to))
    got = [tuple(r) for r in read_archive(spark, f"{scratch_dir}/warc").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_lost_segments_are_noticed(spark, scratch_dir):
    page = spark.createDataFrame([(1, "u", "ab" * 100_000)], "page_id long, url string, html string")
    write_archive(page, f"{scratch_dir}/warc")
    part = next(Path(f"{scratch_dir}/warc").glob("part-*"))
    records = gzip.decompress(part.read_bytes()).split(b"WARC/1.1\r\n")
    totals = [r.partition(b"Total-Length: ")[2].partition(b"\r\n")[0] for r in records[1:]]
    lengths = [int(r.partition(b"\r\n\r\n")[0].rpartition(b"Content-Length: ")[2]) for r in records[1:]]
    assert totals[-1] == str(sum(lengths)).encode() and not any(totals[:-1])
    Path(f"{scratch_dir}/cut").mkdir()
    Path(f"{scratch_dir}/cut/a.txt").write_bytes(b"WARC/1.1\r\n".join(records[:2] + records[3:]))
    with pytest.raises(Exception, match="missing or damaged"):
        read_archive(spark, f"{scratch_dir}/cut").collect()


def test_empty_table_and_chunks(spark, scratch_dir):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/none")
    assert read_archive(spark, f"{scratch_dir}/none").count() == 0
    text = b"abcWARC/1.1defgh"
    pieces = [bytes(c) for c in chunks(memoryview(text), 4)]
    assert b"".join(pieces) == text and max(map(len, pieces)) == 4 and [bytes(c) for c in chunks(memoryview(b""))] == [b""]
