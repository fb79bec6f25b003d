"""Archives give back every payload, whatever its size."""

import gzip
import hashlib

from postsieve.llm import warc
from postsieve.llm.warc import read_archives, write_archives

LONG = "naïve <p>" * 300_000
PAGES = [(9, "http://a.example/ü\r\nX: 1", "x" * 100), (2, None, "x" * 100), (5, "http://b.example/?q=1", "x" * 100),
         (1, "u", None), (3, "u", ""), (4, "u", "short"), (6, "u", "short"), (7, "u", LONG), (8, "u", LONG),
         (10, "u", "WARC/1.1\r\n\r\n" * 20), (None, "u", "x" * 100)]


def test_round_trip(spark, tmp_path, monkeypatch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    rows = read_archives(write_archives(pages, f"file://{tmp_path}/warc")).orderBy("page_id", "chunk").collect()
    refers_to = {5: 2, 9: 2, 8: 7}
    for page_id, _, html in PAGES:
        payload, chunks = (html or "").encode(), [r for r in rows if r.page_id == page_id]
        expected = b"" if page_id in refers_to else payload
        assert b"".join(bytes(r.data) for r in chunks) == expected
        assert [r.chunk for r in chunks] == list(range(len(chunks)))
        assert [r.last for r in chunks] == [False] * (len(chunks) - 1) + [True]
        assert all(r.payload_bytes == len(payload) and len(r.data) <= warc.CHUNK_BYTES for r in chunks)
        assert chunks[-1].digest == hashlib.sha256(payload).hexdigest()
        assert {(r.record_type, r.refers_to) for r in chunks} == {
            ("revisit", refers_to[page_id]) if page_id in refers_to else ("response", None)}
    head = hashlib.sha256(LONG.encode()[:warc.CHUNK_BYTES]).hexdigest()
    assert [r.digest for r in rows if r.page_id == 7][0] == head


def test_files_are_plain_warc(spark, tmp_path):
    pages = spark.createDataFrame(PAGES[:1], "page_id long, url string, html string").coalesce(1)
    write_archives(pages, f"file://{tmp_path}/warc").collect()
    [path] = (tmp_path / "warc").glob("*.warc.gz")
    head, http, payload = gzip.decompress(path.read_bytes()).split(b"\r\n\r\n", 2)
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and b"\nX: 1" not in head
    length = int(head.partition(b"Content-Length: ")[2].split()[0])
    assert payload == b"x" * 100 + b"\r\n\r\n" and length == len(http) + 4 + 100


def test_repeated_ids_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "y" * 200), (1, "u", "y" * 200)], "page_id long, url string, html string")
    rows = read_archives(write_archives(pages, f"file://{tmp_path}/twice")).collect()
    assert [(r.page_id, r.record_type) for r in rows] == [(1, "response")] * 2
    assert read_archives(write_archives(pages.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_a_page_with_two_payloads_keeps_both(spark, tmp_path):
    pages = spark.createDataFrame([(3, "u", "a" * 200), (5, "u", "a" * 200), (5, "u", "b" * 200)], "page_id long, url string, html string")
    rows = read_archives(write_archives(pages, f"file://{tmp_path}/warc")).collect()
    assert sorted((r.page_id, r.refers_to or 0, bytes(r.data)[:1]) for r in rows) == [(3, 0, b"a"), (5, 0, b"b"), (5, 3, b"")]
