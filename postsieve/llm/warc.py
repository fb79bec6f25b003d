"""WARC archives of web pages, written and read without holding a payload twice.

Records are gzip members of their own, as the format advises. A page whose
payload another page has already brought is written as a revisit: its headers
and digest stand for the payload. Reading gives a table of chunks, so that a
payload of any size passes through in pieces, each with the digest of the
payload up to there.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.llm.shared_files import new_file, open_stream
from postsieve.session import job_folder

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = pa.schema([("page_id", "int64"), ("chunk", "int64"), ("record_type", "string"), ("refers_to", "int64"),
                     ("data", "binary"), ("payload_bytes", "int64"), ("digest", "string"), ("last", "bool")])


def _revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``payload_digest`` and ``refers_to`` of the rows whose payload a page with a smaller id has."""
    payloads = pages.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("page_id", "payload_digest")
    first = (payloads.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
             .where("n > 1").select("payload_digest", "refers_to"))
    return (payloads.join(first, "payload_digest").where("page_id > refers_to")
            .select("page_id", "payload_digest", "refers_to").distinct())


def _record_head(row: dict, date: str) -> bytes:
    """WARC and HTTP headers of a page; a revisit keeps the length of the payload it leaves out."""
    size = len(row["payload"])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else size),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>", "WARC-Profile": _REVISIT_PROFILE}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n", http]).encode()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) as WARC files under ``folder``; return their paths.

    Null html is an empty payload. Payloads under 100 bytes are always written
    in full, as is each row of a repeated ``page_id``. A null ``page_id`` is
    written as an empty one and read back as null.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        stream, paths = None, []
        for rows in batches:
            for row in (r for k in range(rows.num_rows) for r in rows.slice(k, 1).to_pylist()):
                if stream is None:
                    path, stream = new_file(folder, ".warc.gz")
                    paths.append(path)
                member = zlib.compressobj(level=3, wbits=31)
                stream.write(member.compress(_record_head(row, date)))
                payload = memoryview(row["payload"] if row["refers_to"] is None else b"")
                for start in range(0, len(payload), CHUNK_BYTES):
                    stream.write(member.compress(payload[start:start + CHUNK_BYTES]))
                stream.write(member.compress(b"\r\n\r\n") + member.flush())
                if stream.tell() >= ARCHIVE_BYTES:
                    stream.close()
                    stream = None
        if stream is not None:
            stream.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
             .withColumn("payload_digest", F.sha2("payload", 256)))
    records = pages.join(_revisits(pages), ["page_id", "payload_digest"], "left")
    records.mapInArrow(write, "path string").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _headers(stream) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, and the bytes they took."""
    fields, size = {}, 0
    while True:
        line = stream.readline()
        size += len(line)
        if not line.strip():
            return fields, size
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()


def _page(uri: str | None) -> int | None:
    number = (uri or "").rpartition(":")[2].rstrip(">")
    return int(number) if number else None


def read_chunks(path: str) -> Iterator[dict]:
    """The chunks of every record of an archive, in order; an empty payload is one empty chunk."""
    with open_stream(path) as file, gzip.open(file) as stream:
        while stream.readline():
            record, _ = _headers(stream)
            http, head_size = _headers(stream)
            left = int(record["content-length"]) - head_size
            row = {"page_id": _page(record["warc-record-id"]), "record_type": record["warc-type"],
                   "refers_to": _page(record.get("warc-refers-to")), "payload_bytes": int(http["content-length"])}
            digest, chunk = hashlib.sha256(), 0
            while chunk == 0 or left:
                data = stream.read(min(left, CHUNK_BYTES))
                if left and not data:
                    raise EOFError(f"{path} ends within page {row['page_id']}")
                digest.update(data)
                left -= len(data)
                so_far = digest.hexdigest() if row["refers_to"] is None else record["warc-payload-digest"].split(":")[1]
                yield row | {"chunk": chunk, "data": data, "digest": so_far, "last": not left}
                chunk += 1
            stream.read(4)


def read_archives(manifest: DataFrame) -> DataFrame:
    """The chunk table of the archives whose paths ``manifest`` lists.

    Per chunk: ``page_id``, ``chunk`` (from 0), ``record_type``, ``refers_to``,
    ``data``, ``payload_bytes`` (of the whole payload), ``digest`` (SHA-256 of
    the payload up to here; of the whole payload for a revisit) and ``last``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for path in rows["path"].to_pylist():
                ready, size = [], 0
                for row in read_chunks(path):
                    ready.append(row)
                    size += len(row["data"])
                    if size >= CHUNK_BYTES or len(ready) == 1000:
                        yield pa.RecordBatch.from_pylist(ready, schema=_CHUNKS)
                        ready, size = [], 0
                yield pa.RecordBatch.from_pylist(ready, schema=_CHUNKS)

    return manifest.select("path").repartition(max(manifest.count(), 1)).mapInArrow(
        read, "page_id long, chunk long, record_type string, refers_to long, data binary, payload_bytes long, "
              "digest string, last boolean")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list what the archives hold for each."""
    manifest = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), job_folder(spark, "warc"))
    return read_archives(manifest).where("last").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")
