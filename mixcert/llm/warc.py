"""Web archives: writing pages as WARC records and reading archives sequentially.

Each record is a gzip member of its own. The reader inflates an archive in small
pieces, takes each record's block by its content length and verifies its
digests, so an archive of any size needs no more memory than its largest record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcert.llm.batches import slices
from mixcert.llm.hot_keys import join_counted
from mixcert.session import checkpoint_dir, freeze, ship_package, table_path

ID_PREFIX = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 16
RECORD = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response or, if ``refers_to`` names an earlier response with the same payload, revisit record.

    A revisit keeps the HTTP headers, which tell the payload's length, and leaves the payload out.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to is not None else payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{ID_PREFIX}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += [
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
        f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def _inflated(stream) -> Iterator[bytes | None]:
    """Inflated pieces of a file of gzip members, with None after each member."""
    data, member = stream.read(READ_BYTES), None
    while data or member:
        member = member or zlib.decompressobj(31)
        piece = member.decompress(data, READ_BYTES)
        if piece:
            yield piece
        if member.eof:
            data, member = member.unused_data, None
            yield None
        else:
            data = member.unconsumed_tail
        data = data or stream.read(READ_BYTES)
        if member and not data and not piece:
            raise ValueError("the archive ends within a record")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive.

    Raises ValueError where a record is cut short, longer than it says or fails its digest.
    """
    held = bytearray()
    for piece in _inflated(stream):
        if piece is not None:
            held += piece
            continue
        head, _, rest = bytes(held).partition(b"\r\n\r\n")
        held.clear()
        lines = head.decode("utf-8", "replace").split("\r\n")
        headers = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:])}
        length = int(headers["content-length"])
        block = rest[:length]
        if not lines[0].startswith("WARC/") or rest[length:] != b"\r\n\r\n" or len(block) != length:
            raise ValueError(f"malformed record {headers.get('warc-record-id')}")
        digest = headers.get("warc-block-digest")
        if digest and digest != f"sha1:{sha1_base32(block)}":
            raise ValueError(f"record {headers.get('warc-record-id')} fails its digest")
        yield headers, block


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(ID_PREFIX)
    return int(number) if number else None


def _row(headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    said = {n.strip().lower(): v.strip() for n, _, v in (x.partition(b":") for x in http.split(b"\r\n")[1:])}
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    revisit = headers["warc-type"] == "revisit"
    size = int(said[b"content-length"])
    if not revisit and (len(payload) != size or sha1_base32(payload) != digest):
        raise ValueError(f"the payload of record {headers['warc-record-id']} fails its digest")
    return (
        _page(headers["warc-record-id"]), headers.get("warc-target-uri"), headers["warc-type"],
        _page(headers.get("warc-refers-to")), size, digest, None if revisit else payload,
    )


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", least: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives under ``folder``; returns ``path`` and ``records``.

    Of pages with equal content of at least ``least`` bytes, the one with the smallest id becomes a
    response and the others revisits that refer to it. Rows that repeat this id are responses too, as a
    revisit cannot refer to itself. Null content is empty. The folder must be shared by all executors. A task that is run again writes under a new name; only the names that are
    returned count.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    heads = pages.where(F.octet_length("html") >= least).groupBy("digest")
    heads = heads.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    pages = join_counted(pages, freeze(heads), "digest", F.xxhash64("page_id").cast("string")).select(
        "page_id", "url", "html", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    )

    def write(batches):
        out, files, left = None, None, 0
        for part in slices(batches, "html"):
            for row in part.to_pylist():
                if left <= 0:
                    if out:
                        out.close()
                        yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})
                    if files is None:
                        files, base = FileSystem.from_uri(folder)
                        files.create_dir(base, recursive=True)
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    path, n, left = f"{folder}/{name}", 0, ARCHIVE_BYTES
                    out = files.open_output_stream(f"{base}/{name}", compression=None)
                record = make_record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], date)
                out.write(record)
                n, left = n + 1, left - len(record)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return freeze(pages.mapInArrow(write, "path string, records long"))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives in columns ``path`` and ``records``, one archive at a time in each task.

    Every digest is verified, and an archive that does not hold ``records`` records is an error. ``payload`` is null for revisits and where ``payloads`` is False.
    """
    spark = archives.sparkSession
    ship_package(spark)
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("payload", pa.binary())])

    def read(batches):
        batch = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds
        )
        for paths in batches:
            for path, records in zip(paths.column("path").to_pylist(), paths.column("records").to_pylist()):
                files, at = FileSystem.from_uri(path)
                rows, size = [], 0
                with files.open_input_stream(at, compression=None) as stream:
                    for headers, block in read_records(stream):
                        row, records = _row(headers, block), records - 1
                        rows.append(row if payloads else (*row[:-1], None))
                        size += len(block) if payloads else 200
                        if size > READ_BYTES * 16:
                            yield batch(rows)
                            rows, size = [], 0
                if records:
                    raise ValueError(f"{path} has {'more' if records < 0 else 'fewer'} records than were written")
                if rows:
                    yield batch(rows)

    tasks = max(1, spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return archives.select("path", "records").repartition(tasks, "path").mapInArrow(read, RECORD)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    records = read_archives(write_archives(pages, folder), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
