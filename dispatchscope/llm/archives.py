"""Web archives (WARC) of pages, written in shards and read back.

Pages are sorted within ranges of their ids. A task writes a range to files
that it closes at a given compressed size, under temporary names; a closed file
takes its final name, and a manifest of all files ends the job. Records, names and
sizes depend on the pages and the number of ranges alone, so a task that runs
again replaces its files by equal ones. Readers take what the manifest lists.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.llm.ranges import range_bounds, range_of
from dispatchscope.llm.tables import read_pages
from dispatchscope.sources.storage import new_run_dir

#: Payloads from this size on are stored once; equal ones refer to that record.
LEAST_SHARED = 1000
#: A file is closed when its compressed records reach this size.
FILE_BYTES = 256 << 20
MANIFEST = "manifest.json"
_LEVEL = 4


def file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder named by path or URI, and its path there."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return pafs.FileSystem.from_uri(folder)


def block_of(html: bytes) -> bytes:
    """The head of the HTTP answer that carried a page."""
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)


def named(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def record(page_id: int | None, url: str | None, html: bytes, date: str, refers_to: tuple[int | None] | None) -> bytes:
    """One compressed record; ``refers_to`` holds the id of the page that has the payload, if another has."""
    head, payload = block_of(html), hashlib.sha1(html).digest()
    body = head if refers_to else head + html
    uri = lambda page: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}').urn}>"
    fields = [
        ("WARC-Type", "revisit" if refers_to else "response"),
        ("WARC-Record-ID", uri(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "", safe="!#$%&'()*+,/:;=?@[]~")),
        ("WARC-Payload-Digest", named(payload)),
        ("WARC-Block-Digest", named(hashlib.sha1(body).digest())),
        ("X-Page-ID", "" if page_id is None else str(page_id)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    if refers_to:
        fields[4:4] = [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", uri(refers_to[0])),
            ("X-Refers-To-Page-ID", "" if refers_to[0] is None else str(refers_to[0])),
        ]
    text = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(_LEVEL, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + body + b"\r\n\r\n") + packer.flush()


class _Files:
    """Writes records to the files of one range after another."""

    def __init__(self, folder: str, file_bytes: int) -> None:
        (self._fs, self._folder), self._most = file_system(folder), file_bytes
        self._range, self._part, self._out = None, 0, None

    def add(self, range_: int, data: bytes) -> Iterator[tuple[str, int, int]]:
        if range_ != self._range or self._size >= self._most:
            yield from self.close()
            self._part = self._part + 1 if range_ == self._range else 0
            self._range, self._size, self._n = range_, 0, 0
            self._name = f"pages-{range_:06}-{self._part:04}.warc.gz"
            self._temporary = f"{self._folder}/.{self._name}.{uuid.uuid4().hex}"
            self._out = self._fs.open_output_stream(self._temporary, compression=None)
        self._out.write(data)
        self._size += len(data)
        self._n += 1

    def close(self) -> Iterator[tuple[str, int, int]]:
        """End the open file, give it its final name and report it."""
        if self._out is not None:
            self._out.close()
            self._fs.move(self._temporary, f"{self._folder}/{self._name}")
            self._out = None
            yield self._name, self._n, self._size


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "2000-01-01T00:00:00Z",
    ranges: int | None = None,
    file_bytes: int = FILE_BYTES,
    least_shared: int = LEAST_SHARED,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page to a new ``folder``, and its manifest last.

    Of equal payloads of ``least_shared`` bytes or more, the page of the largest
    id is written whole and the others refer to it; a repeated row of that page
    refers to it too. Null html is an empty payload, a null url an empty one.
    ``ranges`` (by default as many as the size of the pages asks for) hold about
    as many pages each and have a task of their own. Payloads are shuffled once: a small row before a page's
    own, not a join, tells the writer what the page refers to.
    """
    thin = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    bounds = range_bounds(thin, "id", "html", ranges)

    large = thin.where(F.octet_length("html") >= least_shared).select("id", F.sha1(F.col("html").cast("binary")).alias("digest"))
    shared = large.groupBy("digest").agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1")
    notes = large.distinct().join(shared, "digest").select("id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "digest", "holder")
    own = thin.withColumns({"digest": F.lit(None).cast("string"), "holder": F.lit(None).cast("long")})
    sorted_rows = (
        own.unionByName(notes)
        .withColumn("range", range_of("id", bounds))
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions("range", "id", F.col("html").isNotNull(), "url", "html")
    )
    fs, path = file_system(folder)
    fs.create_dir(path, recursive=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at, holders, done = _Files(folder, file_bytes), (), {}, set()

        def records() -> Iterator[tuple[str, int, int]]:
            nonlocal at, holders, done
            for batch in batches:
                for i in range(batch.num_rows):
                    range_, page, url, html, digest, holder = (batch.column(x)[i].as_py() for x in ("range", "id", "url", "html", "digest", "holder"))
                    if at != (page,):
                        at, holders, done = (page,), {}, set()
                    if digest is not None:
                        holders[digest] = holder
                        continue
                    data, refers_to = html.encode(), None
                    if holders and (key := hashlib.sha1(data).hexdigest()) in holders:
                        refers_to = (holders[key],) if holders[key] != page or key in done else None
                        done.add(key)
                    yield from files.add(range_, record(page, url, data, date, refers_to))
            yield from files.close()

        for name, count, size in records():
            yield pa.RecordBatch.from_pydict({"name": [name], "records": [count], "bytes": [size]})

    written = sorted_rows.mapInArrow(write, "name string, records long, bytes long").collect()  # one row per file
    with fs.open_output_stream(f"{path}/.{MANIFEST}") as out:
        out.write(json.dumps({"files": [x.asDict() for x in sorted(written)]}, indent=1).encode())
    fs.move(f"{path}/.{MANIFEST}", f"{path}/{MANIFEST}")


def members(source: pa.NativeFile) -> Iterator[bytes]:
    """The records of a file of gzip members, one after another."""
    unpacker, parts = zlib.decompressobj(31), []
    while data := source.read(1 << 20):
        while data:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends within a record")


def parsed(data: bytes) -> tuple:
    """Page id, url, type, payload (null for a revisit), its size and digest, and the page referred to."""
    head, _, body = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = body[: int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    whole = fields["WARC-Type"] == "response"
    if named(hashlib.sha1(body).digest()) != fields["WARC-Block-Digest"] or whole and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    number = lambda x: int(x) if x else None
    return number(fields["X-Page-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], payload if whole else None, size, digest.hex(), number(fields.get("X-Refers-To-Page-ID"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all files in the manifest of ``folder``, with their digests checked.

    Returns ``page_id``, ``url``, ``record_type``, ``payload`` (null for a
    revisit), ``payload_bytes`` and ``payload_digest`` (both of the full
    payload) and ``refers_to``. A damaged record is an error.
    """
    fs, path = file_system(folder)
    with fs.open_input_stream(f"{path}/{MANIFEST}") as file:
        names = [(x["name"],) for x in json.loads(file.read())["files"]]
    columns = ["page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = file_system(folder)
        as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], columns)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, size = [], 0
                with fs.open_input_stream(f"{path}/{name}", compression=None) as file:
                    for data in members(file):
                        rows.append(parsed(data))
                        size += len(data)
                        if size > 4 << 20:
                            yield as_batch(rows)
                            rows, size = [], 0
                if rows:
                    yield as_batch(rows)

    files = spark.createDataFrame(names, "name string").repartition(max(1, min(len(names), int(spark.conf.get("spark.sql.shuffle.partitions")))))
    return files.mapInArrow(read, "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")


def run_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives in the cluster's shared folder and list their records."""
    folder = new_run_dir(spark, "archives")
    write_archives(read_pages(spark, root), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
