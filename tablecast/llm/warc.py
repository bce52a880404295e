"""Web archives (WARC) of pages, with a two-level index for single captures.

Writing. Every page becomes a record in its own gzip member, so that it can be
read without the rest of the file. Of pages with equal content one is stored in
full and the others refer to it. Spark's text writer commits the files; as it
ends every row with a line separator, a record's last byte, which is zero in a
gzip member below 16 MB, is left for the separator to supply.

Index. Captures are sorted by their URL with the host reversed, so that a site's
pages lie together. Sorted lines are packed into compressed blocks; a directory
keeps the first key of each block. A look-up finds the block by binary search in
the directory, the line by binary search in the block, and then reads only the
record's own bytes. Blocks have a bounded size. A directory that outgrows memory is
itself packed into blocks, with a smaller directory above it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecast.llm.common import join_spread, map_texts, saved, slices
from tablecast.runtime import fresh_dir
from tablecast.sources.tables import read_table

BLOCK_LINES = 3000
BLOCK_BYTES = 4 << 20
DIRECTORY_ENTRIES = 50_000

_MEMBER = 8 << 20  # below 16 MB, a member's length ends in a zero byte
_READ = 1 << 20
_KEY = 1000
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """The URL with its host reversed (``com,example)/path``); scheme, port, ``www``, fragment and line breaks are left out."""
    url = re.sub(r"[\r\n]", "", url or "")
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return re.sub(r"\s", "%20", url)
    key = f"{','.join(reversed(host.split('.')))}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")
    return re.sub(r"\s", "%20", key)


def _capture_key(url: str | None, page_id: int | None) -> str:
    """The key of a page's capture; of a very long URL the end is replaced by a digest."""
    key = url_key(url)
    if len(key) > _KEY:
        key = f"{key[:_KEY]}~{hashlib.sha1(key.encode()).hexdigest()}"
    return f"{key} {'-' if page_id is None else f'{page_id:020d}'}"


def _members(data: bytes) -> bytes:
    """``data`` as gzip members, without the last byte, which is zero."""
    found = []
    for start in range(0, len(data), _MEMBER):
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        found.append(pack.compress(data[start : start + _MEMBER]) + pack.flush())
    return b"".join(found)[:-1]


def _write(blobs: DataFrame, folder: str) -> None:
    """Write a single binary column of ``_members``, one after the other."""
    blobs.select(F.col(blobs.columns[0]).cast("string")).write.option("lineSep", "\0").text(folder)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files into the new ``folder``.

    Of pages with equal content of at least ``min_bytes`` bytes, the one with the
    smallest page_id is stored as a response, the others as revisits to it. NULL
    content is empty; a page without a URL has no target. Pages without an id are named by
    their URL and content, and no page refers to them. The files hold gzip-compressed WARC records,
    though Spark names them ``.txt``.
    """
    captured = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    firsts = rows.where(F.octet_length("html") >= min_bytes).groupBy("sha1").agg(F.min("page_id").alias("first_id"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            records = []
            for row in part.to_pylist():
                payload = row["html"].encode()
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                revisit = row["first_id"] is not None and row["first_id"] != row["page_id"]
                http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
                block = http if revisit else http + payload
                header = {
                    "WARC-Type": "revisit" if revisit else "response",
                    "WARC-Record-ID": _record_id(row),
                    "WARC-Date": captured,
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "Content-Type": "application/http; msgtype=response",
                    "Content-Length": len(block),
                }
                if row["url"] is not None:
                    header["WARC-Target-URI"] = re.sub(r"[\r\n]", "", row["url"])
                if revisit:
                    header |= {"WARC-Refers-To": f"<urn:page:{row['first_id']}>", "WARC-Profile": _REVISIT}
                lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
                records.append(_members(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"))
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    _write(map_texts(join_spread(rows, firsts, "sha1"), run, "record binary"), folder)


def _record_id(page: dict) -> str:
    if page["page_id"] is not None:
        return f"<urn:page:{page['page_id']}>"
    return f"<urn:sha1:{hashlib.sha1(repr((page['url'], page['sha1'])).encode()).hexdigest()}>"


def _uri(path: str) -> str:
    """The address of a file as Spark names it, without spaces and as pyarrow expects it."""
    address = re.sub(r"^s3[an]:", "s3:", re.sub(r"^(file:)?/+", "file:///", path))
    return quote(address, safe=":/@")


def _open(uri: str) -> pa.NativeFile:
    """A file in the shared folder, for reads at any place."""
    system, name = fs.FileSystem.from_uri(uri)
    return system.open_input_file(name)


def _read_members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member of a file, which is read once, in pieces."""
    with _open(path) as file:
        offset, data = 0, file.read(_READ)
        while data:
            unpack, content, length = zlib.decompressobj(31), [], 0
            while data and not unpack.eof:
                content.append(unpack.decompress(data))
                length += len(data)
                data = unpack.unused_data or file.read(_READ)
            length -= len(unpack.unused_data)
            yield offset, length, b"".join(content)
            offset += length


def _inflate(data: bytes) -> bytes:
    """The content of one or more gzip members."""
    content = []
    while data:
        unpack = zlib.decompressobj(31)
        content.append(unpack.decompress(data))
        data = unpack.unused_data
    return b"".join(content)


def _parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _page(reference: str) -> int | None:
    """The page_id that a record is named by, if any."""
    kind, _, name = reference.strip("<>").rpartition(":")
    return int(name) if kind == "urn:page" else None


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of all files in a folder, one to a task as far as there are tasks."""
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path")
    return files.repartition(spark.sparkContext.defaultParallelism * 4, "path")


def index_archives(spark: SparkSession, archives: str, folder: str) -> DataFrame:
    """Index all records below ``archives`` into the new ``folder``; returns the block directory.

    A line holds a capture's key and where its record lies: file, offset and length.
    """

    def captures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (_uri(path) for batch in batches for path in batch.column("path").to_pylist()):
            keys, lines = [], []
            record, start, size = b"", 0, 0
            for offset, length, content in _read_members(path):
                if not record:
                    start, size = offset, 0
                record, size = record + content, size + length
                head, _, block = record.partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                if len(block) < int(fields["Content-Length"]) + 4:
                    continue  # a long record goes on in the next member
                keys.append(_capture_key(fields.get("WARC-Target-URI"), _page(fields["WARC-Record-ID"])))
                lines.append(f"{keys[-1]} {path} {start} {size}")
                record = b""
                if len(keys) >= BLOCK_LINES:
                    yield pa.RecordBatch.from_pydict({"key": keys, "line": lines})
                    keys, lines = [], []
            if keys:
                yield pa.RecordBatch.from_pydict({"key": keys, "line": lines})

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, size = [], 0
        for line in (line for batch in batches for line in batch.column("line").to_pylist()):
            if len(lines) >= BLOCK_LINES or size + len(line.encode()) > BLOCK_BYTES:
                yield pa.RecordBatch.from_pydict({"block": [_members("\n".join(lines).encode())]})
                lines, size = [], 0
            lines.append(line)
            size += len(line.encode()) + 1
        if lines:
            yield pa.RecordBatch.from_pydict({"block": [_members("\n".join(lines).encode())]})

    def directory(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (_uri(path) for batch in batches for path in batch.column("path").to_pylist()):
            for offset, length, content in _read_members(path):
                key = " ".join(content.partition(b"\n")[0].decode().split(" ")[:2])
                yield pa.RecordBatch.from_pydict({"key": [key], "line": [f"{key} {path} {offset} {length}"]})

    rows = saved(_files(spark, archives).mapInArrow(captures, "key string, line string"))
    level = 0
    while level == 0 or rows.count() > DIRECTORY_ENTRIES:
        level += 1
        _write(rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(blocks, "block binary"), f"{folder}/{level}")
        rows = saved(_files(spark, f"{folder}/{level}").mapInArrow(directory, "key string, line string"))
    return rows.select("line", F.lit(level).alias("level"))


def _matching(key: str, lines: list[str], level: int, read: Callable[[str, int], list[str]]) -> Iterator[str]:
    """The lines of captures named ``key`` below a sorted directory, ``level`` levels of blocks down."""
    if level == 0:
        for line in lines[bisect_left(lines, key) :]:
            if not line.startswith(key + " "):
                break
            yield line
        return
    # Repeated captures may begin in the block before and run over several.
    start, end = bisect_left(lines, key), bisect_left(lines, key + "!")
    for line in lines[max(start - 1, 0) : end]:
        yield from _matching(key, read(line, level), level - 1, read)


def look_up(captures: DataFrame, directory: DataFrame) -> DataFrame:
    """All archived records of the captures in ``captures`` (page_id, url).

    Returns page_id, record_type, refers_to, payload and payload_digest as the
    record states it. A revisit's payload is empty. A capture without a page_id stands for
    all pages of its URL that have none.
    """
    spark = captures.sparkSession
    entries = directory.toArrow()
    level = entries["level"][0].as_py() if len(entries) else 0
    shared = spark.sparkContext.broadcast(sorted(entries["line"].to_pylist()))

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("url").to_pylist(), batch.column("page_id").to_pylist())
            yield pa.RecordBatch.from_pydict({"key": [_capture_key(url, page) for url, page in rows]})

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[str, list[str]]] = {}

        def read(entry: str, level: int) -> list[str]:
            # Keys come in order, so keeping one block of each level reads each about once.
            if level not in held or held[level][0] != entry:
                _, _, path, offset, length = entry.split(" ")
                with _open(path) as file:
                    held[level] = entry, _inflate(file.read_at(int(length), int(offset))).decode().split("\n")
            return held[level][1]

        last = None
        for batch in batches:
            found = []
            for key in batch.column("key").to_pylist():
                if key == last:
                    continue
                last = key
                for line in _matching(key, shared.value, level, read):
                    _, _, path, offset, length = line.split(" ")
                    found.append({"path": path, "offset": int(offset), "length": int(length)})
            yield pa.RecordBatch.from_pylist(found, _PLACE)

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        found, held = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["path"] != name:
                    if file:
                        file.close()
                    name, file = row["path"], _open(row["path"])
                fields, payload = _parse(_inflate(file.read_at(row["length"], row["offset"])))
                refers = fields.get("WARC-Refers-To")
                found.append(
                    {
                        "page_id": _page(fields["WARC-Record-ID"]),
                        "record_type": fields["WARC-Type"],
                        "refers_to": refers and _page(refers),
                        "payload": payload,
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                    }
                )
                held += len(payload)
                if held > _MEMBER:
                    yield pa.RecordBatch.from_pylist(found, _RECORD)
                    found, held = [], 0
        yield pa.RecordBatch.from_pylist(found, _RECORD)
        if file:
            file.close()

    sought = captures.select("page_id", "url").mapInArrow(keys, "key string")
    found = sought.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        places, "path string, offset long, length long"
    )
    # Each file's records are read from front to back.
    return found.repartitionByRange("path", "offset").sortWithinPartitions("path", "offset").mapInArrow(
        records, "page_id long, record_type string, refers_to long, payload binary, payload_digest string"
    )


_PLACE = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
    ]
)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to a web archive and read back through its index."""
    pages = read_table(spark, base, "pages").select("page_id", "url", "html")
    archives, index = fresh_dir(spark, "warc"), fresh_dir(spark, "warc-index")
    write_archives(pages, archives)

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, stated = batch.column("payload").to_pylist(), batch.column("payload_digest").to_pylist()
            revisit = [kind == "revisit" for kind in batch.column("record_type").to_pylist()]
            read = (base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads)
            names = ["page_id", "record_type", "refers_to"]
            yield pa.RecordBatch.from_arrays(
                [
                    *map(batch.column, names),
                    pa.array(map(len, payloads), pa.int64()),
                    pa.array([old if r else new for r, old, new in zip(revisit, stated, read)], pa.string()),
                ],
                [*names, "payload_bytes", "payload_digest"],
            )

    schema = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"
    found = saved(look_up(pages, index_archives(spark, archives, index)).mapInArrow(digests, schema))
    # A revisit has the payload of the response it refers to.
    full = (
        found.where("record_type = 'response'")
        .select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("full_bytes"))
        .distinct()
    )
    return found.join(full, ["refers_to", "payload_digest"], "left").select(
        "page_id",
        F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )
