"""Web archives (WARC) with a two-level capture index.

Records are written as gzip members, so each can be read alone by its offset. The index lists
captures by reversed host and path, in compressed blocks; a sparse directory next to each
index file holds the first key of every block. A lookup finds the file and then the block by
binary search and reads only that block and the record.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.texts import keep
from tidemark.session import run_dir
from tidemark.sources.tables import read_table

READ_BYTES = 64_000_000  # of archived records that a task of a lookup reads at most, if all are asked for
BLOCK_LINES = 1000
MIN_REVISIT_BYTES = 100
CAPTURED = "1970-01-01T00:00:00Z"  # written where the time of a capture is unknown


def capture_key(url: str | None, page_id: int) -> str:
    """Sort key of a capture: reversed host, path and query, then the page's number."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        place = f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"
    except ValueError:  # not a URL
        place = url or ""
    return f"{quote(place, safe='/?&=%,;:+~@!$()*')} {page_id + (1 << 63):020d}"


def record_bytes(row: dict) -> bytes:
    """One WARC record; a revisit names the page that holds its payload instead of repeating it."""
    payload, revisit = row["payload"], row["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{row['page_id']}')}>",
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
        "Page-Id": row["page_id"],
    }
    if revisit:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{row['refers_to']}')}>",
                 "Refers-To-Page-Id": row["refers_to"]}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, size of the full payload and the payload that a record holds itself."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(http.rpartition(b"Content-Length: ")[2]), payload


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives in ``folder`` and index them.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest ``page_id``
    is a response and the others revisit it. NULL html is an empty payload; rows without a
    ``page_id`` are left out. Returns the list of index files with their first keys and the bytes of their records. A task
    that runs again writes new files, and only files of finished tasks are listed.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).where("page_id is not null")
    pages = pages.withColumn("digest", F.sha2("html", 256))
    firsts = (pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").select("digest", "holder"))
    rows = pages.join(firsts, "digest", "left").withColumn(
        "refers_to", F.when(F.col("holder") != F.col("page_id"), F.col("holder")))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, at, out = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            lines = []
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(name, compression=None)
                data = gzip.compress(record_bytes({"page_id": page_id, "url": url, "payload": html.encode(), "digest": digest,
                                                   "refers_to": refers_to}), 4, mtime=0)
                out.write(data)
                lines.append((capture_key(url, page_id), name, at, len(data)))
                at += len(data)
            if lines:
                yield pa.record_batch([pa.array(c) for c in zip(*lines)], ["key", "file", "at", "size"])
        if out is not None:
            out.close()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, at, out, directory, lines, archived = f"{base}/{uuid.uuid4().hex}.cdx.gz", 0, None, [], [], 0

        def close_block() -> None:
            nonlocal at
            data = gzip.compress("\n".join("\t".join(map(str, x)) for x in lines).encode(), mtime=0)
            out.write(data)
            directory.append(f"{lines[0][0]}\t{at}\t{len(data)}")
            at += len(data)
            lines.clear()

        for batch in batches:
            out = out or store.open_output_stream(name, compression=None)
            archived += sum(batch.column(3).to_pylist())
            for line in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    close_block()
        if out is not None:
            if lines:
                close_block()
            out.close()
            with store.open_output_stream(f"{name}.dir", compression=None) as sparse:
                sparse.write("\n".join(directory).encode())
            yield pa.record_batch([pa.array([directory[0].split("\t")[0]]), pa.array([name]), pa.array([archived])],
                                  ["first_key", "index_file", "archived_bytes"])

    places = "key string, file string, at long, size long"
    written = keep(rows.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(records, places))
    return keep(written.repartitionByRange("key").sortWithinPartitions("key")
                .mapInArrow(blocks, "first_key string, index_file string, archived_bytes long"))


def read_captures(index: DataFrame, keys: DataFrame, folder: str) -> DataFrame:
    """Look up captures by ``key`` and read their records; unknown keys give no row.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest`` (both of
    the full payload), ``refers_to`` and ``payload`` (NULL for a revisit).
    """
    files = sorted(tuple(r) for r in index.collect())  # one row per task that wrote an index file
    # Keys are short but their records are not, so the number of tasks follows the records.
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-sum(f[2] for f in files) // READ_BYTES))
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = [f[0] for f in files]
        for batch in batches:
            found = [bisect_right(firsts, k) - 1 for k in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int32())], ["key", "part"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        part = block = None
        opened: dict[str, pa.NativeFile] = {}

        def piece(name: str, at: int, size: int) -> bytes:
            if name not in opened:
                if len(opened) > 50:
                    opened.clear()
                opened[name] = store.open_input_file(name)
            return gzip.decompress(opened[name].read_at(size, at))

        for batch in batches:
            made = []
            for key, number in zip(*(c.to_pylist() for c in batch.columns)):
                if number != part:
                    part, block = number, None
                    with store.open_input_file(f"{files[number][1]}.dir") as sparse:
                        directory = [line.split("\t") for line in sparse.read().decode().split("\n")]
                    heads = [d[0] for d in directory]
                if (at := bisect_right(heads, key) - 1) != block:
                    block = at
                    text = piece(files[number][1], int(directory[at][1]), int(directory[at][2])).decode()
                    lines = {k: rest for k, *rest in (x.split("\t") for x in text.split("\n"))}
                if key in lines:
                    name, start, size = lines[key]
                    fields, full, payload = parse_record(piece(name, int(start), int(size)))
                    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record of page {fields['Page-Id']} in {name}")
                    refers = fields.get("Refers-To-Page-Id")
                    made.append((int(fields["Page-Id"]), fields["WARC-Target-URI"], kind, full, digest, refers and int(refers),
                                 payload.decode() if kind == "response" else None))
            if made:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*made), kinds)], names)

    return (keys.select("key").mapInArrow(assign, "key string, part int").where("part >= 0")
            .repartitionByRange(tasks, "part", "key").sortWithinPartitions("part", "key").mapInArrow(
        fetch, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload string"))


def capture_keys(pages: DataFrame) -> DataFrame:
    """The index key of every page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(map(capture_key, batch.column(1).to_pylist(), batch.column(0).to_pylist()), pa.string())], ["key"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).where("page_id is not null").mapInArrow(run, "key string")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as web archives, look each up in the index and report what it holds."""
    pages, folder = read_table(spark, base_dir, "pages"), run_dir(spark, "captures")
    index = write_archive(pages, folder)
    return read_captures(index, capture_keys(pages), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
