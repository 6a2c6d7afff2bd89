"""Web archives in the WARC format, written in order by many tasks and committed by a manifest."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.store import saved

FILE_BYTES = 1 << 30
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    scheme, mark, rest = path.partition(":")
    if not mark or "/" in scheme:
        return fs.LocalFileSystem(), path
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme  # Hadoop's names for the same store
    return fs.FileSystem.from_uri(f"{scheme}:{rest}" if rest.startswith("//") else f"{scheme}://{rest}")


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record with its headers and digests; a revisit leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id, digest)}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url))
    if page_id is not None:
        lines.append(f"Page-Id: {page_id}")
    if revisit:
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_record_id(first_id, digest)}"] + [f"Refers-To-Page-Id: {first_id}"] * (first_id is not None)
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str, file_bytes: int = FILE_BYTES, least_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files in ``folder``; returns the manifest of files.

    Records are sorted by ``page_id`` across all files.  Of pages with equal
    payloads of at least ``least_revisit_bytes``, the one with the smallest id
    is a response and the others revisit it; pages that repeat this id are
    responses too, and ids come before nulls.  A null page counts as empty.
    Each record is a gzip member of its own, and a file is closed once it
    has ``file_bytes``.  Files get their names when complete, and count only
    once the manifest lists them, so tasks may fail and run again.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.sha1(body).alias("digest"), "url", body.alias("payload"))
    ids = saved(rows.select("page_id", "digest", (F.length("payload") >= least_revisit_bytes).alias("may_revisit")), "payloads")
    first = saved(ids.where("may_revisit").groupBy("digest").agg(F.min("page_id").alias("first_id")), "payloads")
    # Which pages are revisits travels beside the pages and sorts before them, so that payloads are moved once.
    revisits = ids.where("may_revisit").join(first, "digest").where("not page_id <=> first_id").select("page_id", "digest", "first_id").distinct()
    dated = rows.withColumn("first_id", F.lit(None).cast("long")).unionByName(revisits, allowMissingColumns=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        store.create_dir(root, recursive=True)
        part, stream, number, temporary = TaskContext.get().partitionId(), None, 0, ""
        count = size = 0

        def close() -> pa.RecordBatch:
            stream.close()
            name = f"part-{part:06d}-{number:05d}.warc.gz"
            if store.get_file_info(f"{root}/{name}").type == fs.FileType.NotFound:
                store.move(temporary, f"{root}/{name}")
            else:  # an earlier attempt of this task has written the same
                store.delete_file(temporary)
            return pa.RecordBatch.from_pydict({"file": [name], "records": [count], "bytes": [size]})

        revisit = None  # of the rows that follow: id, digest, id of the response
        for batch in batches:
            for page_id, digest, url, payload, first_id in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if payload is None:
                    revisit = page_id, digest, first_id
                    continue
                again = revisit is not None and revisit[:2] == (page_id, digest)
                if stream is None:
                    temporary, count, size = f"{root}/.{part:06d}-{number:05d}-{uuid.uuid4().hex}.tmp", 0, 0
                    stream = store.open_output_stream(temporary, compression=None)
                packed = gzip.compress(record(page_id, url, payload, revisit[2] if again else None, again, date), 6, mtime=0)
                stream.write(packed)
                count, size = count + 1, size + len(packed)
                if size >= file_bytes:
                    yield close()
                    stream, number = None, number + 1
        if stream is not None:
            yield close()

    order = F.col("page_id").asc_nulls_last(), F.col("digest")
    ordered = dated.repartitionByRange(*order).sortWithinPartitions(*order, F.col("payload").isNotNull(), "url")
    return saved(ordered.mapInArrow(write, "file string, records long, bytes long"), "manifest")


def read_record(stream: io.BufferedIOBase) -> tuple[dict[str, str], bytes] | None:
    """The next record's headers and block, or None at the end."""
    if not (line := stream.readline()):
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    headers = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8").partition(":")
        headers[name.lower()] = value.strip()
    size = int(headers["content-length"])
    block = stream.read(size)
    if len(block) != size or stream.read(4) != b"\r\n\r\n":
        raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
    return headers, block


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of the files that ``manifest`` lists, one row each; a response whose payload does not match its digest is an error."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    rows, held = [], 0
                    while found := read_record(stream):
                        headers, block = found
                        head, _, payload = block.partition(b"\r\n\r\n")
                        length = int(head.lower().rpartition(b"content-length:")[2])
                        digest, kind = headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"]
                        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"record {headers['warc-record-id']} in {name} is damaged")
                        number = lambda key, own=headers: int(own[key]) if key in own else None
                        rows.append((number("page-id"), headers.get("warc-target-uri"), length, digest, kind, number("refers-to-page-id"),
                                     payload if kind == "response" else None))
                        held += len(payload)
                        if held > 1 << 23:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    # With a number given, the few small rows stay apart, and so files are read side by side.
    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(read, _FIELDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [x.split() for x in _FIELDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, kinds[kind]) for x, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)], [name for name, _ in fields])
