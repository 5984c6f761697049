"""WARC archives that are written together with an index and read by byte range.

Each record is a gzip member of its own.  The task that writes an archive file also yields an index row for each
record: file, offset, length, URL and digest.  Readers pick records in the index, sort them by place, join
neighbours into one range and fetch only those ranges.  A page whose payload equals that of a page with a smaller
id is written as a revisit record without a payload, which names the page that holds it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.llm.common import open_store, releasing
from heatledger.sources.tables import read_table, run_dir

#: Bytes between two wanted records that are read rather than skipped, and the most that one read fetches.
GAP, RANGE = 64 << 10, 4 << 20
#: Bytes of records that one reading task gets.
TASK_BYTES = 16 << 20
#: The date written into records; the archives of equal pages are equal.
DATE = "1970-01-01T00:00:00Z"
INDEX = "page_id long, url string, digest string, payload_bytes long, file string, at long, bytes long"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None, revisit: bool) -> tuple[bytes, str]:
    """One WARC record as a gzip member, and the digest of its payload."""
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": " ".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": str(len(payload)),
        "Content-Type": "text/html; charset=utf-8",
    }
    if page_id is not None:
        fields["WARC-Page-ID"] = str(page_id)
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To-Page-ID"] = "" if original is None else str(original)
        payload = b""
    fields["Content-Length"] = str(len(payload))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n", 4, mtime=0), digest


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def write_warc(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as archives below ``folder`` and returns their index.

    The payload is the html in UTF-8 (null: empty).  Of pages with equal payloads of at least ``least`` bytes, those
    with the smallest page_id are responses and the others revisits; a page without an id revisits if another has
    one.  ``folder`` must be new and reachable by all tasks.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("sha1"))
    first = keyed.groupBy("sha1").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1 AND original IS NOT NULL").drop("n")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original")) & (F.octet_length("html") >= least)
    # Equal payloads may be a large part of all pages; as a join, Spark splits their partition by size.
    rows = keyed.join(first, "sha1", "left").select("page_id", "url", "html", "original", revisit.alias("revisit"))

    @releasing
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"  # one for each attempt; the index names those that ended well
        index: list[tuple] = []
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:
            for batch in batches:
                for page_id, url, html, original, revisits in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    body = html.encode()
                    member, digest = record(page_id, url, body, original, revisits)
                    index.append((page_id, url, digest, len(body), name, file.tell(), len(member)))
                    file.write(member)
        # The index follows the closed file, so it never names bytes that aren't written.
        columns = zip(*index, strict=True) if index else [[] for _ in schema]
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)], schema=schema)

    schema = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in (c.split() for c in INDEX.split(", "))])
    store, path = open_store(folder)
    store.create_dir(path)
    rows.mapInArrow(written, INDEX).write.parquet(f"{folder}/index.parquet")
    return pages.sparkSession.read.parquet(f"{folder}/index.parquet")


def read_warc(selected: DataFrame, folder: str) -> DataFrame:
    """The records that the index rows ``selected`` name: page_id, record_type, payload_digest, payload_bytes, refers_to, payload.

    The digest and size of a response are taken from the payload that was read.  Revisits have an empty payload; theirs
    are those that the record names for the full one.
    """
    size = selected.agg(F.sum("bytes")).first()[0] or 0

    @releasing
    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for file, at, members in _ranges(batch.to_pylist()):
                with store.open_input_file(f"{path}/{file}") as archive:
                    data = archive.read_at(members[-1][1] - at, at)
                records = [parse_record(data[a - at : b - at]) for a, b in members]
                full = [(payload_digest(body), len(body)) if f["WARC-Type"] == "response" else (f["WARC-Payload-Digest"].removeprefix("sha1:"), int(f["WARC-Payload-Length"])) for f, body in records]
                number = lambda fields, name: int(fields[name]) if fields.get(name) else None
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number(f, "WARC-Page-ID") for f, _ in records], pa.int64()),
                        pa.array([f["WARC-Type"] for f, _ in records]),
                        pa.array([digest for digest, _ in full]),
                        pa.array([size for _, size in full], pa.int64()),
                        pa.array([number(f, "WARC-Refers-To-Page-ID") for f, _ in records], pa.int64()),
                        pa.array([body for _, body in records], pa.binary()),
                    ],
                    ["page_id", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"],
                )

    placed = selected.select("file", "at", "bytes").repartitionByRange(max(1, -(-size // TASK_BYTES)), "file", "at").sortWithinPartitions("file", "at")
    return placed.mapInArrow(fetched, "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary")


def _ranges(rows: list[dict]) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
    """Sorted index rows joined into reads: file, first byte, and each record's first and end byte."""
    file, members = None, []
    for row in rows:
        at, end = row["at"], row["at"] + row["bytes"]
        if members and (row["file"] != file or at - members[-1][1] > GAP or end - members[0][0] > RANGE):
            yield file, members[0][0], members
            members = []
        file = row["file"]
        members.append((at, end))
    if members:
        yield file, members[0][0], members


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """The ``pages`` table written as WARC files to a new shared folder and read back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    folder = run_dir(spark, "warc")
    index = write_warc(read_table(spark, root, "pages"), folder)
    return read_warc(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
