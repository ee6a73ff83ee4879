"""WARC archives written from and read into a table of payload chunks.

A payload travels as rows of (record, chunk number, bytes), so neither side
ever holds an oversized record whole: the writer streams chunk after chunk
into a record's gzip member, the reader turns the stream back into chunk rows,
and both carry a running SHA-256 along.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import create_file, file_system

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_chunks(pages: DataFrame, chunk_bytes: int = 1 << 20, revisit_from: int = 100) -> DataFrame:
    """Chunk rows of the records that archive ``pages`` (page_id, url, html).

    Of the pages with equal payloads of at least ``revisit_from`` bytes, the
    one with the smallest page_id becomes a response and the others revisits
    without payload; all other pages are responses. A null html is an empty
    payload. Each record's chunks are consecutive rows. Pages without a
    page_id are responses and nothing refers to them; rows that repeat a
    page_id are archived once each.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sized = pages.select(
        "page_id", "url", body.alias("body"),
        F.octet_length(body).cast("long").alias("payload_bytes"), F.sha2(body, 256).alias("payload_digest"),
    )
    large = sized.where(F.col("payload_bytes") >= revisit_from).select("page_id", "payload_digest")
    firsts = large.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
    revisits = (
        large.join(firsts.where("copies > 1").drop("copies"), "payload_digest")
        .where(F.col("page_id") != F.col("refers_to"))
        .select("page_id", "refers_to")
        .distinct()
    )
    records = sized.join(revisits, "page_id", "left")
    sent = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)
    last = F.greatest(F.ceil(sent / chunk_bytes) - 1, F.lit(0)).cast("int")
    return records.select("*", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("chunk")).select(
        "page_id", "url", "payload_bytes", "payload_digest", "refers_to", "chunk",
        (F.col("chunk") == F.col("last")).alias("is_last"),
        F.when(F.col("refers_to").isNull(), F.substring("body", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))
        .otherwise(F.lit(b"")).alias("data"),
    )


def record_head(row: dict) -> bytes:
    """The WARC and HTTP header lines of a record whose first chunk row this is."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    revisit = row["refers_to"] is not None
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        *([f"WARC-Target-URI: {url}"] if url else []),
        f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
        *([f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{row['refers_to']}>"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}",
    ]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(chunks: DataFrame, folder: str, level: int = 6) -> None:
    """Write chunk rows as gzipped WARC files, one per task, each record a gzip member of its own.

    The running digest of every payload is held against the one its header
    states. ``folder/files`` is a Parquet table of the files that count.
    """

    def write(batches):
        stream = None
        for batch in batches:
            data = batch.column("data")
            for i, row in enumerate(batch.drop_columns(["data"]).to_pylist()):
                if stream is None:
                    part = TaskContext.get().partitionId()
                    path, stream = create_file(folder, f"part-{part:06d}", ".warc.gz")
                if row["chunk"] == 0:
                    member, digest = zlib.compressobj(level, wbits=31), hashlib.sha256()
                    stream.write(member.compress(record_head(row)))
                piece = data[i].as_buffer()
                digest.update(piece)
                stream.write(member.compress(piece))
                if row["is_last"]:
                    if row["refers_to"] is None and digest.hexdigest() != row["payload_digest"]:
                        raise ValueError(f"chunks of page {row['page_id']} do not add up to its payload")
                    stream.write(member.compress(b"\r\n\r\n") + member.flush())
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [path]})

    chunks.mapInArrow(write, "part long, file string").write.parquet(f"{folder}/files")


def read_headers(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name; the first line under the empty name."""
    found: dict[str, str] = {"": stream.readline().decode().strip()}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def read_archives(spark: SparkSession, folder: str, chunk_bytes: int = 1 << 20, payloads: bool = True) -> DataFrame:
    """Chunk rows of all archived records.

    ``payload_bytes`` and ``payload_digest`` run along with the chunks: in the
    row with ``is_last`` they cover the whole payload. For a revisit, which has
    one row without data, they are those its headers state. Without
    ``payloads`` the data is read and summed up but only last rows are given.
    """

    def page(uri: str | None) -> int | None:
        number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def records(path: str):
        files, inner = file_system(path)
        with files.open_input_stream(inner) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16) as stream:
            while stream.peek(1):
                head, http = read_headers(stream), read_headers(stream)
                row = {
                    "page_id": page(head["warc-record-id"]), "url": head.get("warc-target-uri"),
                    "record_type": head["warc-type"], "refers_to": page(head.get("warc-refers-to")),
                }
                size = int(http["content-length"])
                if row["record_type"] == "revisit":
                    digest = head["warc-payload-digest"].removeprefix("sha256:")
                    yield row | {"chunk": 0, "is_last": True, "data": b"", "payload_bytes": size, "payload_digest": digest}
                else:
                    running, done, chunk = hashlib.sha256(), 0, 0
                    while not chunk or done < size:
                        data = stream.read(min(chunk_bytes, size - done))
                        if len(data) < min(chunk_bytes, size - done):
                            raise EOFError(f"record of page {row['page_id']} ends early in {path}")
                        running.update(data)
                        done += len(data)
                        if payloads or done == size:
                            yield row | {
                                "chunk": chunk, "is_last": done == size, "data": data if payloads else None,
                                "payload_bytes": done, "payload_digest": running.hexdigest(),
                            }
                        chunk += 1
                stream.read(4)

    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("chunk", pa.int32()), ("is_last", pa.bool_()), ("data", pa.binary()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ])

    def read(batches):
        rows, held = [], 0
        for batch in batches:
            for path in batch.column("file").to_pylist():
                for row in records(path):
                    rows.append(row)
                    held += 1000 + len(row["data"] or b"")
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.parquet(f"{folder}/files")
    return files.repartitionByRange(max(1, files.count()), "part").mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, chunk int, is_last boolean, data binary, "
        "payload_bytes long, payload_digest string",
    )
