"""Web archives with a Zstandard dictionary of their own.

An archive opens with a skippable frame that holds a dictionary built from its own
records; then each record follows as a frame by itself, as the published convention for
``.warc.zst`` files has it. Pages that share a payload store it once: the others become
revisit records. Each task writes the archives of its rows and reports them in a
manifest; only archives of tasks that succeeded are listed there, so a task that was
lost and run again leaves nothing double.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.llm.storage import new_folder, written

#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
#: Bytes of records in an archive, before compression; the last record may exceed it.
ARCHIVE_BYTES = 32 << 20
#: Bytes of a dictionary, and of the records it is built from, spread over the archive.
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 64 * DICTIONARY_BYTES
SAMPLE_PART = 16 << 10  # of one record
LEVEL = 3
#: Magic numbers: the dictionary's skippable frame, a Zstandard frame.
DICTIONARY_FRAME, ZSTD_FRAME = 0x184D2A5D, b"\x28\xb5\x2f\xfd"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, records bigint, raw_bytes bigint, stored_bytes bigint"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


def _record_id(page_id: int | None) -> str:
    """The page_id in the lower half; a page without one gets a random number there and a mark above it."""
    number = 1 << 64 | uuid.uuid4().int >> 64 if page_id is None else page_id % (1 << 64)
    return f"<urn:uuid:{uuid.UUID(int=number)}>"


def _page_id(record_id: str) -> int | None:
    n = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    if n >> 64:
        return None
    return n - (1 << 64) if n >> 63 else n


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One archive record; that of a revisit has the HTTP headers without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}",
            f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url))
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_record_id(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """The records as one archive; where they are too few or too short to train a dictionary, it is their own text."""
    step = max(1, sum(min(len(r), SAMPLE_PART) for r in records) // SAMPLE_BYTES)
    samples = [r[:SAMPLE_PART] for r in records[::step]]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        trained = zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packed = zstandard.compress(trained.as_bytes())
    frame = struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed
    press = zstandard.ZstdCompressor(level=LEVEL, dict_data=trained)
    return frame + b"".join(map(press.compress, records))


def records(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """The records of an archive: their header fields, HTTP header fields and payload."""
    trained = None
    if data[:4] == struct.pack("<I", DICTIONARY_FRAME):
        size = struct.unpack("<I", data[4:8])[0]
        content, data = data[8:8 + size], data[8 + size:]
        trained = zstandard.ZstdCompressionDict(zstandard.decompress(content) if content[:4] == ZSTD_FRAME else content)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=trained).stream_reader(data, read_across_frames=True))
    fields = lambda source: dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(source.readline, b"\r\n"))
    while stream.readline():
        head = fields(stream)
        block = io.BytesIO(stream.read(int(head["Content-Length"])))
        stream.read(4)
        block.readline()
        yield head, fields(block), block.read()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def with_revisits(pages: DataFrame) -> DataFrame:
    """Adds payload, size, digest and refers_to: the page that stores an equal payload, else null."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    full = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("size"), F.sha1(payload).alias("digest"))
    shared = (full.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    other = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    return full.join(shared, "digest", "left").select("page_id", "url", "payload", "size", "digest", other.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes every row of ``pages`` (page_id, url, html) to archives in ``folder``; returns their manifest.

    ``folder`` is a path or URI that all executors reach; ``date`` is the time of the
    crawl. A null html is an empty payload, a null URL is left out of its record, and a
    page without a page_id is read back without one. Of
    equal payloads of at least ``REVISIT_BYTES`` the largest page_id stores it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = _open(folder)
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            data = archive(held)
            store.create_dir(at, recursive=True)
            with store.open_output_stream(f"{at}/{name}", compression=None) as out:
                out.write(data)
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(held)],
                                               "raw_bytes": [size], "stored_bytes": [len(data)]})

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(record(*row, date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return written(with_revisits(pages).mapInArrow(run, MANIFEST), "manifest")


def read_archives(manifest: DataFrame, payload: bool = True) -> DataFrame:
    """One row per record of the archives in ``manifest``, with or without its payload.

    Size and digest of a response are taken from the payload that was read; a digest
    other than the recorded one raises an error. A revisit has those of the payload it
    refers to, and no payload itself.
    """
    names = [c.split()[0] for c in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, at = _open(path)
            with store.open_input_stream(at, compression=None) as source:
                data = source.read()
            rows, held = [], 0
            for head, http, body in records(data):
                digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                refers_to = head.get("WARC-Refers-To")
                if refers_to is None and hashlib.sha1(body).hexdigest() != digest:
                    raise ValueError(f"damaged record {head['WARC-Record-ID']} in {path}")
                rows.append((_page_id(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"],
                             refers_to and _page_id(refers_to), int(http["Content-Length"]), digest,
                             *([body if refers_to is None else None] if payload else [])))
                held += len(body) * payload
                if held >= ARCHIVE_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names += ["payload"] * payload
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    return (manifest.select("path").repartition("path")
            .mapInArrow(run, RECORD + ", payload binary" * payload))


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """Archives every crawled page, reads the archives back and lists what they hold."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    manifest = write_archives(pages, new_folder(spark, "archives"))
    return read_archives(manifest, payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                        "refers_to", "url")
