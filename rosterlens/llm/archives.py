"""Web pages as WARC archives with Zstandard frames: writing with revisit records, and reading back.

An archive starts with a skippable frame that holds its compression
dictionary; every record is a frame of its own, so a reader decodes one
record at a time. Pages whose payload another page repeats are written as
revisits of it, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.frames import shared_file_system, stored, table
from rosterlens.session import new_run_folder

#: First bytes of the skippable frame with the dictionary, and of a dictionary or frame inside it.
DICTIONARY_FRAME, FRAME = 0x184D2A5D, b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 64 << 10
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: a response, or a revisit of the response of page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = lambda i: f"<{RECORD_ID}{'' if i is None else i}>"
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {name(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {''.join(url.splitlines())}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a record; raises ``ValueError`` when a header, a length or the digest is wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(x.split(": ", 1) for x in lines if ": " in x)
    if not gap or version != "WARC/1.1" or len(fields) != len(lines):
        raise ValueError("malformed WARC header")
    if missing := {"WARC-Type", "WARC-Record-ID", "WARC-Payload-Digest", "WARC-Date", "Content-Length"} - fields.keys():
        raise ValueError(f"WARC header lacks {sorted(missing)}")
    size = int(fields["Content-Length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"WARC block is {len(rest) - 4} bytes long, not {size}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(next(x for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))[16:])
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError("payload differs from its length or digest")
    number = lambda x: int(x) if (x := x.removeprefix(f"<{RECORD_ID}").removesuffix(">")) else None
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload": None if revisit else payload,
        "payload_bytes": length,
        "payload_digest": digest,
        "refers_to": number(fields["WARC-Refers-To"]) if revisit else None,
    }


def write_archive(path: str, records: Iterator[bytes], limit: int = ARCHIVE_BYTES) -> int:
    """Write records, up to ``limit`` bytes of them, as one archive; returns how many."""
    import zstandard

    samples, size = [], 0
    for record in records:
        samples.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    files, place = shared_file_system(path)
    with files.open_output_stream(place) as out:
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [x[: 16 << 10] for x in samples])
        except zstandard.ZstdError:  # too few samples
            dictionary = None
        else:
            raw = dictionary.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
        compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True).compress
        for record in samples:
            out.write(compress(record))
        count = len(samples)
        while size < limit and (record := next(records, None)) is not None:
            out.write(compress(record))
            size += len(record)
            count += 1
    return count


def read_archive(path: str) -> Iterator[bytes]:
    """The records of an archive, one decoded frame at a time."""
    import zstandard

    files, place = shared_file_system(path)
    with files.open_input_stream(place) as source:
        data = source.read(8)
        dictionary = None
        if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
            size = struct.unpack("<I", data[4:])[0]
            raw = source.read(size)
            if len(raw) != size:
                raise ValueError(f"{path}: the dictionary is cut off")
            if raw.startswith(FRAME):
                raw = zstandard.ZstdDecompressor().decompress(raw)
            dictionary, data = zstandard.ZstdCompressionDict(raw), b""
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        while data or (data := source.read(READ_BYTES)):
            frame, parts = decompressor.decompressobj(), []
            while not frame.eof:
                if not data and not (data := source.read(READ_BYTES)):
                    raise ValueError(f"{path}: the last record is cut off")
                parts.append(frame.decompress(data))
                data = b""
            data = frame.unused_data
            yield b"".join(parts)


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """page_id, url, payload, digest, refers_to: which pages repeat the payload of another.

    Of equal payloads of at least ``min_bytes``, the largest page id keeps the
    payload and the others refer to it. A null html is an empty payload; rows
    without a page id keep their payload unless a row with one has the same.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    keepers = rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    return rows.join(keepers.where("copies > 1"), "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``with_revisits`` as archives into ``folder``; returns archive, records.

    A repeated task writes new files; only those of the task that succeeded are listed.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, len(batch), 500) for row in batch.slice(start, 500).to_pylist())
        records = (record_bytes(r["page_id"], r["url"], r["payload"], base64.b32encode(r["digest"]).decode(), r["refers_to"]) for r in rows)
        for first in records:
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            count = write_archive(path, _chain(first, records))
            yield pa.RecordBatch.from_pydict({"archive": [path], "records": pa.array([count], pa.int64())})

    files, place = shared_file_system(folder)
    files.create_dir(place)
    return pages.mapInArrow(written, "archive string, records long")


def _chain(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


RECORD_SCHEMA = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives named in column ``archive``; a damaged archive stops the job."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                rows, size = [], 0
                for record in read_archive(path):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > (8 << 20):
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every row of ``pages`` to archives, read them back, and describe each record."""
    rows = with_revisits(table(spark, folder, "pages").select("page_id", "url", "html"))
    archives = stored(write_archives(rows, new_run_folder(spark, "warc")), "warc-list")
    each = archives.select("archive").repartition(max(1, archives.count()))
    return read_archives(each).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
