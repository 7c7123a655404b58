"""Write web pages as dictionary-compressed WARC archives, and read such archives.

Each archive file opens with a skippable frame that holds a Zstandard dictionary, which is built from the
first records of that file. Every record then is a frame of its own, so that one can be read without the
others. A payload is archived once; pages with an equal one become revisit records without a payload.
"""

from __future__ import annotations

import base64
import io
import json
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.common import broadcast_if_small, stored
from ledgerspark.session import new_run_dir
from ledgerspark.sources.file_sink import open_store, write_chunks, written_files

#: A new file begins once one has so many bytes.
FILE_BYTES = 1 << 30
#: A dictionary has at most so many bytes and is built from records of up to so many.
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
LEVEL = 6

_DICTIONARY_FRAME = 0x184D2A5D
_ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
_CHUNK_BYTES = 1 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def warc_record(fields: dict[str, str], block: bytes = b"") -> bytes:
    """One record with these named fields and its length."""
    lines = [f"{name}: {value}" for name, value in fields.items()]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the records have in common; None for records too few or too short to tell."""
    try:
        size = min(DICTIONARY_BYTES, sum(map(len, records)) // 8)
        return zstandard.train_dictionary(size, records, k=256, d=8)
    except (zstandard.ZstdError, ValueError):
        return None


def _page_record(row: dict, written: str) -> bytes:
    digest = bytes.fromhex(row["digest"])
    # Revisits name the record that they refer to, so its id follows from the payload.
    known = f"<urn:uuid:{uuid.UUID(bytes=digest[:16], version=5)}>"
    target = "".join(x if x > " " else f"%{ord(x):02X}" for x in row["url"] or f"urn:page:{row['page_id']}")
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": known if row["referred"] else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": written,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": json.dumps(row["page_id"]),
    }
    if row["record_type"] == "revisit":
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": known, "Refers-To-Page-ID": json.dumps(row["refers_to"])}
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    return warc_record(fields, head.encode() + (row["payload"] or b""))


def _archive(written: str):
    """A function from batches of page records to chunks of archive files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row at a time becomes a Python object, however long the pages are.
        pages = (_page_record(batch.slice(i, 1).to_pylist()[0], written) for batch in batches for i in range(batch.num_rows))
        sample, held = [], 0
        for record in pages:
            sample.append(record)
            held += len(record)
            if held >= SAMPLE_BYTES:
                break
        if not sample:
            return
        dictionary = build_dictionary(sample)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
        opening = {"WARC-Type": "warcinfo", "WARC-Date": written, "Content-Type": "application/warc-fields"}

        def chunks() -> Iterator[tuple[str, bytes]]:
            task, file, size = TaskContext.get().partitionId(), 0, FILE_BYTES
            for record in chain(sample, pages):
                if size >= FILE_BYTES:
                    file, size = file + 1, 0
                    name = f"pages-{task:05d}-{file:05d}.warc.zst"
                    if dictionary:
                        raw = dictionary.as_bytes()
                        yield name, struct.pack("<II", _DICTIONARY_FRAME, len(raw)) + raw
                    info = {**opening, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Filename": name}
                    yield name, compressor.compress(warc_record(info, b"format: WARC File Format 1.1\r\n"))
                frame = compressor.compress(record)
                size += len(frame)
                yield name, frame

        name, frames, size = None, [], 0
        for file, frame in chunks():
            if frames and (file != name or size >= _CHUNK_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([b"".join(frames)])], ["file_name", "content"])
                frames, size = [], 0
            name, size = file, size + len(frame)
            frames.append(frame)
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([b"".join(frames)])], ["file_name", "content"])

    return run


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """What to archive for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Of the rows with an equal payload of at least ``least_bytes`` bytes, the one with the smallest ``page_id``
    (then ``url``; nulls last) is the ``response``; the others are ``revisit`` records that refer to it. Repeated
    rows stay apart: one of them is the response. A null ``html`` is an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns({"digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    keys = stored(pages.select("page_id", "url", "digest", "payload_bytes"), "page_keys")
    rank = F.struct(F.isnull("page_id").alias("no_id"), "page_id", F.isnull("url").alias("no_url"), "url", "copies")
    several = (
        keys.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("digest", "payload_bytes", "page_id", "url")
        .agg(F.count("*").alias("copies"))
        .groupBy("digest", "payload_bytes")
        .agg(F.min(rank).alias("first"), F.sum("copies").alias("rows"))
        .where("rows > 1")
    )
    several = stored(several.select("digest", "payload_bytes", "first"), "repeated_payloads")
    known = broadcast_if_small(several.select("digest", "first"))

    first = F.col("page_id").eqNullSafe(F.col("first.page_id")) & F.col("url").eqNullSafe(F.col("first.url"))
    response = F.col("first").isNull() | first
    columns = ["page_id", "url", "payload", "digest", "payload_bytes", "record_type", "refers_to", "referred"]
    marked = pages.join(known, "digest", "left").where(F.col("first").isNull() | ~first | (F.col("first.copies") == 1))
    single = marked.select(
        "page_id",
        "url",
        F.when(response, F.col("payload")).alias("payload"),
        "digest",
        "payload_bytes",
        F.when(response, "response").otherwise("revisit").alias("record_type"),
        F.when(~response, F.col("first.page_id")).alias("refers_to"),
        (F.col("first").isNotNull() & first).alias("referred"),
    )
    # Where the response's own row is repeated, its payload is taken once and the other rows need none.
    alike = several.where("first.copies > 1").select(F.col("digest").alias("d"), F.col("first").alias("f"))
    same = (F.col("digest") == F.col("d")) & F.col("page_id").eqNullSafe(F.col("f.page_id")) & F.col("url").eqNullSafe(F.col("f.url"))
    payloads = pages.join(broadcast_if_small(alike), same).groupBy("digest", "page_id", "url", "payload_bytes")
    payloads = payloads.agg(F.any_value("payload").alias("payload")).withColumns(
        {"record_type": F.lit("response"), "refers_to": F.lit(None).cast(pages.schema["page_id"].dataType), "referred": F.lit(True)}
    )
    rest = several.where("first.copies > 1").select(
        "first.page_id",
        "first.url",
        F.lit(None).cast("binary").alias("payload"),
        "digest",
        "payload_bytes",
        F.lit("revisit").alias("record_type"),
        F.col("first.page_id").alias("refers_to"),
        F.lit(False).alias("referred"),
        F.explode(F.sequence(F.lit(2).cast("long"), F.col("first.copies"))).alias("copy"),
    )
    return single.union(payloads.select(*columns)).union(rest.select(*columns))


def write_archives(pages: DataFrame, root: str, least_bytes: int = 0) -> None:
    """Archive every row of ``pages`` in ``*.warc.zst`` files below ``root``, a folder that all executors reach.

    Rows are treated as in ``page_records``. If the job fails, no archive is left; an empty table makes none.
    Very small files have no dictionary.
    """
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    chunks = page_records(pages, least_bytes).mapInArrow(_archive(written), "file_name string, content binary")
    write_chunks(chunks, root)


def open_archive(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and blocks of the records of an archive, given as a file that can be read and sought."""
    magic = file.read(8)
    dictionary = None
    if len(magic) == 8 and struct.unpack("<II", magic)[0] == _DICTIONARY_FRAME:
        raw = file.read(struct.unpack("<II", magic)[1])
        raw = zstandard.ZstdDecompressor().decompress(raw) if raw.startswith(_ZSTD_FRAME) else raw
        dictionary = zstandard.ZstdCompressionDict(raw)
    else:
        file.seek(0)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    stream = io.BufferedReader(decompressor.stream_reader(file, read_across_frames=True), _CHUNK_BYTES)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {version[:20]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name.strip()] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block


def _read(files: Iterator[pa.RecordBatch], kind: pa.DataType, payloads: bool) -> Iterator[pa.RecordBatch]:
    import hashlib

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", *["payload"] * payloads]
    kinds = [kind, pa.string(), pa.int64(), pa.string(), pa.string(), kind, *[pa.binary()] * payloads]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)

    for path in chain.from_iterable(batch.column("path").to_pylist() for batch in files):
        store, place = open_store(path)
        rows, size = [], 0
        with store.open_input_file(place) as file:
            for fields, block in open_archive(file):
                if fields["WARC-Type"] not in ("response", "revisit"):
                    continue
                head, _, payload = block.partition(b"\r\n\r\n")
                length = int(head.rpartition(b"Content-Length:")[2])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response":
                    found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    if (found, len(payload)) != (digest, length):
                        raise ValueError(f"{fields['WARC-Record-ID']} in {path} is damaged")
                row = (
                    json.loads(fields["Page-ID"]),
                    fields["WARC-Target-URI"],
                    length,
                    digest,
                    fields["WARC-Type"],
                    json.loads(fields.get("Refers-To-Page-ID", "null")),
                )
                rows.append((*row, payload if fields["WARC-Type"] == "response" else None) if payloads else row)
                size += len(payload) if payloads else 100
                if size >= _CHUNK_BYTES:
                    yield table(rows)
                    rows, size = [], 0
        if rows:
            yield table(rows)


def read_archives(spark: SparkSession, root: str, page_id: str = "long", payloads: bool = False) -> DataFrame:
    """The page records of all archives below ``root``, checked against their digests.

    Returns ``page_id`` (of the type given), ``url``, ``payload_bytes``, ``payload_digest`` (base32 of SHA-1),
    ``record_type``, ``refers_to`` (the response's ``page_id``, for revisits) and, if asked for, the ``payload`` of
    responses. A damaged record is an error.
    """
    kind = pa.string() if page_id == "string" else pa.int64() if page_id in ("long", "bigint") else pa.int32()
    schema = f"page_id {page_id}, url string, payload_bytes long, payload_digest string, record_type string, refers_to {page_id}"
    files = written_files(spark, root, "*.warc.zst").select("path")
    return files.mapInArrow(lambda x: _read(x, kind, payloads), schema + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records as they are read back."""
    root = new_run_dir(spark, "llm/archives")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    write_archives(pages, root)
    found = read_archives(spark, root, pages.schema["page_id"].dataType.simpleString())
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
