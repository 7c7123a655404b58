"""Archives are written, read back and compared with the pages. All pages are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard

from ledgerspark.llm import warc
from ledgerspark.session import new_run_dir
from ledgerspark.sources.file_sink import open_store, written_files

SCHEMA = "page_id long, url string, html string, digest string, first long"


def _page(i: int) -> str:
    return f"<html><head><title>Page {i}</title></head><body><nav>Home News About</nav><p>Text {i * 7919} é</p></body></html>"


def _rows() -> list[tuple]:
    rows = [(i, f"https://example.org/{i}", _page(i % 150), "clash", 0) for i in range(300)]
    rows += [(7, "https://example.org/7", _page(7), "", 0)] * 3  # repeated rows of the smallest id
    rows += [(900, "https://example.org/x", _page(900), "", 0)] * 2
    rows += [(None, None, None, "", 0), (400, "bad url\nwith line", None, "", 0), (401, "u", "", "", 0), (None, "u", _page(3), "", 0)]
    return rows + [(500, "https://example.org/long", "<p>long</p>" * 300_000, "", 0)]


def _expected(rows: list[tuple], least: int) -> Counter:
    """Result rows by a plain pass over the pages in order of their ids."""
    out, first = Counter(), {}
    for page_id, _, html, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        again = len(payload) >= least and payload in first
        out[page_id, len(payload), digest, "revisit" if again else "response", first[payload] if again else None] += 1
        first.setdefault(payload, page_id)
    return out


@pytest.mark.parametrize("least", [0, 1])
def test_round_trip(spark, least):
    pages = spark.createDataFrame(_rows(), SCHEMA).repartition(3)
    root = new_run_dir(spark, "test_archives")
    warc.write_archives(pages, root, least)
    found = warc.read_archives(spark, root, payloads=True).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == _expected(_rows(), least)
    texts = {i: (h or "").encode() for i, _, h, *_ in _rows() if i is not None}
    assert all(r.payload == texts[r.page_id] for r in found if r.record_type == "response" and r.page_id is not None)
    assert all(r.payload is None for r in found if r.record_type == "revisit")


def test_files_follow_the_format(spark):
    """Each file is a dictionary in a skippable frame, then one frame for each record."""
    root = new_run_dir(spark, "test_archives")
    pages = spark.createDataFrame([(i, "u", _page(i), "", 0) for i in range(400)], SCHEMA).coalesce(1)
    warc.write_archives(pages, root)
    [path] = [r.path for r in written_files(spark, root, "*.warc.zst").where("length > 5000").collect()]
    store, place = open_store(path)
    with store.open_input_file(place) as file:
        raw = file.read()
    magic, size = struct.unpack("<II", raw[:8])
    assert magic == 0x184D2A5D and raw[8:12] == b"\x37\xa4\x30\xec"
    plain = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw[8 : 8 + size]))
    rest, records = raw[8 + size :], []
    while rest:
        frame = plain.decompressobj()
        records.append(frame.decompress(rest))
        rest = frame.unused_data
    assert len(records) == 401 and all(r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records)
    assert len(raw) - size < sum(map(len, records)) / 3
    assert len(list(warc.open_archive(io.BytesIO(raw)))) == 401


def test_empty_table(spark):
    root = new_run_dir(spark, "test_archives")
    warc.write_archives(spark.createDataFrame([], SCHEMA), root)
    assert warc.read_archives(spark, root).collect() == []
