import base64
import hashlib
import io
import random
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from fleetzones.llm.queries import archived_pages, read_table
from fleetzones.llm.warc.archive import Archive
from fleetzones.llm.warc.bundles import CompressionConfig
from fleetzones.llm.warc.records import format_record, parse_record
from fleetzones.llm.warc.seekable import SeekableBundleReader, SeekableBundleWriter
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

SMALL_FRAME_COMPRESSION = CompressionConfig(frame_bytes=4_000, bundle_bytes=8_000)


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def expected_records(rows: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    records = []
    for page_id, payload in sorted(payloads.items()):
        is_revisit = (
            len(payload) >= min_revisit_bytes and max_id_by_payload[payload] != page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_fields = (
            ("revisit", max_id_by_payload[payload], None)
            if is_revisit
            else ("response", None, payload)
        )
        records.append((page_id, len(payload), digest, *type_fields))
    return records


@pytest.mark.parametrize("min_revisit_bytes", [0, 10])
def test_write_read_round_trip(spark, tmp_path, min_revisit_bytes):
    rng = random.Random(1)
    # Some payloads and URLs deliberately contain WARC syntax.
    bodies = (
        [generate_text(rng, 200) for _ in range(150)]
        + ["<p>the same page</p>"] * 300
        + EDGE_CASE_TEXTS * 2
    )
    bodies += [
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        generate_text(rng, 200_000),
    ]
    rng.shuffle(bodies)
    urls = [
        None,
        "",
        "http://example.org/é",
        "http://example.org/\r\nWARC-Type: revisit",
    ]
    rows = [
        (page_id, urls[page_id % 4], body) for page_id, body in enumerate(bodies, -3)
    ]
    archive = Archive(tmp_path.as_uri(), SMALL_FRAME_COMPRESSION)
    archive.write(make_pages_df(spark, rows), min_revisit_bytes)
    records_df = archive.read(archive.index(spark))
    actual_df = records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sorted(map(tuple, actual_df.collect())) == expected_records(
        rows, min_revisit_bytes
    )
    expected_urls = {
        "about:blank",
        urls[2],
        "http://example.org/%0D%0AWARC-Type:%20revisit",
    }
    assert {row.url for row in records_df.collect()} == expected_urls
    assert sorted(archive.recover_index(spark).collect()) == sorted(
        archive.index(spark).collect()
    )


def test_reads_single_record_without_decompressing_other_frames(spark, tmp_path):
    rng = random.Random(2)
    rows = [(page_id, None, generate_text(rng, 600)) for page_id in range(40)]
    archive = Archive(str(tmp_path), CompressionConfig(frame_bytes=1))
    archive.write(make_pages_df(spark, rows))
    index_df = archive.index(spark)
    target_entry = index_df.orderBy(index_df.frame.desc()).first()
    bundle_path = tmp_path / "bundles" / target_entry.bundle
    # Deliberately corrupt the bundle's first frame.
    bundle_path.write_bytes(
        bundle_path.read_bytes()[:100] + b"\0" * 50 + bundle_path.read_bytes()[150:]
    )
    (record,) = archive.read(
        index_df.where(index_df.record_id == target_entry.record_id)
    ).collect()
    assert record.payload == rows[target_entry.page_id][2].encode()
    with pytest.raises(PythonException):
        archive.read(index_df).collect()


def test_bundle_is_valid_zstandard_with_trailing_seek_table():
    writer = SeekableBundleWriter(frame_bytes=10, level=3)
    assert [writer.add(record) for record in (b"first ", b"second ", b"third")] == [
        (0, 0),
        (0, 6),
        (1, 0),
    ]
    data = bytes(writer.finish())
    assert (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
        == b"first second third"
    )
    (
        magic,
        table_size,
        first_size,
        first_raw_size,
        second_size,
        second_raw_size,
        *footer,
    ) = struct.unpack("<7IBI", data[-33:])
    assert (magic, table_size, first_raw_size, second_raw_size, footer) == (
        0x184D2A5E,
        25,
        13,
        5,
        [2, 0, 0x8F92EAB1],
    )
    assert (
        zstandard.decompress(data[first_size : first_size + second_size])
        == SeekableBundleReader(io.BytesIO(data)).frame(1)
        == b"third"
    )
    with pytest.raises(ValueError):
        SeekableBundleReader(io.BytesIO(data[:-1]))


def test_revisit_references_response_and_digest_mismatch_raises():
    response_id, response = format_record(
        9, None, b"body", "2025-01-01T00:00:00Z", None
    )
    assert (
        f"WARC-Refers-To: {response_id}".encode()
        in format_record(1, None, b"body", "2025-01-01T00:00:00Z", 9)[1]
    )
    with pytest.raises(ValueError, match="digest"):
        parse_record(response.replace(b"body", b"bodz"), 0)


def test_null_ids_can_be_revisits_and_duplicate_rows_each_get_a_record(spark, tmp_path):
    archive = Archive(str(tmp_path))
    archive.write(
        make_pages_df(
            spark,
            [(None, None, "a"), (0, None, "a"), (0, None, "a"), (None, None, "b")],
        )
    )
    actual = (
        archive.read(archive.index(spark))
        .select("page_id", "record_type", "refers_to")
        .collect()
    )
    expected = [
        (0, "response", None),
        (0, "response", None),
        (None, "response", None),
        (None, "revisit", 0),
    ]
    assert sorted(map(tuple, actual), key=repr) == expected


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = Archive(str(tmp_path))
    archive.write(make_pages_df(spark, []))
    assert archive.read(archive.index(spark)).count() == 0


def test_query_returns_every_page(spark, data_dir):
    expected = expected_records(read_table(spark, data_dir, "pages").collect())
    assert sorted(map(tuple, archived_pages(spark, data_dir).collect())) == [
        record[:5] for record in expected
    ]
