"""Executor-side functions for writing, reading and indexing bundle files."""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem

from fleetzones.llm.common.batches import Batches, chunk_batches
from fleetzones.llm.warc.records import format_record, parse_frame, parse_record
from fleetzones.llm.warc.seekable import SeekableBundleReader, SeekableBundleWriter

_TEXT, _LONG = pa.string(), pa.int64()

INDEX_SCHEMA = pa.schema(
    {
        "record_id": _TEXT,
        "page_id": _LONG,
        "frame": _LONG,
        "offset": _LONG,
        "length": _LONG,
        "bundle": _TEXT,
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "record_id": _TEXT,
        "record_type": _TEXT,
        "page_id": _LONG,
        "url": _TEXT,
        "refers_to": _LONG,
        "payload_bytes": _LONG,
        "payload_digest": _TEXT,
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class CompressionConfig:
    """Small frames make random reads cheap, and large ones compress better. Each task buffers one bundle in memory."""

    frame_bytes: int = 2**19
    bundle_bytes: int = 2**26
    level: int = 3


def write_bundles(
    pages: Batches, folder: str, compression: CompressionConfig, date: str
) -> Batches:
    """Write the pages to bundles as WARC records, and yield their index entries."""
    writer = SeekableBundleWriter(compression.frame_bytes, compression.level)
    entries = []
    for chunk, payloads in chunk_batches(pages, "payload"):
        page_ids, urls, original_ids = (
            chunk[name].to_pylist() for name in ("page_id", "url", "original")
        )
        for page_id, url, payload, original_id in zip(
            page_ids, urls, payloads, original_ids
        ):
            record_id, record = format_record(page_id, url, payload, date, original_id)
            entries.append((record_id, page_id, *writer.add(record), len(record)))
            if writer.compressed_bytes >= compression.bundle_bytes:
                yield _build_index_batch(entries, _store(writer.finish(), folder))
                writer = SeekableBundleWriter(
                    compression.frame_bytes, compression.level
                )
                entries = []
    if entries:
        yield _build_index_batch(entries, _store(writer.finish(), folder))


def read_records(places: Batches, folder: str) -> Batches:
    """Read the record at each `bundle`, `frame` and `offset`. If the input is sorted, each frame is fetched only once."""
    fs, path = FileSystem.from_uri(folder)
    for bundle_name, bundle_rows in groupby(_iter_rows(places), itemgetter(0)):
        with fs.open_input_file(f"{path}/{bundle_name}") as file:
            reader = SeekableBundleReader(file)
            for frame_index, frame_rows in groupby(bundle_rows, itemgetter(1)):
                frame = reader.frame(frame_index)
                yield pa.RecordBatch.from_pylist(
                    [parse_record(frame, offset) for _, _, offset in frame_rows],
                    RECORDS_SCHEMA,
                )


def index_bundles(names: Batches, folder: str) -> Batches:
    """Scan each named bundle and yield its index entries."""
    fs, path = FileSystem.from_uri(folder)
    for (bundle_name,) in _iter_rows(names):
        with fs.open_input_file(f"{path}/{bundle_name}") as file:
            reader = SeekableBundleReader(file)
            entries = [
                (
                    record["record_id"],
                    record["page_id"],
                    frame_index,
                    offset,
                    record["length"],
                )
                for frame_index in range(reader.frame_count)
                for offset, record in parse_frame(reader.frame(frame_index))
            ]
        yield _build_index_batch(entries, bundle_name)


def _store(content: bytearray, folder: str) -> str:
    """Write a bundle atomically via a temporary file, and return its file name."""
    fs, path = FileSystem.from_uri(folder)
    bundle_name = f"{hashlib.sha1(content).hexdigest()}.warc.zst"
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    fs.create_dir(path)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, f"{path}/{bundle_name}")
    return bundle_name


def _build_index_batch(entries: list[tuple], bundle_name: str) -> pa.RecordBatch:
    return pa.record_batch(
        [*zip(*entries), [bundle_name] * len(entries)], schema=INDEX_SCHEMA
    )


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
