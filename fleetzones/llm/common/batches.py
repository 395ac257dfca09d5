"""Helpers for iterating over a task's Arrow batches in bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_CHUNK_BYTES = 2**19
_BYTES_PER_ROW = 512


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield chunks of rows with about 512 KiB of `column` each, plus its values as UTF-8 bytes (empty for null)."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _BYTES_PER_ROW
        )
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // _CHUNK_BYTES, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            chunk = batch.slice(start, end - start)
            yield chunk, [
                value or b"" for value in chunk[column].cast(pa.binary()).to_pylist()
            ]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rebatch input sorted by integer `keys` so no group is split. Yield each batch with its groups' row indices."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        group_starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        yield batch, [np.arange(start, end) for start, end in pairwise(group_starts)]
        pending = batch.slice(group_starts[-1])
    if pending is not None:
        yield pending, [np.arange(len(pending))]


def make_int64_batch(**columns: Iterable[int]) -> pa.RecordBatch:
    """Build a record batch of int64 columns."""
    return pa.record_batch(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
