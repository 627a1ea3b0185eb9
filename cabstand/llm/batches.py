"""Arrow and NumPy helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` of `column` to bound memory usage."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            [*find_run_starts(offsets(lengths)[:-1] // target_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise retain their peak allocation.
    pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by an integer `key`, splitting at the first key change after `min_rows`."""
    buffer: list[pa.RecordBatch] = []
    buffered_rows, last_key = 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        boundaries = find_run_starts(keys)[int(keys[0] == last_key) :]
        start = 0
        while (
            index := np.searchsorted(boundaries, start + min_rows - buffered_rows)
        ) < len(boundaries):
            yield pa.Table.from_batches(
                [*buffer, batch[start : boundaries[index]]]
            ).combine_chunks()
            buffer = []
            buffered_rows = 0
            start = boundaries[index]
        buffer.append(batch[start:])
        buffered_rows = buffered_rows + len(batch) - start
        last_key = keys[-1]
    if buffered_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)
