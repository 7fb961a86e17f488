"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing constant: the odd integer nearest to 2^64 / golden ratio, which mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(is_run_start(values))
    return starts, np.diff(starts, append=len(values))


def rank_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * is_run_start(values))


def to_byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary column, treating nulls as empty."""
    _, offset_buffer, data = (
        filled := column.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values``, split at the element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_binary_groups(values: pa.Array, group_sizes: np.ndarray) -> pa.Array:
    """Concatenate consecutive binary ``values`` in groups of the given sizes."""
    data, offsets = to_byte_buffer(values)
    return to_binary_array(data, offsets[lengths_to_offsets(group_sizes)])


def to_bytes_list(column: pa.Array) -> list[bytes]:
    """Convert a string or binary column to a list of ``bytes``, treating nulls as empty."""
    return (
        column.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_string_list(column: pa.Array) -> list[str]:
    """Convert a string column to a list of ``str``. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return [value.decode(errors="replace") for value in to_bytes_list(column)]


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the dictionary-encoded words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    offsets = lengths_to_offsets(non_empty.to_numpy(zero_copy_only=False))[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    return words.filter(non_empty).dictionary_encode(), np.diff(offsets)


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: int = 8192
) -> Iterator[pa.RecordBatch]:
    """Group tuples into Arrow record batches of at most ``size`` rows."""
    rows = iter(rows)
    while chunk := list(islice(rows, size)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)
