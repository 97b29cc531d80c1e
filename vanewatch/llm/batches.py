"""Helpers for running NumPy code on Arrow text batches with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
_ROW_OVERHEAD = 64


def sanitise_text(column: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices, each with at most ``slice_bytes`` of text excluding its last row."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD
    )
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to slices of its arguments. The first argument must be text.

    Spark sizes its batches by row count; slicing by bytes keeps the working arrays small regardless of text length.
    """

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        results = [
            kernel(*(column[rows] for column in columns))
            for rows in slice_by_bytes(columns[0], slice_bytes)
        ]
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_to_slices, return_type)


class TokenisedTexts(NamedTuple):
    """Dictionary-encoded tokens in input order, each with its ``vocabulary`` index and source row index."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Tokenise on ASCII whitespace and dictionary-encode, so callers can process each distinct token once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty_mask = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(non_empty_mask).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(non_empty_mask)
    return TokenisedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random odd 64-bit integers deterministically from ``seed``."""
    return splitmix64(
        np.arange(count, dtype=np.uint64) + splitmix64(np.array([seed], np.uint64))
    ) | np.uint64(1)


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of 32-bit Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of a string array. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
