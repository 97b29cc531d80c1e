"""Document fingerprinting by locally consistent parsing (Sahinalp and Vishkin, 1994; Mehlhorn et al., 1997).

A text's bytes are recursively merged into phrases until a single root remains. Phrase boundaries are chosen by
deterministic coin tossing (Cole and Vishkin, 1986) from only a few neighbouring hashes, and a phrase's hash depends
only on its children. Equal substrings therefore parse identically, except near their ends, and share their interior
hashes regardless of position.

A fingerprint is the root hash, which identifies the text, followed by a bottom-k sketch of the phrase hashes, which
samples consistently across texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from vanewatch.llm.batches import (
    generate_odd_multipliers,
    get_bytes_and_offsets,
    run_start_mask,
    splitmix64,
    make_text_udf,
    sanitise_text,
)

# Four rounds reduce 64-bit hashes to labels below 128, 14, 8 and 6, while keeping adjacent labels distinct.
_COIN_TOSSING_ROUNDS = 4
# With six labels, local maxima are at most ten apart. A text's first and last phrases can be slightly longer.
_MAX_PARTS = 16
_ROOT_DIGITS = 16


class PhraseLevel(NamedTuple):
    """One parse tree level: phrase hashes (``names``), byte ``lengths`` and source text indices (``rows``)."""

    names: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray


def fingerprint(
    text: str | Column, size: int = 128, min_phrase_bytes: int = 6
) -> Column:
    """Return a hex fingerprint of the full text, sampling up to ``size`` phrases of at least ``min_phrase_bytes``.

    Equal texts have equal fingerprints, independent of other rows and columns. Null is treated as empty.
    """
    return make_text_udf(
        partial(_compute_fingerprints, size, min_phrase_bytes), "string", 1 << 17
    )(sanitise_text(text))


def likeness(left: str | Column, right: str | Column) -> Column:
    """Estimate phrase Jaccard similarity from two fingerprints: 1 for equal texts, null if either is null."""
    return make_text_udf(_compute_similarities, "double")(left, right)


def parse(texts: pa.Array) -> Iterator[PhraseLevel]:
    """Yield the phrases of all texts level by level. A text reduced to one phrase is omitted from later levels."""
    text_bytes, offsets = get_bytes_and_offsets(texts)
    row_indices = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    level = PhraseLevel(
        splitmix64(np.arange(256, dtype=np.uint64)).take(text_bytes),
        np.ones(len(row_indices), np.int32),
        row_indices,
    )
    while len(level.rows):
        level = _merge_phrases(_merge_runs(level))
        yield level
        if (is_root := _singleton_mask(level.rows)).any():
            level = PhraseLevel(*(field[~is_root] for field in level))


def _singleton_mask(row_indices: np.ndarray) -> np.ndarray:
    is_run_start = run_start_mask(row_indices)
    return is_run_start & np.append(is_run_start[1:], True)


def _merge_runs(level: PhraseLevel) -> PhraseLevel:
    """Collapse each run of equal hashes into one phrase so that adjacent hashes differ."""
    starts = np.flatnonzero(run_start_mask(level.names) | run_start_mask(level.rows))
    run_lengths = np.diff(starts, append=len(level.rows))
    hashes, lengths, row_indices = (field.take(starts) for field in level)
    run_indices = np.flatnonzero(run_lengths > 1)
    hashes[run_indices] = splitmix64(
        splitmix64(hashes[run_indices]) + run_lengths[run_indices].astype(np.uint64)
    )
    lengths[run_indices] *= run_lengths[run_indices]
    return PhraseLevel(hashes, lengths, row_indices)


def _merge_phrases(level: PhraseLevel) -> PhraseLevel:
    """Build the next level, starting a phrase at each text's start and at each local label maximum away from its ends."""
    is_text_start = run_start_mask(level.rows)
    labels = _relabel_by_coin_tossing(level.names, np.flatnonzero(is_text_start))
    is_phrase_start = is_text_start.copy()
    is_phrase_start[1:-1] |= (
        (labels[1:-1] > labels[:-2])
        & (labels[1:-1] > labels[2:])
        & ~is_text_start[:-2]
        & ~is_text_start[2:]
    )
    starts = np.flatnonzero(is_phrase_start)
    sizes = np.diff(starts, append=len(labels))
    child_positions = np.arange(len(labels)) - np.repeat(starts, sizes)

    def sum_by_phrase(values: np.ndarray) -> np.ndarray:
        return np.diff(
            np.cumsum(values, dtype=values.dtype).take(starts + sizes - 1),
            prepend=values.dtype.type(0),
        )

    hashes = splitmix64(
        sum_by_phrase(
            level.names * generate_odd_multipliers(_MAX_PARTS, 0).take(child_positions)
        )
    )
    return PhraseLevel(hashes, sum_by_phrase(level.lengths), level.rows.take(starts))


def _relabel_by_coin_tossing(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Replace each label with the position and value of the lowest bit that differs from its left neighbour."""
    for _ in range(_COIN_TOSSING_ROUNDS):
        diff_bits = np.empty_like(labels)
        np.bitwise_xor(labels[1:], labels[:-1], out=diff_bits[1:])
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = np.bitwise_count(lowest_bit - 1) * 2 + ((labels & lowest_bit) != 0)
    return labels


def _compute_fingerprints(
    size: int, min_phrase_bytes: int, texts: pa.Array
) -> pa.Array:
    roots = np.zeros(len(texts), np.uint64)
    entries = [np.zeros(0, np.int64)]
    for level in parse(texts):
        is_root = _singleton_mask(level.rows)
        eligible_indices = np.flatnonzero(level.lengths >= min_phrase_bytes)
        roots[level.rows[is_root]] = level.names[is_root]
        entries.append(
            level.rows.take(eligible_indices).astype(np.int64) << 32
            | level.names.take(eligible_indices).astype(np.uint32)
        )
    entries = np.sort(np.concatenate(entries))
    entries = entries[run_start_mask(entries)]
    offsets = np.searchsorted(entries, np.arange(len(texts) + 1) << 32)
    hashes = entries.astype(">u4")
    sketches = (
        hashes[start:stop][:size].tobytes().hex()
        for start, stop in pairwise(offsets.tolist())
    )
    return pa.array(
        [
            f"{root:0{_ROOT_DIGITS}x}{sketch}"
            for root, sketch in zip(roots.tolist(), sketches)
        ],
        pa.string(),
    )


def _compute_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_compute_similarity, left.to_pylist(), right.to_pylist())),
        pa.float64(),
    )


def _compute_similarity(left: str | None, right: str | None) -> float | None:
    if left is None or right is None:
        return None
    if left == right:
        return 1.0
    sketches = [
        np.frombuffer(bytes.fromhex(side[_ROOT_DIGITS:]), ">u4")
        for side in (left, right)
    ]
    # Within the bottom k hashes of the union, a hash missing from a sketch is also absent from that text.
    hash_counts = np.unique(np.concatenate(sketches), return_counts=True)[1][
        : max(map(len, sketches))
    ]
    # Count the differing roots as one extra hash so that different texts always score below 1.
    return float((hash_counts == 2).sum() / (len(hash_counts) + 1))
