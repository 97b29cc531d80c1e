"""Word shingling and b-bit MinHash signatures, computed per Arrow batch."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vanewatch.llm.batches import (
    hash_strings,
    to_list_array,
    generate_odd_multipliers,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
    split_words,
)
from vanewatch.llm.hamming import MultiIndex

SKETCH_TYPE = "struct<n_shingles: long, digest: binary, signature: array<smallint>>"


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection using b-bit MinHash signatures.

    Two texts match if the Jaccard similarity of their shingle sets (``shingle_words`` consecutive words each) is at
    least ``percent``. A signature keeps ``bits`` bits of each of ``index.length`` minimum hashes
    (Li and König, 2010). With the defaults, the probability that a pair falls outside the index radius is
    2 in 100,000 at the threshold and 5 in a billion at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bits: int = 16
    index: MultiIndex = MultiIndex()
    seed: int = 1

    def __post_init__(self) -> None:
        if not (
            1 <= self.bits <= 16 and 0 < self.percent <= 100 and self.shingle_words >= 1
        ):
            raise ValueError(
                "expected 1 to 16 bits, 1 to 100 percent and shingles of at least one word"
            )
        if self.index.chance_beyond_radius(self.percent / 100) > 0.001:
            raise ValueError(
                f"the radius of {self.index} is too small for a similarity of {self.percent}%"
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
        words = split_words(pc.ascii_lower(texts))
        word_counts = np.bincount(words.rows, minlength=len(texts))
        # Zero-pad each text so that shingles never cross text boundaries and a short text still yields one shingle.
        pad_width = self.shingle_words - 1
        starts = sizes_to_offsets(word_counts + pad_width)
        padded_hashes = np.zeros(starts[-1] + pad_width, np.uint64)
        padded_hashes[np.arange(len(words.rows)) + pad_width * words.rows] = (
            hash_strings(words.vocabulary)[words.codes]
        )
        sums = np.zeros(starts[-1], np.uint64)
        for position, multiplier in enumerate(
            generate_odd_multipliers(self.shingle_words, 0)
        ):
            sums += padded_hashes[position : position + len(sums)] * multiplier

        shingle_counts = np.maximum(word_counts - pad_width, word_counts > 0)
        hashes = splitmix64(sums[concat_ranges(starts[:-1], shingle_counts)])
        offsets = sizes_to_offsets(shingle_counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = run_start_mask(hashes)
        is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
        return (
            hashes[is_first_occurrence],
            sizes_to_offsets(is_first_occurrence)[offsets],
        )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature row per shingle set. Empty sets get all zeros."""
        is_non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][is_non_empty]
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        values = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        multipliers = generate_odd_multipliers(self.index.length, self.seed).astype(
            np.uint32
        )
        # Process permutations in batches that fit in the CPU cache.
        batch_size = max(1, 200_000 // max(len(values), 1))
        min_hashes = [
            np.minimum.reduceat(
                multipliers[batch_start : batch_start + batch_size, None] * values,
                starts,
                axis=1,
            )
            for batch_start in range(0, len(multipliers), batch_size)
        ]
        symbols = np.zeros((len(is_non_empty), self.index.length), np.uint16)
        symbols[is_non_empty] = (np.concatenate(min_hashes).T >> 1) & (
            (1 << self.bits) - 1
        )
        return symbols.view(np.int16)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, 128-bit digest and signature of each text's shingle set."""
        hashes, offsets = self.shingles(texts)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop].tobytes())
            for start, stop in pairwise(offsets.tolist())
        ]
        symbols = self.signatures(hashes, offsets)
        signatures = to_list_array(
            np.arange(len(texts) + 1) * self.index.length, symbols.ravel()
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), pa.array(digests, pa.binary()), signatures],
            ["n_shingles", "digest", "signature"],
        )

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's shingle set as a list of hashes."""
        hashes, offsets = self.shingles(texts)
        return to_list_array(offsets, hashes.view(np.int64))

    def link(self, tile: pa.Table) -> pa.Table:
        """Merge the ``component`` labels of rows with near-duplicate ``text`` within a small batch.

        Candidate pairs within the signature radius are verified on their full shingle sets, unless they are already
        connected. Returns one edge per merged label, regardless of the number of matching pairs.
        """
        hashes, offsets = self.shingles(tile["text"].combine_chunks())
        signatures = self.signatures(hashes, offsets)
        sizes = np.diff(offsets)
        shingle_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        original_labels = tile["component"].to_numpy()
        labels = original_labels.copy()
        for row in np.flatnonzero(sizes[:-1]):
            candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
            candidates = candidates[
                (signatures[candidates] != signatures[row]).sum(axis=1, dtype=np.int16)
                <= self.index.radius
            ]
            if not len(candidates):
                continue
            has_shingle = np.zeros(len(shingle_ids), bool)
            has_shingle[shingle_ids[offsets[row] : offsets[row + 1]]] = True
            intersection_sizes = np.add.reduceat(
                np.append(has_shingle.take(shingle_ids), False),
                offsets[:-1],
                dtype=np.int64,
            )
            intersection_sizes = np.minimum(intersection_sizes, sizes)[candidates]
            matches = candidates[
                100 * intersection_sizes
                >= self.percent * (sizes[row] + sizes[candidates] - intersection_sizes)
            ]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[row])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        changed_rows = np.flatnonzero(labels != original_labels)
        changed_rows = changed_rows[
            np.unique(original_labels[changed_rows], return_index=True)[1]
        ]
        return pa.table(
            {"id": original_labels[changed_rows], "component": labels[changed_rows]}
        )
