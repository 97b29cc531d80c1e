"""Batched segmentation of words into vocabulary pieces, using a vectorised Viterbi search in NumPy.

Words of equal length are processed together, one character at a time. At each position, the hashes of all substrings
ending there are looked up in the sorted piece keys, and a vectorised argmax stores the best last piece as a
backpointer. Long words rarely have the same length, so they are bucketed by similar length and padded; padding does
not affect earlier backpointers.

For a unigram model, the best path has the highest sum of piece scores. A byte-pair encoding (BPE) model has no such
objective, but the same search applies: a sequence of pieces is the BPE output if and only if every adjacent pair,
encoded on its own, yields those same two pieces (Berglund and van der Merwe, 2023). Masking all other transitions
leaves exactly one path.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from vanewatch.llm.batches import sizes_to_offsets, concat_ranges

_HASH_BASE = 0x9E3779B97F4A7C15
_CELLS_PER_BATCH = 1 << 18
# Keeps the padding overhead below 20% for words longer than 16 characters.
_LENGTHS_PER_DOUBLING = 4
_CACHE_BITS = 20
# Penalty for an out-of-vocabulary character relative to the lowest piece score, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class SortedLookupTable:
    """A lookup table from 64-bit keys to values, backed by binary search."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[int, int], missing: int) -> SortedLookupTable:
        """Build a table from ``entries``, with ``missing`` as the default for unknown keys."""
        keys = sorted(entries)
        return cls(
            np.array([*keys, 2**64 - 1], np.uint64),
            np.array([*map(entries.get, keys), missing], np.int32),
        )

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Look up the value of each key."""
        indices = np.searchsorted(self.keys, keys)
        return np.where(
            self.keys.take(indices) == keys, self.values.take(indices), self.values[-1]
        )


@dataclass(frozen=True)
class BpeMerges:
    """A BPE merge table: each piece's left and right parts and its merge rank, ``turn`` (-1 for a single character)."""

    left: np.ndarray
    right: np.ndarray
    turn: np.ndarray
    turn_of_pair: SortedLookupTable

    @classmethod
    def replay(cls, vocab: Mapping[str, int], scores: np.ndarray) -> BpeMerges:
        """Rebuild the merge table by running BPE on each piece's characters. Unreachable pieces keep rank -1."""
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        left = np.arange(len(scores))
        right = np.arange(len(scores))
        merge_ranks = np.full(len(scores), -1)
        pair_ranks = {}
        for piece, piece_id in vocab.items():
            parts = list(piece)
            while len(parts) > 2:
                joined = (first + second for first, second in zip(parts, parts[1:]))
                candidates = [
                    (ranks[vocab[text]], index)
                    for index, text in enumerate(joined)
                    if text in vocab
                ]
                if not candidates:
                    break
                index = min(candidates)[1]
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            if len(parts) == 2:
                if any(
                    part not in vocab
                    or len(part) > 1
                    and ranks[vocab[part]] > ranks[piece_id]
                    for part in parts
                ):
                    raise ValueError(
                        f"the piece {piece!r} does not follow its parts in the order of merges"
                    )
                left[piece_id], right[piece_id], merge_ranks[piece_id] = (
                    vocab[parts[0]],
                    vocab[parts[1]],
                    ranks[piece_id],
                )
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    pair_ranks[vocab[piece[:split]] << 32 | vocab[piece[split:]]] = (
                        ranks[piece_id]
                    )
        return cls(
            left,
            right,
            merge_ranks,
            SortedLookupTable.of(pair_ranks, missing=len(scores)),
        )

    def stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Check whether running BPE on the characters of two adjacent pieces yields those same pieces.

        Merges are undone in reverse order. A pair is invalid if a merge across the boundary would have been applied
        earlier; among merges of equal rank, the leftmost is applied first.
        """
        is_valid = np.ones(len(first), bool)
        pending = np.arange(len(first))
        rank_limit = np.full(len(first), len(self.turn))
        while len(pending):
            crosses_boundary = (
                self.turn_of_pair.probe((first << 32 | second).view(np.uint64))
                < rank_limit
            )
            is_valid[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(self.turn[first], self.turn[second]) >= 0
            )
            pending = pending[active]
            first = first[active]
            second = second[active]
            undo_first = self.turn[first] > self.turn[second]
            rank_limit = np.where(undo_first, self.turn[first], self.turn[second] + 1)
            first = np.where(undo_first, self.right[first], first)
            second = np.where(undo_first, second, self.left[second])
        return is_valid


class _TransitionCache:
    """A direct-mapped cache of :meth:`BpeMerges.stay_apart` results, since the same pairs recur in many words."""

    def __init__(self, merges: BpeMerges) -> None:
        self._merges = merges
        self._pairs = np.full(1 << _CACHE_BITS, -1)
        self._verdicts = np.zeros(1 << _CACHE_BITS, bool)

    def allowed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        pairs = first.astype(np.int64) << 32 | second
        slots = (
            pairs.view(np.uint64) * np.uint64(_HASH_BASE) >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        is_valid = self._verdicts.take(slots)
        misses = np.flatnonzero(self._pairs.take(slots) != pairs)
        if len(misses):
            unique_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            is_valid[misses] = self._merges.stay_apart(
                unique_pairs >> 32, unique_pairs & 0xFFFFFFFF
            )[inverse]
            self._pairs[slots[misses]] = pairs[misses]
            misses = misses[self._pairs[slots[misses]] == pairs[misses]]
            self._verdicts[slots[misses]] = is_valid[misses]
        return is_valid


@dataclass(frozen=True)
class Segmenter:
    """A vocabulary indexed for Viterbi segmentation. ``merges`` is set only for BPE models."""

    pieces: SortedLookupTable
    lengths: np.ndarray
    scores: np.ndarray
    unknown: int
    merges: BpeMerges | None

    @classmethod
    def of(
        cls, vocab: Mapping[str, int], scores: np.ndarray, unknown_id: int, is_bpe: bool
    ) -> Segmenter:
        """Build a segmenter from the ids of the pieces that can occur in text and the scores of all ids."""
        merges = BpeMerges.replay(vocab, scores) if is_bpe else None
        if merges:
            vocab = {
                piece: piece_id
                for piece, piece_id in vocab.items()
                if len(piece) == 1 or merges.turn[piece_id] >= 0
            }
        id_by_hash = {_hash(piece): piece_id for piece, piece_id in vocab.items()}
        if len(id_by_hash) < len(vocab):
            raise ValueError("two pieces of the vocabulary have the same hash")
        lengths = np.ones(len(scores), np.int64)
        lengths[list(vocab.values())] = list(map(len, vocab))
        scores = np.zeros(len(scores)) if merges else scores.astype(np.float64)
        scores[unknown_id] = scores.min() - _UNKNOWN_PENALTY
        return cls(
            SortedLookupTable.of(id_by_hash, missing=-1),
            lengths,
            scores,
            unknown_id,
            merges,
        )

    def segment(self, code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Segment words of the given ``lengths``, returning each piece's id at its last code point and -1 elsewhere."""
        transitions = _TransitionCache(self.merges) if self.merges else None
        offsets = sizes_to_offsets(lengths)
        piece_ids = np.empty(len(code_points), np.int32)
        for batch in _batch_by_length(lengths):
            positions = concat_ranges(offsets[batch], lengths[batch])
            mask = np.arange(lengths[batch[-1]]) < lengths[batch, None]
            padded = np.zeros(mask.shape, code_points.dtype)
            padded[mask] = code_points[positions]
            piece_ids[positions] = self._trace(
                self._search(padded, transitions), lengths[batch]
            )[mask]
        return piece_ids

    def _search(
        self, words: np.ndarray, transitions: _TransitionCache | None
    ) -> np.ndarray:
        """Compute the backpointers: the last piece of the best path for every word and end position."""
        n_words, padded_length = words.shape
        max_piece_length = min(int(self.lengths.max()), padded_length)
        all_rows = np.arange(n_words)
        best_scores = np.zeros((n_words, padded_length + 1))
        backpointers = np.full((n_words, padded_length + 1), self.unknown, np.int32)
        symbols = words + np.uint64(1)
        # Column k holds the hash of the k characters before the current end position.
        hashes = np.zeros((n_words, max_piece_length + 1), np.uint64)
        for end in range(1, padded_length + 1):
            lookback = min(end, max_piece_length)
            hashes[:, 1 : lookback + 1] = (
                hashes[:, :lookback] * np.uint64(_HASH_BASE) + symbols[:, end - 1 : end]
            )
            candidates = self.pieces.probe(hashes[:, lookback:0:-1])
            candidates[candidates[:, -1] < 0, -1] = self.unknown
            is_valid = candidates >= 0
            if transitions:
                is_valid[is_valid] = transitions.allowed(
                    backpointers[:, end - lookback : end][is_valid],
                    candidates[is_valid],
                )
            path_scores = np.where(
                is_valid,
                best_scores[:, end - lookback : end] + self.scores.take(candidates),
                -np.inf,
            )
            best_index = path_scores.argmax(axis=1)
            best_scores[:, end], backpointers[:, end] = (
                path_scores[all_rows, best_index],
                candidates[all_rows, best_index],
            )
        return backpointers

    def _trace(self, backpointers: np.ndarray, ends: np.ndarray) -> np.ndarray:
        piece_ids = np.full(backpointers.shape, -1, np.int32)
        rows = np.arange(len(backpointers))
        while len(rows):
            piece_ids[rows, ends] = pieces = backpointers[rows, ends]
            ends = ends - self.lengths[pieces]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return piece_ids[:, 1:]


def _batch_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of indices of words with similar lengths, sorted by ascending length."""
    order = np.argsort(lengths, kind="stable")
    buckets = np.minimum(lengths, np.ceil(_LENGTHS_PER_DOUBLING * np.log2(lengths)))[
        order
    ]
    for indices in (
        np.split(order, np.flatnonzero(np.diff(buckets)) + 1) if len(lengths) else ()
    ):
        yield from np.array_split(
            indices,
            min(
                len(indices),
                len(indices) * int(lengths[indices[-1]]) // _CELLS_PER_BATCH + 1,
            ),
        )


def _hash(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value * _HASH_BASE + ord(character) + 1) % 2**64
    return value
