"""Means, standard deviations and co-moments of Arrow batches, for use inside ``mapInArrow`` tasks.

Partial aggregates are merged with the pairwise formulas of Chan, Golub and LeVeque (1979), which avoid
the precision loss of the naive sum-of-squares method. Each task holds one batch in memory at a time.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "spread_a",
    "spread_b",
    "spread_ab",
    "min_a",
    "min_b",
    "max_a",
    "max_b",
)
_COUNT = 0
_MEANS = slice(1, 3)
_SPREADS = slice(3, 6)
_MINIMA = slice(6, 8)
_MAXIMA = slice(8, 10)


def trailing_moments(
    batches: Iterator[pa.RecordBatch],
    series: Sequence[str],
    wanted: str,
    columns: Sequence[str],
    frames: Sequence[int],
    kept: Sequence[str],
    names: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield the ``kept`` columns followed by rolling means and rolling sample standard deviations.

    Input must be sorted by ``series`` and time. Rows whose ``wanted`` flag is false contribute to
    window frames but are excluded from the output.
    """
    lookback_rows = None
    for batch in batches:
        rows = (
            batch
            if lookback_rows is None
            else pa.concat_batches([lookback_rows, batch])
        )
        emit_mask = rows[wanted].to_numpy(zero_copy_only=False).copy()
        emit_mask[: len(rows) - len(batch)] = False
        lookback_rows = rows.slice(max(len(rows) - max(frames) + 1, 0))

        positions = _position_in_series(rows, series)
        means, stddevs = [], []
        with np.errstate(all="ignore"):
            # Process one column at a time to keep the working arrays in the CPU cache.
            for column in columns:
                values, valid_mask = _to_values_and_mask(rows[column])
                # Multiplying by zero turns non-finite values into NaN in the sum of squared deviations (M2).
                cache = {1: (valid_mask.astype(float), values, values * 0.0)}
                for frame in frames:
                    count, total, m2 = (
                        moment[emit_mask]
                        for moment in _merge_window_moments(cache, frame, positions)
                    )
                    means.append(_to_arrow_doubles(total / count, count >= 1))
                    stddevs.append(
                        _to_arrow_doubles(np.sqrt(m2 / (count - 1)), count >= 2)
                    )
        yield pa.RecordBatch.from_arrays(
            rows.select(kept).filter(emit_mask).columns + means + stddevs,
            [*kept, *names],
        )


def _merge_window_moments(
    cache: dict, size: int, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rolling count, sum and M2 over ``size`` rows by merging two smaller windows."""
    if size not in cache:
        recent_size = 1 << ((size - 1).bit_length() - 1)
        count, total, m2 = _merge_window_moments(cache, recent_size, positions)
        lagged = [
            np.roll(moment, recent_size)
            for moment in _merge_window_moments(cache, size - recent_size, positions)
        ]
        out_of_bounds = np.flatnonzero(positions < recent_size)
        for moment in lagged:
            moment[out_of_bounds] = 0.0
        prev_count, prev_total, prev_m2 = lagged
        delta = total / np.maximum(count, 1) - prev_total / np.maximum(prev_count, 1)
        weight = count * prev_count / np.maximum(count + prev_count, 1)
        cache[size] = (
            count + prev_count,
            total + prev_total,
            m2 + prev_m2 + delta * (delta * weight),
        )
    return cache[size]


def _position_in_series(batch: pa.RecordBatch, series: Sequence[str]) -> np.ndarray:
    is_series_start = np.zeros(len(batch), dtype=bool)
    for name in series:
        codes = batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_series_start[1:] |= codes[1:] != codes[:-1]
    index = np.arange(len(batch))
    return index - np.maximum.accumulate(np.where(is_series_start, index, 0))


def pair_moments(
    batches: Iterator[pa.RecordBatch], pairs: Sequence[tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    """Compute one row of ``PAIR_MOMENTS`` per pair of column indices, using rows where both are non-null."""
    acc = None
    with np.errstate(all="ignore"):
        for batch in batches:
            batch_moments = _batch_pair_moments(batch, pairs)
            acc = (
                batch_moments
                if acc is None
                else _merge_pair_moments(acc, batch_moments)
            )
    if acc is not None:
        yield pa.RecordBatch.from_arrays(
            [np.arange(len(pairs), dtype=np.int32), *acc], ["pair", *PAIR_MOMENTS]
        )


def _batch_pair_moments(
    batch: pa.RecordBatch, pairs: Sequence[tuple[int, int]]
) -> np.ndarray:
    values, valid_masks = zip(*map(_to_values_and_mask, batch.columns), strict=True)
    # Pairs with the same null patterns use the same rows, so they can share one matrix product.
    null_patterns = [np.packbits(mask).tobytes() for mask in valid_masks]
    pairs_by_pattern = defaultdict(list)
    for pair_id, (a, b) in enumerate(pairs):
        pairs_by_pattern[frozenset((null_patterns[a], null_patterns[b]))].append(
            pair_id
        )

    moments = np.zeros((len(PAIR_MOMENTS), len(pairs)))
    moments[_MINIMA], moments[_MAXIMA] = np.inf, -np.inf
    for pair_ids in pairs_by_pattern.values():
        pair_cols = np.array([pairs[pair_id] for pair_id in pair_ids]).T
        unique_cols, inverse = np.unique(pair_cols, return_inverse=True)
        a, b = inverse.reshape(pair_cols.shape)
        complete_rows = np.flatnonzero(
            valid_masks[pair_cols[0, 0]] & valid_masks[pair_cols[1, 0]]
        )
        matrix = np.array([values[column][complete_rows] for column in unique_cols])
        if matrix.size:
            means = matrix.mean(axis=1)
            minima = matrix.min(axis=1)
            maxima = matrix.max(axis=1)
            matrix -= means[:, None]
            comoments = np.einsum("ir,jr->ij", matrix, matrix)
            moments[_COUNT, pair_ids] = len(complete_rows)
            moments[_MEANS, pair_ids] = means[a], means[b]
            moments[_SPREADS, pair_ids] = (
                comoments[a, a],
                comoments[b, b],
                comoments[a, b],
            )
            moments[_MINIMA, pair_ids] = minima[a], minima[b]
            moments[_MAXIMA, pair_ids] = maxima[a], maxima[b]
    return moments


def _merge_pair_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    count = left[_COUNT] + right[_COUNT]
    right_weight = right[_COUNT] / np.maximum(count, 1)
    delta = right[_MEANS] - left[_MEANS]
    means = left[_MEANS] + delta * right_weight
    correction = delta[[0, 1, 0]] * (delta[[0, 1, 1]] * left[_COUNT] * right_weight)
    comoments = left[_SPREADS] + right[_SPREADS] + correction
    minima = np.minimum(left[_MINIMA], right[_MINIMA])
    maxima = np.maximum(left[_MAXIMA], right[_MAXIMA])
    return np.vstack([count, means, comoments, minima, maxima])


def _to_values_and_mask(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values with nulls replaced by 0, and their validity mask."""
    return column.fill_null(0).to_numpy().astype(
        float, copy=False
    ), column.is_valid().to_numpy(zero_copy_only=False)


def _to_arrow_doubles(values: np.ndarray, valid_mask: np.ndarray) -> pa.Array:
    """Wrap the values in a zero-copy Arrow float64 array."""
    buffers = [
        pa.py_buffer(np.packbits(valid_mask, bitorder="little")),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.float64(), len(values), buffers)
