"""Binning training rows into blocks of one byte per value, and building histograms over those blocks."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Row, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanewatch.models.classifier import LABEL, VECTOR

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 2**17
# Each row's error in [0, 1] is quantised to an integer, which makes sums order-independent. The row count is packed
# into the low bits, so a single addition accumulates both a block's errors and its row count.
ERROR_UNITS, COUNT_BITS = 2**20 - 1, 18

# Histograms for this many groups fit in the CPU cache.
_MAX_GROUPS_PER_PASS = 72
# Doubles represent integers exactly up to this total, with headroom for one more row's value.
_MAX_EXACT_SUM = 2**53 - 2**40
_SUMMARY_ROWS, _SUMMARY_POINTS = 2**15, 512

# The group ID of each row, and the number of groups.
Grouping = tuple[np.ndarray, int]


class Block(NamedTuple):
    """Rows of a single class, with their bin indices (``bins``) per feature and their ``margins`` per model."""

    number: int
    label: int
    bins: np.ndarray
    margins: np.ndarray | None = None


def compute_bin_edges(
    df: DataFrame, weights: Mapping[int, float], bin_count: int
) -> np.ndarray:
    """Compute each feature's upper bin edges, excluding the last bin's, from class-weighted quantiles of all rows.

    Each task builds a fixed-size quantile summary, and only the summaries are collected. If they contain few distinct
    values for a feature, each value gets its own bin. Edges lie midway between adjacent summary points.
    """

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = []
        for label, values in _rebatch_by_class(_split_by_class(batches), _SUMMARY_ROWS):
            size = values.shape[1]
            indices = (_midpoints(min(size, _SUMMARY_POINTS)) * size).astype(int)
            summaries.append((size * weights[label], np.sort(values)[:, indices]))
        if summaries:
            points = _weighted_quantiles(
                summaries, _midpoints(_SUMMARY_POINTS)
            ).tolist()
            yield pa.record_batch(
                {
                    "weight": [float(sum(weight for weight, _ in summaries))],
                    "points": [points],
                }
            )

    summary_rows = df.mapInArrow(
        summarise_partition, "weight double, points array<array<double>>"
    ).collect()
    summaries = [(weight, np.array(points)) for weight, points in summary_rows]
    edges = _weighted_quantiles(summaries, np.arange(1, bin_count) / bin_count)
    for bounds, points in zip(
        edges,
        map(np.unique, np.hstack([points for _, points in summaries])),
        strict=True,
    ):
        if len(points) <= bin_count:
            bounds[:] = points.take(range(len(bounds)), mode="clip")
        next_points = points.take(
            np.searchsorted(points, bounds, side="right"), mode="clip"
        )
        bounds[:] = bounds / 2 + next_points / 2
    return edges


def build_binned_blocks(df: DataFrame, edges: np.ndarray) -> RDD[Block]:
    """Bin all rows into blocks whose contents and IDs depend only on the partitions of ``df``."""

    def to_bins(values: np.ndarray) -> np.ndarray:
        return np.array(
            [np.searchsorted(*feature) for feature in zip(edges, values, strict=True)],
            np.uint8,
        )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, bins in _rebatch_by_class(
            ((label, to_bins(values)) for label, values in _split_by_class(batches)),
            BLOCK_ROWS,
        ):
            yield pa.record_batch({"label": [label], "bins": [bins.tobytes()]})

    def unpack(row: Row) -> Block:
        return Block(
            row.number,
            row.label,
            np.frombuffer(row.bins, np.uint8).reshape(len(edges), -1),
        )

    packed_df = df.mapInArrow(pack, "label bigint, bins binary")
    return packed_df.withColumn("number", F.monotonically_increasing_id()).rdd.map(
        unpack
    )


def encode_bin_pairs(bins: np.ndarray, bin_count: int) -> np.ndarray:
    """Encode the bins of each consecutive pair of features as a single joint bin index."""
    return bins[:-1:2] * np.uint16(bin_count) + bins[1::2]


def build_histograms(
    bins: np.ndarray,
    pairs: np.ndarray,
    bin_count: int,
    groupings: Iterable[Grouping],
    values: np.ndarray,
) -> Iterator[np.ndarray]:
    """For each grouping, sum the integer ``values`` by feature, group and bin.

    ``pairs`` is the output of :func:`encode_bin_pairs`. Low-cardinality groupings share one pass over the rows.
    """
    groupings, histograms = list(groupings), {}
    cumulative = np.cumsum(values)
    offsets = [
        0,
        *np.searchsorted(
            cumulative, np.arange(_MAX_EXACT_SUM, cumulative[-1], _MAX_EXACT_SUM)
        ),
        len(values),
    ]
    for grouping_indices in _plan_shared_passes([size for _, size in groupings]):
        (group_ids, first_size), *other_groupings = (
            groupings[index] for index in grouping_indices
        )
        sizes = [first_size]
        for other_ids, size in other_groupings:
            group_ids = group_ids * np.uint8(size) + other_ids
            sizes.append(size)
        histogram = sum(
            _build_chunk_histogram(
                bins[:, chunk],
                pairs[:, chunk],
                bin_count,
                (group_ids[chunk], math.prod(sizes)),
                values[chunk],
            )
            for chunk in map(slice, offsets, offsets[1:])
        )
        for position, (index, size) in enumerate(
            zip(grouping_indices, sizes, strict=True)
        ):
            reshaped = histogram.reshape(
                len(bins), math.prod(sizes[:position]), size, -1, bin_count
            )
            histograms[index] = (
                reshaped.sum(axis=(1, 3)) if other_groupings else histogram
            )
    return (histograms[index] for index in range(len(groupings)))


def _plan_shared_passes(sizes: Sequence[int]) -> list[list[int]]:
    """Assign groupings to passes by first-fit bin packing, and return the grouping indices of each pass."""
    passes: list[list[int]] = []
    for index, size in enumerate(sizes):
        for grouping_indices in passes:
            if (
                math.prod(sizes[i] for i in grouping_indices) * size
                <= _MAX_GROUPS_PER_PASS
            ):
                grouping_indices.append(index)
                break
        else:
            passes.append([index])
    return passes


def _build_chunk_histogram(
    bins: np.ndarray,
    pairs: np.ndarray,
    bin_count: int,
    grouping: Grouping,
    values: np.ndarray,
) -> np.ndarray:
    group_ids, size = grouping
    histogram = np.empty((len(bins), size, bin_count), np.int64)
    cell_count = size * bin_count**2
    next_feature = 0
    offsets = group_ids.astype(np.min_scalar_type(cell_count)) * bin_count
    # Pairing features halves the additions, which is faster unless the joint histogram is large or sparse.
    if size <= _MAX_GROUPS_PER_PASS and 1.5 * len(values) > cell_count:
        joint_offsets = offsets * bin_count
        next_feature = 2 * len(pairs)
        ones = np.ones(bin_count)
        for index, pair in enumerate(pairs):
            joint = np.bincount(joint_offsets + pair, values, cell_count).reshape(
                size, bin_count, bin_count
            )
            histogram[2 * index], histogram[2 * index + 1] = joint @ ones, ones @ joint
    for feature in range(next_feature, len(bins)):
        histogram[feature] = np.bincount(
            offsets + bins[feature], values, size * bin_count
        ).reshape(size, bin_count)
    return histogram


def _split_by_class(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the label and a feature-by-row matrix for each class in each batch."""
    for batch in batches:
        labels = batch[LABEL].to_numpy()
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("boosted trees need a target of 0 or 1")
        values = batch[VECTOR].flatten().to_numpy().reshape(len(labels), -1)
        for label in np.unique(labels):
            yield int(label), values[labels == label].T


def _rebatch_by_class(
    batches: Iterable[tuple[int, np.ndarray]], size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield per-class batches of ``size`` rows, then the remainders, regardless of the input batch boundaries."""
    buffers = {0: [], 1: []}
    for label, batch in batches:
        buffers[label].append(batch)
        while sum(chunk.shape[1] for chunk in buffers[label]) > size:
            full_batch, remainder = np.hsplit(np.hstack(buffers[label]), [size])
            buffers[label] = [remainder]
            yield label, full_batch
    yield from (
        (label, np.hstack(remainder))
        for label, remainder in buffers.items()
        if remainder
    )


def _midpoints(count: int) -> np.ndarray:
    return (np.arange(count) + 0.5) / count


def _weighted_quantiles(
    summaries: Sequence[tuple[float, np.ndarray]], probabilities: np.ndarray
) -> np.ndarray:
    """Compute per-feature quantiles across summaries, dividing each summary's weight evenly among its points."""
    points = np.hstack([points for _, points in summaries])
    weights = np.concatenate(
        [
            np.full(points.shape[1], weight / points.shape[1])
            for weight, points in summaries
        ]
    )
    quantiles = []
    for values, order in zip(points, np.argsort(points, kind="stable"), strict=True):
        cumulative_weights = np.cumsum(weights[order])
        quantiles.append(
            values[
                order[
                    np.searchsorted(
                        cumulative_weights, probabilities * cumulative_weights[-1]
                    )
                ]
            ]
        )
    return np.array(quantiles)
