"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.llm.batches import (
    TokenisedTexts,
    hash_strings,
    to_list_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    split_words,
    make_text_udf,
    sanitise_text,
)
from vanewatch.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)

# Each statistic lies in [0, 1] and is encoded twice: as a linear feature, to extrapolate beyond the training range,
# and interpolated between the two nearest of these evenly spaced knots, to capture non-linear effects.
_NUM_KNOTS = 9
_NUM_STATISTICS = 14
_METADATA_BUCKETS = 1024
_METADATA_OFFSET = _NUM_STATISTICS * (_NUM_KNOTS + 1)
_WORD_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS

# Character classes whose frequencies are used as features: uppercase letters, digits, punctuation and other symbols.
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?",
    b"!\"#$%&'()*+-/<=>@[\\]^_`{|}~",
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Scoring needs no shuffle and runs in linear time without truncating the text.

    Null text is treated as empty, and null metadata is a separate category. Rows with the same text and metadata
    get the same score. Other columns are ignored, regardless of their names.
    """

    machine: FactorisationMachine
    text_column: str
    metadata: tuple[str, ...]

    def score(self) -> Column:
        """Return the predicted probability that a document is high quality."""
        score_batch = partial(_scores, self.machine)
        return make_text_udf(score_batch, "double")(
            *_input_columns(self.text_column, self.metadata)
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return docs.filter(self.score() >= threshold)


def fit_quality_model(
    examples: DataFrame,
    text_column: str = "text",
    metadata: Sequence[str] = (),
    word_buckets: int = 1 << 14,
    rank: int = 4,
) -> QualityModel:
    """Fit a model on rows with a ``label`` (1 = high quality). ``metadata`` lists categorical SQL expressions.

    Unlabelled rows are ignored and examples are deduplicated. If either class is missing, the model predicts the
    smoothed positive rate for every text, or 0.5 when there are no examples.
    """
    featurise = make_text_udf(
        partial(_extract_feature_lists, word_buckets),
        "struct<features:array<int>,values:array<float>>",
    )
    features_df = examples.filter("label IS NOT NULL").select(
        "label", featurise(*_input_columns(text_column, metadata)).alias("row")
    )
    machine = fit_factorisation_machine(
        features_df.select("label", "row.*"), _WORD_OFFSET + word_buckets, rank
    )
    return QualityModel(machine, text_column, tuple(metadata))


def _input_columns(text_column: str, metadata: Sequence[str]) -> list[Column]:
    hashes = [
        F.xxhash64(F.lit(index), F.expr(expression).cast("string"))
        for index, expression in enumerate(metadata)
    ]
    return [sanitise_text(text_column), *hashes]


def _scores(
    machine: FactorisationMachine, texts: pa.Array, *metadata: pa.Array
) -> pa.Array:
    return pa.array(
        machine.probabilities(
            _extract_features(len(machine.weights) - _WORD_OFFSET, texts, metadata)
        )
    )


def _extract_feature_lists(
    word_buckets: int, texts: pa.Array, *metadata: pa.Array
) -> pa.StructArray:
    rows = _extract_features(word_buckets, texts, metadata)
    list_arrays = [
        to_list_array(rows.offsets, rows.features),
        to_list_array(rows.offsets, rows.values),
    ]
    return pa.StructArray.from_arrays(list_arrays, ["features", "values"])


def _extract_features(
    word_buckets: int, texts: pa.Array, metadata: Sequence[pa.Array]
) -> SparseRows:
    """Build sparse features. Words are weighted by the square root of their relative frequency to normalise length."""
    words = split_words(texts)
    all_rows = np.arange(len(texts))
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    rows, buckets, counts = _count_per_row(words.rows, hashes % np.uint64(word_buckets))
    blocks = [
        (rows, _WORD_OFFSET + buckets, np.sqrt(counts / np.bincount(words.rows)[rows]))
    ]
    for index, statistic in enumerate(_compute_text_statistics(texts, words, hashes)):
        offset = index * (_NUM_KNOTS + 1)
        statistic = np.clip(statistic, 0, 1)
        position = statistic * (_NUM_KNOTS - 1)
        lower_knot = np.minimum(position.astype(np.int64), _NUM_KNOTS - 2)
        blocks.append((all_rows, offset + lower_knot, lower_knot + 1 - position))
        blocks.append((all_rows, offset + lower_knot + 1, position - lower_knot))
        blocks.append(
            (all_rows, np.full(len(texts), offset + _NUM_KNOTS), 2 * statistic)
        )
    for field in metadata:
        blocks.append(
            (
                all_rows,
                _METADATA_OFFSET + field.to_numpy() % _METADATA_BUCKETS,
                np.ones(len(texts)),
            )
        )
    rows, features, values = map(np.concatenate, zip(*blocks))
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        sizes_to_offsets(np.bincount(rows)),
        features[order].astype(np.int32),
        values[order].astype(np.float32),
    )


def _compute_text_statistics(
    texts: pa.Array, words: TokenisedTexts, hashes: np.ndarray
) -> list[np.ndarray]:
    """Compute length, word shape, repetition, line and character class statistics per text, scaled to about [0, 1]."""

    def sum_by_row(rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, minlength=len(texts))

    vocab_bytes, offsets = get_bytes_and_offsets(words.vocabulary)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    n_words = np.maximum(sum_by_row(words.rows), 1)
    n_characters = np.maximum(sum_by_row(words.rows, lengths), 1)
    class_counts = [
        np.diff(sizes_to_offsets(np.isin(vocab_bytes, list(chars)))[offsets])
        for chars in _CHARACTER_CLASSES
    ]

    word_rows, _, word_counts = _count_per_row(words.rows, hashes)
    same_row = words.rows[1:] == words.rows[:-1]
    bigram_rows = words.rows[1:][same_row]
    first = hashes[:-1][same_row]
    second = hashes[1:][same_row]
    repeated_bigrams = sum_by_row(bigram_rows) - sum_by_row(
        _count_per_row(bigram_rows, first * np.uint64(3) + second)[0]
    )

    lines = pc.split_pattern(texts, "\n")
    line_rows = pc.list_parent_indices(lines).to_numpy()
    distinct_lines = sum_by_row(
        _count_per_row(
            line_rows, lines.flatten().dictionary_encode().indices.to_numpy()
        )[0]
    )
    return [
        np.log2(sum_by_row(words.rows) + 1) / 16,
        n_characters / n_words / 16,
        sum_by_row(words.rows, lengths <= 3) / n_words,
        sum_by_row(word_rows) / n_words,
        np.sqrt(sum_by_row(word_rows, word_counts * (word_counts - 1))) / n_words,
        sum_by_row(bigram_rows, first == second) / n_words,
        repeated_bigrams / n_words,
        np.log2(n_words / sum_by_row(line_rows) + 1) / 10,
        distinct_lines / sum_by_row(line_rows),
        sum_by_row(words.rows, (class_counts[0] > 0)[words.codes]) / n_words,
        *(
            np.sqrt(sum_by_row(words.rows, counts[words.codes]) / n_characters)
            for counts in class_counts
        ),
    ]


def _count_per_row(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, value) pairs and their counts, using only the low 32 bits of each value."""
    keys, counts = np.unique(rows << 32 | values.astype(np.uint32), return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts
