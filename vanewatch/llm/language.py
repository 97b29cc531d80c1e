"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

An n-gram is one to three characters of a lowercased, space-padded word. Each is packed into a single integer at
21 bits per code point, so counting needs no hashing and has no collisions.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanewatch.llm.batches import (
    to_code_points,
    sizes_to_offsets,
    slice_by_bytes,
    make_text_udf,
    sanitise_text,
)

UNDETERMINED = "und"
_SPACE_CODE_POINT = 32
_BITS_PER_CODE_POINT = 21
_WINDOW_SIZE = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's top n-grams, in descending order of frequency.

    A text's top ``text_ngrams`` n-grams are compared with each profile by out-of-place distance: each n-gram adds
    its rank difference, or the maximum penalty if it is missing from the profile. Frequency ties are broken by
    length, then code points. Distance ties are broken by language name.

    The result is ``und`` with score 0 if the text is null or has no letters, or if there are no profiles. Texts are
    not truncated. Prediction is a column expression, so it needs no shuffle and ignores other columns.
    """

    profiles: Mapping[str, Sequence[str]]
    text_ngrams: int = 300

    def predict(self, text: str | Column) -> Column:
        """Return a struct of the nearest ``language`` and its ``score``, defined as 1 - distance / maximum distance."""
        return make_text_udf(
            self._nearest, "struct<language: string, score: double>", 1 << 22
        )(sanitise_text(text))

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        languages = sorted(self.profiles)
        penalty = max([self.text_ngrams, *map(len, self.profiles.values())])
        packed_profiles = [
            np.array(
                [_pack_ngram(ngram) for ngram in self.profiles[language]], np.int64
            )
            for language in languages
        ]
        # The last key is a sentinel for out-of-vocabulary n-grams. A rank of 2 * penalty always incurs the full penalty.
        vocabulary = np.unique(
            np.concatenate([*packed_profiles, [np.iinfo(np.int64).max]])
        )
        ranks = np.full((len(languages), len(vocabulary)), 2 * penalty, np.int32)
        for row, keys in zip(ranks, packed_profiles):
            row[np.searchsorted(vocabulary, keys)] = np.arange(len(keys))

        predictions = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        for row, code_points in enumerate(
            _to_normalised_code_points(texts.to_pylist()) if languages else ()
        ):
            keys, counts = _count_ngrams(code_points)
            if len(keys):
                top_keys = keys[np.argsort(-counts, kind="stable")[: self.text_ngrams]]
                vocab_indices = np.searchsorted(vocabulary, top_keys)
                vocab_indices[vocabulary[vocab_indices] != top_keys] = -1
                distances = np.minimum(
                    np.abs(
                        ranks.take(vocab_indices, axis=1) - np.arange(len(top_keys))
                    ),
                    penalty,
                ).sum(axis=1)
                predictions[row] = languages[distances.argmin()]
                scores[row] = 1 - distances.min() / (penalty * len(top_keys))
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["language", "score"]
        )


def fit_language_profiles(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    profile_ngrams: int = 1000,
) -> LanguageProfiles:
    """Build a profile of each language's most frequent n-grams, ignoring rows with a null language.

    Duplicate rows are each counted. Counts are summed within tasks before the shuffle and by n-gram after it, so a
    dominant language does not become a hot key. Only ``profile_ngrams`` rows per language are collected.
    """
    texts_df = docs.select(
        sanitise_text(text_column).alias("text"),
        F.col(language_column).cast("string").alias("language"),
    )
    counts_df = texts_df.filter("language IS NOT NULL").mapInArrow(
        _count_ngrams_by_language, "language string, key long, n long"
    )
    frequency_window = Window.partitionBy("language").orderBy(F.desc("n"), "key")
    ranked_df = counts_df.groupBy("language", "key").agg(F.sum("n").alias("n"))
    ranked_df = ranked_df.withColumn(
        "rank", F.row_number().over(frequency_window)
    ).filter(F.col("rank") <= profile_ngrams)
    profiles = defaultdict(list)
    for row in sorted(ranked_df.collect(), key=lambda row: row.rank):
        profiles[row.language].append(_unpack_ngram(row.key))
    return LanguageProfiles(dict(profiles))


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], 1 << 22):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch["language"][row_slice].to_pylist(),
                batch["text"][row_slice].to_pylist(),
            ):
                texts_by_language[language].append(text)
            for language, code_points in zip(
                texts_by_language,
                _to_normalised_code_points(
                    [" ".join(texts) for texts in texts_by_language.values()]
                ),
            ):
                keys, counts = _count_ngrams(code_points)
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(keys)),
                        "key": keys,
                        "n": counts,
                    }
                )


def _to_normalised_code_points(texts: Sequence[str]) -> list[np.ndarray]:
    """Convert each text to space-padded lowercase code points, replacing all but letters and marks with spaces."""
    code_points = to_code_points("".join(f" {text} " for text in texts))
    is_present = np.zeros(int(code_points.max(initial=0)) + 1, bool)
    is_present[code_points] = True
    lowercase_lookup = np.full(len(is_present), _SPACE_CODE_POINT, np.uint32)
    is_letter = np.zeros(len(is_present), bool)
    for code_point in np.flatnonzero(is_present).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            lowercase_lookup[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    segments = np.split(
        code_points, sizes_to_offsets([len(text) + 2 for text in texts])
    )[1:-1]
    return [
        lowercase_lookup.take(segment) if is_letter.take(segment).any() else segment[:0]
        for segment in segments
    ]


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts, processing one window at a time to bound memory."""
    if len(code_points) <= _WINDOW_SIZE:
        return np.unique(_extract_ngrams(code_points), return_counts=True)
    windows = (
        code_points[start : start + _WINDOW_SIZE + 2]
        for start in range(0, len(code_points), _WINDOW_SIZE)
    )
    keys, counts = map(
        np.concatenate,
        zip(
            *(
                np.unique(_extract_ngrams(window), return_counts=True)
                for window in windows
            )
        ),
    )
    keys, inverse_indices = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse_indices, counts).astype(np.int64)


def _extract_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return the packed n-grams that start in the first ``_WINDOW_SIZE`` characters."""
    unigrams = code_points.astype(np.int64)
    is_non_space = code_points != _SPACE_CODE_POINT
    bigrams = unigrams[:-1] << _BITS_PER_CODE_POINT | unigrams[1:]
    trigrams = bigrams[:-1] << _BITS_PER_CODE_POINT | unigrams[2:]
    keys_and_masks = (
        (unigrams, is_non_space),
        (bigrams, is_non_space[:-1] | is_non_space[1:]),
        (trigrams, is_non_space[1:-1]),
    )
    return np.concatenate(
        [keys[:_WINDOW_SIZE][mask[:_WINDOW_SIZE]] for keys, mask in keys_and_masks]
    )


def _pack_ngram(ngram: str) -> int:
    return sum(
        ord(char) << _BITS_PER_CODE_POINT * position
        for position, char in enumerate(reversed(ngram))
    )


def _unpack_ngram(key: int) -> str:
    return "".join(
        chr(key >> shift & (1 << _BITS_PER_CODE_POINT) - 1)
        for shift in (2 * _BITS_PER_CODE_POINT, _BITS_PER_CODE_POINT, 0)
        if key >> shift
    )
