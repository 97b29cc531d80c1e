"""PII detection and redaction by weak supervision. Text is processed only by SQL functions and is never shuffled.

1. Find candidate spans in one scan, with votes on each from the format, gazetteer and context labelers.
2. Count vote patterns over the whole corpus in Spark, and run expectation-maximisation on the counts to estimate
   each labeler's reliability.
3. Use the resulting probabilistic labels to train a logistic classifier on votes, kind and shape. It scores every
   candidate that no checksum or range check can decide.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.sql import quoted, with_columns_once
from vanewatch.llm.pii_labelers import (
    CONTEXT_CHARACTERS,
    DETECTORS,
    KINDS,
    LABELERS,
    Detector,
)
from vanewatch.llm.steps import stored
from vanewatch.llm.weak_supervision import fit_label_model, fit_logistic

# Shape features: whether a span has a digit, an uppercase letter, a lowercase letter, a space and over 16 characters.
_SHAPE_PATTERNS = ("[0-9]", r"\p{Lu}", r"\p{Ll}", " ", "^.{17}")
# Sample weight of training examples with one vote masked. They teach the model to use shape when a labeler abstains.
_MASKED_VOTE_WEIGHT = 0.05


@dataclass(frozen=True)
class SpanClassifier:
    """Fitted span classifier: labeler reliabilities, vote weights, and each detector's bias and shape weights."""

    reliabilities: dict[str, float]
    vote_weights: list[float]
    shape_weights: list[list[float]]

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate is PII: 1 or 0 if a validator applies, else the model's estimate."""
        weights = F.array(
            *[F.lit([*self.vote_weights, *row]) for row in self.shape_weights]
        )[candidate["detector"]]
        features = F.concat(candidate["votes"], F.lit([1]), candidate["traits"])
        margin = F.aggregate(
            F.zip_with(weights, features, lambda w, x: w * x),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        return F.coalesce(candidate["proven"].cast("double"), 1 / (1 + F.exp(-margin)))


def find_personal_data(
    docs: DataFrame,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and PII ``spans``, with ``start``, ``end``, ``kind``, ``proven`` and ``probability``.

    Offsets are zero-based code points with an exclusive end, and spans are sorted by start, then kind. Email addresses,
    IPv4 addresses, card numbers and international phone numbers that pass syntax, range or checksum validation are
    marked ``proven`` and always returned. Other spans need a probability of at least ``threshold``. Spans of different
    kinds may overlap.

    Null and empty texts have no spans, and texts are never truncated. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input gives empty output.
    """
    candidates = stored(find_candidate_spans(docs, id_column, text_column))
    classifier = fit_span_classifier(candidates)
    kind_indices = F.lit([KINDS.index(detector.kind) for detector in DETECTORS])

    def score_candidate(candidate: Column) -> Column:
        return F.struct(
            candidate["start"].alias("start"),
            kind_indices[candidate["detector"]].alias("kind"),
            candidate["end"].alias("end"),
            candidate["proven"].alias("proven"),
            classifier.probability(candidate).alias("probability"),
        )

    def to_output(span: Column) -> Column:
        return span.withField("kind", F.lit(list(KINDS))[span["kind"]]).withField(
            "proven", span["proven"].isNotNull()
        )

    spans = F.transform("candidates", score_candidate)
    accepted = F.filter(
        spans, lambda span: F.coalesce(span["proven"], span["probability"] >= threshold)
    )
    return candidates.select(
        F.col("id").alias(id_column),
        F.transform(F.sort_array(accepted), to_output).alias("spans"),
    )


def redact_personal_data(
    docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
) -> DataFrame:
    """Replace each span found by :func:`find_personal_data` with a placeholder such as ``[email]``.

    Overlapping spans are merged and take the kind of the first. Texts without spans, including null and empty ones,
    are unchanged, and run time is linear in text length. All columns and rows are preserved, including duplicate
    rows, and empty input gives empty output.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    text = F.col("row")[text_column]
    spans = F.col("spans")
    redacted = F.when(F.size(spans) > 0, _redact_spans(text, spans)).otherwise(text)
    with_spans = find_personal_data(packed, threshold, id_column="row")
    return with_spans.select(
        F.col("row").withField(quoted(text_column), redacted).alias("row")
    ).select("row.*")


def find_candidate_spans(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's ``id`` and ``candidates``, with offsets, votes and shape features but no matched text."""
    texts = docs.select(
        F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")
    )
    hint_columns = {
        hint: f"hint_{i}"
        for i, hint in enumerate({detector.hint: 0 for detector in DETECTORS})
    }
    with_hints = with_columns_once(
        texts, {name: F.col("text").rlike(hint) for hint, name in hint_columns.items()}
    )
    candidate_arrays = [
        F.when(
            F.col(hint_columns[detector.hint]),
            _detect_candidates(F.col("text"), i, detector),
        ).otherwise(F.array())
        for i, detector in enumerate(DETECTORS)
    ]
    return with_hints.select("id", F.concat(*candidate_arrays).alias("candidates"))


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit the label model and the classifier to all candidates.

    Only pattern counts reach the driver: at most 2 x 27 x 32 per detector, for validation result, votes and shape.
    """
    keys = ["detector", "proven", "votes", "traits"]
    patterns = (
        candidates.select(F.inline("candidates")).groupBy(*keys).count().collect()
    )
    patterns.sort(
        key=lambda row: (row.detector, bool(row.proven), row.votes, row.traits)
    )
    votes = np.array([row.votes for row in patterns], float).reshape(-1, len(LABELERS))
    counts = np.array([row["count"] for row in patterns], float)
    known_labels = np.array([row.proven for row in patterns], float)
    label_model = fit_label_model(votes, counts, known_labels)

    shape_features = np.zeros((len(patterns), len(DETECTORS), 1 + len(_SHAPE_PATTERNS)))
    for features, row in zip(shape_features, patterns):
        features[row.detector] = [1, *row.traits]
    shape_features = shape_features.reshape(
        len(patterns), len(DETECTORS) * (1 + len(_SHAPE_PATTERNS))
    )
    training_sets = [(votes, counts)]
    for labeler_index, mask in enumerate(np.eye(len(LABELERS))):
        training_sets.append(
            (
                votes * (1 - mask),
                counts * _MASKED_VOTE_WEIGHT * (votes[:, labeler_index] != 0),
            )
        )
    targets = np.where(
        np.isnan(known_labels), label_model.posteriors(votes), known_labels
    )

    # Initialise from the label model, so the classifier falls back to it where the corpus has no evidence.
    initial_shape_weights = np.tile(
        [label_model.bias, *np.zeros(len(_SHAPE_PATTERNS))], len(DETECTORS)
    )
    weights = fit_logistic(
        np.vstack(
            [
                np.hstack([vote_features, shape_features])
                for vote_features, _ in training_sets
            ]
        ),
        np.tile(targets, len(training_sets)),
        np.concatenate([sample_weights for _, sample_weights in training_sets]),
        start=np.concatenate([label_model.weights, initial_shape_weights]),
    )
    vote_weights = weights[: len(LABELERS)]
    shape_weights = weights[len(LABELERS) :].reshape(len(DETECTORS), -1)
    reliabilities = dict(zip(LABELERS, label_model.reliabilities.tolist()))
    return SpanClassifier(reliabilities, vote_weights.tolist(), shape_weights.tolist())


def _detect_candidates(text: Column, detector_index: int, detector: Detector) -> Column:
    """Return the detector's leftmost matches, deriving offsets from the lengths of the matches and the gaps between."""

    def build_span(value: Column, preceding_text: Column, end: Column) -> Column:
        return F.struct(
            F.lit(detector_index).alias("detector"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            (
                detector.proof(value) if detector.proof else F.lit(None).cast("boolean")
            ).alias("proven"),
            _let(
                preceding_text, lambda context: F.array(*detector.votes(value, context))
            ).alias("votes"),
            F.array(
                *[value.rlike(pattern).cast("int") for pattern in _SHAPE_PATTERNS]
            ).alias("traits"),
        )

    def locate_matches(values: Column, gaps: Column) -> Column:
        ends = _prefix_scan(
            add,
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
        )
        return F.transform(
            ends,
            lambda end, i: build_span(
                values[i], F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)), end
            ),
        )

    def build_candidates(values: Column) -> Column:
        spans = _let(
            F.split(text, detector.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return _let(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), build_candidates
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace sorted spans with placeholders. Slices a character array, as each substring would rescan the text."""

    def rebuild_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def redact_span(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[i], span["start"]),
                F.lit("["),
                span["kind"],
                F.lit("]"),
            )
            return F.when(span["start"] >= max_ends[i], segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    ends = _prefix_scan(F.greatest, F.array_prepend(spans["end"], 0))
    return _let(
        F.split(text, ""),
        lambda characters: _let(
            ends, lambda max_ends: rebuild_text(characters, max_ends)
        ),
    )


def _prefix_scan(combine: Callable[[Column, Column], Column], values: Column) -> Column:
    """Compute prefix sums or maxima of a non-empty array by doubling; appending one at a time would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return _let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr)).cast("int")), arr, scan_step
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; inlined in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
