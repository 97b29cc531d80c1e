"""A fitted classifier and the metadata needed to score a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.labels import predict_label, predict_label_at_threshold
from vanewatch.functions.sql import array_of, literal, quoted
from vanewatch.models.ensemble import Ensemble, ensemble_score, ensemble_scores

# Names of the internal columns that MLlib reads and writes.
VECTOR = "_vector"
LABEL = "_label"
WEIGHT = "_weight"
PROBABILITY = "_probability"


class SignatureError(ValueError):
    """Raised when a model input column is missing or has the wrong type."""


def finite_or_null(name: str) -> str:
    """Return SQL that casts the column to double and replaces NaN and infinities, which MLlib rejects, with null."""
    return f"if(abs({quoted(name)}) < double('inf'), double({quoted(name)}), NULL)"


def feature_array(
    fill_values: Mapping[str, float], at_usual: Sequence[str] = ()
) -> Column:
    """Assemble the features into an array, imputing nulls, non-finite values and all columns in ``at_usual``."""
    exprs = [
        "double(NULL)" if name in at_usual else f"double({quoted(name)})"
        for name in fill_values
    ]
    raw = array_of(exprs)
    defaults = array_of(f"{value!r}D" for value in fill_values.values())
    # With a separate check per column, codegen would produce a method too large for the JVM to compile.
    imputed = f"zip_with({raw}, {defaults}, (_given, _usual) -> if(abs(_given) < double('inf'), _given, _usual))"
    # Spark interprets the lambda per element, so skip it for rows with a finite sum, which need no imputation.
    return F.expr(
        f"if(abs({_balanced_sum_sql(exprs)}) < double('inf'), {raw}, {imputed})"
    )


def _balanced_sum_sql(exprs: Sequence[str]) -> str:
    """Return SQL that sums the expressions as a balanced tree to avoid deep nesting."""
    mid = len(exprs) // 2
    return (
        f"({_balanced_sum_sql(exprs[:mid])} + {_balanced_sum_sql(exprs[mid:])})"
        if mid
        else next(iter(exprs), "0D")
    )


def feature_vector(
    fill_values: Mapping[str, float], at_usual: Sequence[str] = ()
) -> Column:
    """Return the :func:`feature_array` as an MLlib vector."""
    return array_to_vector(feature_array(fill_values, at_usual))


@dataclass(frozen=True)
class Classifier:
    """An MLlib model with its input ``signature`` (column names and types) and training metadata.

    Scoring only appends columns: it needs no shuffle, supports streaming, and a row's score depends only on
    that row's features. Boosted trees are also stored as an ``ensemble``, which computes the same scores faster.
    Hyperparameter search trials have only the ensemble.
    """

    fitted: PipelineModel | None
    target: str
    signature: dict[str, str]
    fill_values: dict[str, float]
    example: dict[str, float | None]
    settings: dict[str, Any]
    metrics: dict[str, Any] = field(default_factory=dict)
    partitions: int | None = None
    ensemble: Ensemble | None = field(default=None, repr=False)

    @property
    def threshold(self) -> float | None:
        """The threshold with the best F1 on held-out rows, if the model was evaluated."""
        return self.metrics.get("threshold")

    def check_input(self, df: DataFrame) -> None:
        """Raise :class:`SignatureError` unless ``df`` has every input column with the expected type, in any order."""
        dtypes = dict(df.dtypes)
        invalid = [
            f"{name} {data_type}"
            for name, data_type in self.signature.items()
            if dtypes.get(name) != data_type
        ]
        if invalid:
            raise SignatureError(
                f"the model of {self.target} needs the columns {', '.join(invalid)}"
            )

    def with_probabilities(
        self, df: DataFrame, output_col: str, at_usual: Sequence[str] = ()
    ) -> DataFrame:
        """Add an array column of class probabilities."""
        self.check_input(df)
        scored_df = self.fitted.transform(
            df.withColumn(VECTOR, feature_vector(self.fill_values, at_usual))
        )
        return scored_df.withColumn(
            output_col, vector_to_array(F.col(PROBABILITY))
        ).drop(VECTOR, PROBABILITY)

    def with_score(
        self, df: DataFrame, output_col: str = "score", at_usual: Sequence[str] = ()
    ) -> DataFrame:
        """Add the probability of class 1, computed with the ``at_usual`` features set to their training means."""
        if self.ensemble is None:
            return self.with_probabilities(df, output_col, at_usual).withColumn(
                output_col, F.col(output_col)[1]
            )
        self.check_input(df)
        return df.withColumn(
            output_col, ensemble_score(self.ensemble, self.fill_values, at_usual)
        )

    def predict(
        self, df: DataFrame, suffix: str = "", threshold: float | None = None
    ) -> DataFrame:
        """Add ``score`` and ``prediction``, which is 1 if the score is >= ``threshold`` (or > 0.5 by default)."""
        score_col = f"score{suffix}"
        prediction = (
            predict_label(score_col)
            if threshold is None
            else predict_label_at_threshold(score_col, threshold)
        )
        return self.with_score(df, score_col).withColumn(
            f"prediction{suffix}", prediction
        )

    def explain(
        self, df: DataFrame, feature_groups: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Attribute the ``score`` to feature groups by ablation, returning one row per input row and ``group``.

        ``score_at_usual`` is the score with the group's features set to their training means, ``contribution`` is the
        difference, and ``rank`` orders a row's groups by descending contribution, then by name.
        """
        scenarios, entries = {"score": ()}, []
        for index, (group, features) in enumerate(feature_groups.items()):
            ablated_col = f"_usual_{index}"
            scenarios[ablated_col] = features
            entries.append(
                f"struct({ablated_col} - score AS change, {literal(group)} AS name, {ablated_col} AS usual)"
            )
        scored_df = self._with_scores(df, scenarios)
        ranked_df = scored_df.selectExpr(
            "*", f"posexplode(sort_array({array_of(entries)})) AS (_place, _entry)"
        )
        return ranked_df.selectExpr(
            *map(quoted, df.columns),
            "_entry.name AS group",
            "score",
            "_entry.usual AS score_at_usual",
            "score - _entry.usual AS contribution",
            "_place + 1 AS rank",
        )

    def _with_scores(
        self, df: DataFrame, scenarios: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Add a score column named after each scenario, with the scenario's features set to their training means."""
        if self.ensemble is None:
            for name, at_usual in scenarios.items():
                df = self.with_score(df, name, at_usual)
            return df
        self.check_input(df)
        scored_df = df.withColumn(
            "_scores",
            ensemble_scores(self.ensemble, self.fill_values, list(scenarios.values())),
        )
        return scored_df.withColumns(
            {name: F.col("_scores")[i] for i, name in enumerate(scenarios)}
        ).drop("_scores")
