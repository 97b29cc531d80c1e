"""Model input preparation: time-based splits, missing value imputation and class weighting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.sql import array_of, quoted

TRAIN, GAP, TEST = "train", "gap", "test"


@dataclass(frozen=True)
class TimeSplit:
    """A time-based split that trains on rows up to ``train_until`` and tests on rows from ``test_from`` onwards.

    Rows in between belong to neither set. A gap as long as the prediction horizon prevents the test period from
    leaking into the training labels. ``test_until`` optionally ends the test period.
    """

    time: str
    train_until: datetime
    test_from: datetime
    test_until: datetime | None = None

    def __post_init__(self) -> None:
        if self.train_until.tzinfo is None or self.test_from.tzinfo is None:
            raise ValueError("the bounds of a split need a time zone")
        if self.train_until >= self.test_from:
            raise ValueError("training must end before testing begins")

    @property
    def is_train(self) -> Column:
        """True for training rows."""
        return F.col(self.time) <= self.train_until

    @property
    def is_test(self) -> Column:
        """True for held-out rows."""
        time = F.col(self.time)
        return (
            time >= self.test_from
            if self.test_until is None
            else time.between(self.test_from, self.test_until)
        )

    @property
    def name(self) -> Column:
        """The split name of each row: ``'train'``, ``'test'`` or ``'gap'``."""
        return F.when(self.is_train, TRAIN).when(self.is_test, TEST).otherwise(GAP)

    def assign(self, df: DataFrame) -> DataFrame:
        """Filter to training and test rows and add a ``split_name`` column."""
        return df.filter(self.is_train | self.is_test).withColumn(
            "split_name", self.name
        )

    def for_validation(self, held_out: timedelta, gap: timedelta) -> TimeSplit:
        """Return a split within the training period that reserves the final ``held_out`` interval for validation."""
        validation_start = self.train_until - held_out
        return TimeSplit(
            self.time, validation_start - gap, validation_start, self.train_until
        )


def positive_class_weight(target: str) -> Column:
    """Return an aggregate for the ratio of negatives to positives, with the positive count floored at 1."""
    return F.expr(
        f"count_if({quoted(target)} = 0) / greatest(count_if({quoted(target)} = 1), 1)"
    )


def feature_means(features: Sequence[str]) -> Column:
    """Return an aggregate array of feature means, ignoring nulls and NaN and using 0 for features with no values."""
    return F.expr(
        array_of(f"coalesce(avg(nanvl({quoted(name)}, NULL)), 0D)" for name in features)
    )


def build_weighted_matrix(
    df: DataFrame, features: Sequence[str], target: str, split: TimeSplit
) -> DataFrame:
    """Return training and test rows with imputed features and a ``row_weight`` that balances the training classes.

    Nulls and NaN are replaced with the feature's mean. The means and weight are computed from the training rows only,
    so ``df`` is scanned twice.
    """
    means, weight = (
        df.filter(split.is_train)
        .agg(feature_means(features), positive_class_weight(target))
        .first()
    )
    imputed_df = df.filter(split.is_train | split.is_test).fillna(
        dict(zip(features, means, strict=True))
    )
    return imputed_df.withColumn(
        "row_weight",
        F.when(split.is_train & (F.col(target) == 1), weight).otherwise(1.0),
    )
