"""Feature standardization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature with a smaller standard deviation is constant up to rounding error.
_EPSILON = 1e-12


def standardize_features(
    train_df: DataFrame, feature_cols: Sequence[str]
) -> Column | None:
    """Return a vector of ``feature_cols``, scaled to mean 0 and variance 1 over the training rows.

    Missing values are imputed with the mean. Constant columns are dropped; if none remain, the result is None.
    """
    stats = train_df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    ).first()
    scaled = [
        F.zeroifnull((F.col(name) - mean) / stddev)
        for name, (mean, stddev) in zip(feature_cols, stats, strict=True)
        if stddev and stddev > _EPSILON
    ]
    return array_to_vector(F.array(scaled)) if scaled else None
