"""Distributed training of linear ordinal regression models on sparse text features.

Implements the cumulative logit model of McCullagh, "Regression Models for Ordinal Data" (1980): one score per text and
increasing thresholds such that P(grade >= g) = sigmoid(score - threshold[g]). With two grades, this reduces to logistic
regression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.batches import concat_bytes, chunk_texts
from ledgerhouse.llm.frames import named, text_or_empty
from ledgerhouse.llm.lbfgs import minimise
from ledgerhouse.operators.tasks import register_pickle_by_value
from ledgerhouse.session import setting
from ledgerhouse.sources.scratch import IntermediateResults

register_pickle_by_value(__name__)

# Each task returns one gradient per pass, so capping the task count bounds the data collected to the driver.
MAX_TRAINING_TASKS = 64
# Tasks process a few megabytes at a time, so larger batches would only waste memory.
_BATCH_BYTES = "8m"

_FEATURE_DTYPE = np.dtype([("column", "<i4"), ("value", "<f4")])


@dataclass(frozen=True)
class SparseRows:
    """A sparse feature matrix for ``count`` texts in coordinate (COO) format, sorted by row."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.count
        ).astype(np.float64)


Featurizer = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class CumulativeLinkModel:
    """A fitted ordinal regression model. ``thresholds[g - 1]`` separates grades ``g - 1`` and ``g``."""

    features: Featurizer
    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, text: Column) -> Column:
        """Compute the linear score of a non-null text column."""
        features, weights = self.features, self.weights

        @F.arrow_udf("double")
        def linear_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        features(texts[chunk]).times(weights)
                        for chunk in chunk_texts(texts)
                    ]
                )
            )

        # Mark the UDF nondeterministic to prevent filter pushdown, which would score every text twice.
        return linear_score.asNondeterministic()(F.make_valid_utf8(text))

    def at_least(self, score: Column) -> list[Column]:
        """Return P(grade >= g) for each grade ``g``, starting at 1."""
        return [
            1 / (1 + F.exp(threshold - score)) for threshold in self.thresholds.tolist()
        ]


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    grade: str,
    grades: int,
    limit: int,
    doc_id: str,
    text: str,
    seed: int,
) -> DataFrame:
    """Return ``text`` and ``grade`` for a seeded sample of at most ``limit`` labelled ids, deduplicated by text.

    The limit allows the ids to be broadcast, so only sampled texts are shuffled. Labels with a null id or a null or
    out-of-range grade are ignored. Multiple labels for the same id or text are averaged and rounded half up.
    """
    mean_grade = F.round(F.avg("grade")).cast("int").alias("grade")
    non_null_labels = labels.select(
        named(doc_id).alias("id"), named(grade).cast("double").alias("grade")
    ).dropna()
    grades_by_id = (
        non_null_labels.filter(F.col("grade").between(0, grades - 1))
        .groupBy("id")
        .agg(mean_grade)
    )
    sample = grades_by_id.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(limit)
    texts = docs.select(
        named(doc_id).alias("id"), text_or_empty(text).alias("text")
    ).join(F.broadcast(sample), "id")
    return texts.groupBy(F.make_valid_utf8("text").alias("text")).agg(mean_grade)


def fit_cumulative_link(
    examples: DataFrame,
    features: Featurizer,
    *,
    width: int,
    grades: int,
    penalty: float,
    max_passes: int,
) -> CumulativeLinkModel:
    """Minimise the negative log likelihood plus an L2 term of ``penalty / 2`` times the sum of squared weights.

    Features are materialized once. On each pass, tasks sum the gradient over their partition and only those sums are
    collected to the driver. One empty pseudo-example per grade keeps the thresholds finite and distinct when a grade
    has no examples.
    """
    spark = examples.sparkSession
    with IntermediateResults(spark) as scratch, setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    ):
        encoded = examples.mapInArrow(
            partial(_encode_features, features=features), "grade int, features binary"
        )
        features_df = scratch.write("features", encoded)
        counts = np.ones(grades)
        for grade, count in features_df.groupBy("grade").count().collect():
            counts[grade] += count
        train_df = features_df.coalesce(
            min(spark.sparkContext.defaultParallelism, MAX_TRAINING_TASKS)
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[:width]
            thresholds = _to_ordered_thresholds(params[width:])
            model = spark.sparkContext.broadcast((weights, thresholds))
            sums = train_df.mapInArrow(
                partial(_loss_and_gradient, model=model), "sums binary"
            ).toArrow()["sums"]
            model.destroy()
            loss, _, threshold_grad = _negative_log_likelihood(
                np.zeros(grades), np.arange(grades), thresholds
            )
            total = np.concatenate(
                [
                    [loss + penalty / 2 * weights @ weights],
                    penalty * weights,
                    threshold_grad,
                ]
            )
            total += sum(np.frombuffer(partial_sum.as_buffer()) for partial_sum in sums)
            # Chain rule: each threshold is the previous one plus exp(unconstrained parameter), to keep them ordered.
            total[1 + width :] = np.cumsum(total[:width:-1])[::-1] * np.append(
                1, np.exp(params[width + 1 :])
            )
            return total[0], total[1:]

        cumulative_counts = np.cumsum(counts)[:-1]
        prior_logits = np.log(cumulative_counts / (counts.sum() - cumulative_counts))
        initial_params = np.concatenate(
            [np.zeros(width), prior_logits[:1], np.log(np.diff(prior_logits))]
        )
        best_params = minimise(objective, initial_params, max_passes)
    return CumulativeLinkModel(
        features, best_params[:width], _to_ordered_thresholds(best_params[width:])
    )


def _to_ordered_thresholds(unconstrained: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(unconstrained[0], np.exp(unconstrained[1:])))


def _encode_features(
    batches: Iterator[pa.RecordBatch], features: Featurizer
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            sparse = features(batch["text"][chunk])
            records = np.rec.fromarrays(
                [sparse.columns, sparse.values], _FEATURE_DTYPE
            ).tobytes()
            offsets = _FEATURE_DTYPE.itemsize * sparse.rows.searchsorted(
                np.arange(sparse.count + 1)
            )
            encoded_rows = pa.array(
                [records[start:stop] for start, stop in pairwise(offsets)], pa.binary()
            )
            yield pa.record_batch(
                {"grade": batch["grade"][chunk], "features": encoded_rows}
            )


def _loss_and_gradient(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's loss, weight gradient and threshold gradient, packed in that order as one binary value."""
    weights, thresholds = model.value
    sums = np.zeros(1 + len(weights) + len(thresholds))
    for batch in batches:
        for chunk in chunk_texts(batch["features"]):
            data, sizes = concat_bytes(batch["features"][chunk])
            records = data.view(_FEATURE_DTYPE)
            rows = np.repeat(np.arange(len(sizes)), sizes // _FEATURE_DTYPE.itemsize)
            sparse = SparseRows(
                len(sizes), rows, records["column"].astype(np.intp), records["value"]
            )
            grades = batch["grade"][chunk].to_numpy()
            loss, score_grad, threshold_grad = _negative_log_likelihood(
                sparse.times(weights), grades, thresholds
            )
            weight_grad = np.bincount(
                sparse.columns, sparse.values * score_grad[rows], len(weights)
            )
            sums += np.concatenate([[loss], weight_grad, threshold_grad])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _negative_log_likelihood(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log likelihood and its gradients with respect to the scores and the thresholds.

    To avoid catastrophic cancellation, sigmoid(u) - sigmoid(l) is computed as
    sigmoid(u) * sigmoid(-l) * (1 - exp(l - u)).
    """
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = bounds[grades] - scores
    upper = bounds[grades + 1] - scores
    upper_loss = np.logaddexp(0, -upper)
    lower_loss = np.logaddexp(0, lower)
    gap_loss = -np.log(-np.expm1(lower - upper))
    upper_grad = np.expm1(-upper_loss) - np.expm1(gap_loss)
    lower_grad = np.expm1(gap_loss) - np.expm1(-lower_loss)
    bound_grad = np.bincount(grades + 1, upper_grad, len(bounds)) + np.bincount(
        grades, lower_grad, len(bounds)
    )
    return (
        (upper_loss + lower_loss + gap_loss).sum(),
        -upper_grad - lower_grad,
        bound_grad[1:-1],
    )
