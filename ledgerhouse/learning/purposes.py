"""Predict the purpose of a remittance.

The model uses hierarchical smoothing over increasingly specific groups: same kind of remittance, similar amount
and day of the month, same partner, and same account-partner pair. Each level's label counts update the
probabilities from the previous level, so an unseen partner backs off to the estimate for its amount and day.
Training only counts labels, and the counts stay distributed regardless of the number of partners.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.codes import Purpose
from ledgerhouse.functions.columns import is_one_of
from ledgerhouse.models.ledger import postings
from ledgerhouse.operators.joins import lookup
from ledgerhouse.sources.scratch import materialize

PURPOSES = (Purpose.HOUSEHOLD, Purpose.INSURANCE, Purpose.LOAN_PAYMENT)

# Weight of the previous level's estimate, as a pseudo-count of labelled remittances.
PRIOR_WEIGHT = 0.5

_KIND_KEYS = ["has_partner", "is_whole"]
_SHAPE_KEYS = [*_KIND_KEYS, "size_band", "day_band"]
_ROUTE_KEYS = ["account_id", "partner"]
_LEVELS = ("kind", "shape", "partner", "route")


def predict_purposes(
    transactions: DataFrame, test_from: date = date(1998, 1, 1)
) -> DataFrame:
    """Predict each remittance's purpose with its probability, training on labelled remittances before ``test_from``."""
    is_labelled = is_one_of("k_symbol", PURPOSES)
    split = (
        F.when(~is_labelled, "unlabelled")
        .when(F.col("transaction_date") < test_from, "train")
        .otherwise("test")
    )
    remittances = materialize(
        postings(transactions, "amount")
        .filter("is_remittance")
        .withColumns({"split": split, "actual": F.when(is_labelled, F.col("k_symbol"))})
        .selectExpr(
            "trans_id",
            "split",
            "actual",
            "account_id",
            "concat_ws(':', length(bank), bank, account) AS partner",
            "has_partner",
            "amount = rint(amount) AS is_whole",
            "floor(asinh(abs(amount)) * 1.5) AS size_band",
            "day(transaction_date) DIV 4 AS day_band",
        )
    )
    kind_window = Window.partitionBy(_KIND_KEYS)
    kind_counts = {
        f"kind_{code}": F.sum(f"shape_{code}").over(kind_window) for code in PURPOSES
    }
    # Safe to broadcast: size bands are logarithmic, so there are fewer than 35,000 groups regardless of the amounts.
    shape_counts = _count_labels(remittances, _SHAPE_KEYS, "shape").withColumns(
        kind_counts
    )
    train_df = remittances.filter("split = 'train'")
    # Count distinct payers per partner so that one high-volume payer does not dominate.
    partner_counts = _count_labels(
        train_df.select(*_ROUTE_KEYS, "split", "actual").distinct(),
        ["partner"],
        "partner",
    )
    with_counts = lookup(
        remittances.join(F.broadcast(shape_counts), _SHAPE_KEYS),
        partner_counts,
        "partner",
    )
    with_counts = lookup(
        with_counts, _count_labels(train_df, _ROUTE_KEYS, "route"), _ROUTE_KEYS
    )
    predictions = with_counts.withColumn("best", _most_likely_purpose())
    return predictions.select(
        "trans_id", "split", "actual", "best.predicted", "best.confidence"
    )


def _count_labels(df: DataFrame, group_cols: Sequence[str], level: str) -> DataFrame:
    label = F.expr("if(split = 'train', actual, NULL)")
    return df.groupBy(*group_cols).agg(
        *(F.count_if(label == code).alias(f"{level}_{code}") for code in PURPOSES)
    )


def _most_likely_purpose() -> Column:
    """Return a struct of the highest probability (``confidence``) and its purpose (``predicted``)."""
    probs = dict.fromkeys(PURPOSES, F.lit(1 / len(PURPOSES)))
    for level in _LEVELS:
        counts = {code: F.zeroifnull(f"{level}_{code}") for code in PURPOSES}
        smoothed_total = sum(counts.values(), F.lit(PRIOR_WEIGHT))
        probs = {
            code: (counts[code] + PRIOR_WEIGHT * probs[code]) / smoothed_total
            for code in PURPOSES
        }
    candidates = (
        F.struct(prob.alias("confidence"), F.lit(code).alias("predicted"))
        for code, prob in probs.items()
    )
    return F.greatest(*candidates)
