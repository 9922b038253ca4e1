"""Propensity models for loan default and card uptake. Both use point-in-time features to avoid leakage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.codes import Operation, Purpose
from ledgerhouse.functions.columns import alias_columns, sum_or_zero, sums
from ledgerhouse.functions.dates import age_in_years
from ledgerhouse.functions.money import from_cents
from ledgerhouse.learning.scaling import standardize_features
from ledgerhouse.models.ledger import Ledger, postings
from ledgerhouse.operators.joins import aggregate_days_around_anchors, lookup
from ledgerhouse.sources.scratch import materialize

HISTORY_DAYS = 365
REGULARIZATION = 0.05

_DAYS_PER_MONTH = 365.25 / 12

# Amounts are scaled to thousands and asinh-transformed, which compresses large values and preserves the sign.
LOAN_FEATURES = {
    "loan_size": "asinh(amount / 1000)",
    "burden": "asinh(payments / 100) - asinh(monthly_credits / 100)",
    "cover": "asinh(try_divide(mean_balance, payments))",
    "low_point": "asinh(lowest_balance / 1000)",
    "overdrawn": "overdrawn_share",
    "sanctioned": "int(sanctions > 0)",
    "owner_age": "age",
    "unemployment": "unemployment_rate_95",
}
CARD_FEATURES = {
    "income": "asinh(monthly_credits / 1000)",
    "savings": "asinh(mean_balance / 1000)",
    "cash_use": "asinh(monthly_cash / 1000)",
    "overdrawn": "overdrawn_share",
    "pensioner": "int(pensions > 0)",
    "owner_age": "age",
    "senior": "int(age > 60)",
    "tenure": "ln(datediff(cutoff, date_created))",
}


def predict_loan_default(
    ledger: Ledger, test_from: date = date(1997, 1, 1), history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Predict each loan's probability of default (status B or D), training on loans granted before ``test_from``."""
    loans = ledger.loans.filter("has_status AND date_granted IS NOT NULL")
    borrowers = ledger.owners.join(ledger.districts, "district_id", "left")
    split = F.when(F.col("date_granted") < test_from, "train").otherwise("test")
    samples = _with_account_features(
        loans.withColumn("split", split),
        "date_granted",
        ledger,
        borrowers,
        history_days,
    )
    return fit_and_score(
        samples,
        ["loan_id", "split", "is_bad"],
        LOAN_FEATURES,
        "is_bad",
        F.col("split") == "train",
    )


def predict_card_uptake(
    ledger: Ledger,
    train_cutoff: date = date(1996, 10, 1),
    test_cutoff: date = date(1997, 10, 1),
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Predict the probability that an account without a card at a cutoff gets one within a year.

    The model is trained only on the samples at ``train_cutoff``.
    """
    cards = lookup(ledger.cards, ledger.dispositions, "disposition_id")
    first_cards = cards.groupBy("account_id").agg(
        F.min("date_of_issue").alias("first_card")
    )
    candidates = materialize(
        ledger.accounts.select("account_id", "date_created")
        .join(first_cards, "account_id", "left")
        .withColumn("cutoff", F.explode(F.lit([train_cutoff, test_cutoff])))
        .filter(
            "date_created < cutoff AND (first_card IS NULL OR first_card >= cutoff)"
        )
        .selectExpr(
            "*", "coalesce(first_card < add_months(cutoff, 12), false) AS got_card"
        )
    )
    samples = _with_account_features(
        candidates, "cutoff", ledger, ledger.owners, history_days
    )
    is_training = F.col("cutoff") == train_cutoff
    return fit_and_score(
        samples,
        ["cutoff", "account_id", "got_card"],
        CARD_FEATURES,
        "got_card",
        is_training,
    )


def fit_and_score(
    samples: DataFrame,
    output_cols: Sequence[str],
    features: Mapping[str, str],
    label_col: str,
    is_training: Column,
    regularization: float = REGULARIZATION,
) -> DataFrame:
    """Fit a logistic regression on the training rows and return ``output_cols`` and a ``score`` for every row.

    ``features`` are SQL expressions; non-finite values are treated as missing. If the training rows lack either
    class, or all features are constant, no model is fitted and every score is the Laplace-smoothed positive rate.
    """
    feature_exprs = {name: F.expr(feature) for name, feature in features.items()}
    finite_exprs = {
        name: F.when(F.abs(value) < float("inf"), value)
        for name, value in feature_exprs.items()
    }
    features_df = materialize(
        samples.select(*output_cols, *alias_columns(finite_exprs))
    )
    train_count, positive_count = (
        features_df.filter(is_training).agg(F.count("*"), F.count_if(label_col)).first()
    )
    feature_vector = standardize_features(
        features_df.filter(is_training), list(features)
    )
    if feature_vector is None or not 0 < positive_count < train_count:
        return features_df.select(
            *output_cols, F.lit((positive_count + 1) / (train_count + 2)).alias("score")
        )

    labelled_df = features_df.withColumns(
        {"features": feature_vector, "label": F.col(label_col).cast("double")}
    )
    # With few features the IRLS solver needs only a few passes over the data, where gradient descent needs dozens.
    regression = GeneralizedLinearRegression(family="binomial", regParam=regularization)
    scored = regression.fit(labelled_df.filter(is_training)).transform(labelled_df)
    # Round to mask floating-point noise from nondeterministic summation order.
    return scored.select(*output_cols, F.round("prediction", 6).alias("score"))


def _with_account_features(
    samples: DataFrame,
    date_col: str,
    ledger: Ledger,
    owners: DataFrame,
    history_days: int,
) -> DataFrame:
    """Add the owner's age as of ``date_col`` and account aggregates over the preceding ``history_days`` days."""
    agg_exprs = {
        "credits": sum_or_zero("cents", where="is_credit"),
        "cash": sum_or_zero(
            "cents", where=F.col("operation") == Operation.CASH_WITHDRAWAL
        ),
        "balances": F.count("balance"),
        "balance_total": F.sum("balance_cents"),
        "lowest": F.min("balance"),
        "overdrafts": F.count_if(F.col("balance") < 0),
        "sanctions": F.count_if(F.col("k_symbol") == Purpose.SANCTION),
        "pensions": F.count_if(F.col("k_symbol") == Purpose.PENSION),
    }
    postings_df = postings(ledger.transactions)
    lookback = range(-history_days, 0)
    daily_totals = aggregate_days_around_anchors(
        postings_df,
        "transaction_date",
        samples,
        date_col,
        key="account_id",
        span=lookback,
        totals=alias_columns(agg_exprs),
    )
    history_months = F.greatest(-F.min("days_apart") / _DAYS_PER_MONTH, F.lit(1))
    account_features = daily_totals.groupBy("account_id", date_col).agg(
        (from_cents(F.sum("credits")) / history_months).alias("monthly_credits"),
        (from_cents(F.sum("cash")) / history_months).alias("monthly_cash"),
        F.try_divide(from_cents(F.sum("balance_total")), F.sum("balances")).alias(
            "mean_balance"
        ),
        F.min("lowest").alias("lowest_balance"),
        F.try_divide(F.sum("overdrafts"), F.sum("balances")).alias("overdrawn_share"),
        *sums("sanctions", "pensions"),
    )
    with_owner = lookup(samples, account_features, ["account_id", date_col]).join(
        owners, "account_id", "left"
    )
    return with_owner.withColumn("age", age_in_years("date_of_birth", date_col))
