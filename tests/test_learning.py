"""Test ML models for correct output rows, holdout accuracy and absence of data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerhouse.learning.anomalies import compute_anomaly_scores
from ledgerhouse.learning.outflow import forecast_outflow
from ledgerhouse.learning.propensity import (
    predict_card_uptake,
    fit_and_score,
    predict_loan_default,
)
from ledgerhouse.learning.purposes import predict_purposes
from ledgerhouse.models.ledger import Ledger
from ledgerhouse.plain_sql import statement
from ledgerhouse.sources.schemas import BY_TABLE
from ledgerhouse.sources.warehouse import RawTables
from tests.comparing import (
    assert_tables_equal,
    query_expected_result,
    parametrize_jobs,
    sorted_rows,
)

DATASETS = ("large", "awkward", "empty")


@pytest.fixture
def altered(spark, data_dirs, data):
    """Return a factory that builds a ledger with columns of one raw table replaced by SQL expressions."""

    def build_ledger(table, **columns):
        raw = RawTables.open(spark, data_dirs[data])
        overrides = {name: F.expr(expr) for name, expr in columns.items()}
        return Ledger(
            RawTables(
                lambda name: raw.loads(name).withColumns(
                    overrides if name == table else {}
                )
            )
        )

    return build_ledger


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    assert min(positives, negatives) >= 50
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_same_scores(actual, expected, columns):
    actual_scores, expected_scores = (
        {row[:-1]: row[-1] for row in sorted_rows(table.select(columns))}
        for table in (actual, expected)
    )
    assert actual_scores == pytest.approx(expected_scores, abs=2e-6)


@parametrize_jobs("loan_default_model", on=["awkward"])
def test_holdout_loan_statuses_do_not_leak_into_scores(result, altered):
    ledger = altered(
        "src_loans",
        status="if(date >= '97', translate(status, 'ABCD', 'BADC'), status)",
    )
    assert_same_scores(predict_loan_default(ledger), result, ["loan_id", "score"])


@parametrize_jobs("card_uptake_model", on=DATASETS)
def test_accounts_that_get_a_card_score_higher(result, duck, data):
    cards_sql = f"SELECT account_id, day FROM ({statement('current_cards')}) JOIN ({statement('current_dispositions')})"
    query = f"""SELECT cutoff, account_id, coalesce(bool_or(card.day < cutoff + INTERVAL 1 YEAR), false) AS got_card
                FROM plain LEFT JOIN ({cards_sql} USING (disp_id)) AS card USING (account_id)
                JOIN unnest([DATE '1996-10-01', DATE '1997-10-01']) AS cutoffs (cutoff) ON plain.day < cutoff
                GROUP BY cutoff, account_id HAVING count(*) FILTER (card.day < cutoff) = 0"""
    assert_tables_equal(
        result.drop_columns("score"),
        query_expected_result(duck, "current_accounts", query),
    )
    accounts = result.to_pandas()
    assert accounts.score.between(0, 1).all()
    if data == "large":
        held_out = accounts[accounts.cutoff == date(1997, 10, 1)]
        assert compute_roc_auc(held_out.score, held_out.got_card) >= 0.65


@parametrize_jobs("card_uptake_model", on=["sample"])
def test_cards_issued_after_cutoff_do_not_leak_into_scores(result, altered):
    ledger = altered("src_cards", issued="if(issued >= '971001', NULL, issued)")
    assert_same_scores(
        predict_card_uptake(ledger), result, ["cutoff", "account_id", "score"]
    )


def test_single_class_training_data_falls_back_to_smoothed_base_rate(frame):
    examples_df = frame(
        "id int, size double, bad boolean",
        [(1, 1.0, False), (2, None, False), (3, 3.0, True)],
    )
    scores_df = fit_and_score(
        examples_df, ["id", "bad"], {"feature": "size"}, "bad", F.col("id") < 3
    )
    assert [row[-1] for row in sorted_rows(scores_df)] == [0.25] * 3


@parametrize_jobs("payment_purpose_model", on=["awkward"])
def test_holdout_purposes_do_not_leak_into_predictions(result, altered):
    ledger = altered("src_transactions", k_symbol="if(date >= '98', 'UVER', k_symbol)")
    assert_same_scores(
        predict_purposes(ledger.transactions),
        result,
        ["trans_id", "predicted", "confidence"],
    )


@parametrize_jobs("monthly_outflow_forecast", on=["sample"])
def test_target_month_amounts_do_not_leak_into_forecast(result, altered):
    month = f"{result['month'][0].as_py():%y%m}"
    ledger = altered(
        "src_transactions",
        amount=f"if(startswith(date, '{month}'), amount * 7, amount)",
    )
    assert_same_scores(
        forecast_outflow(ledger.transactions), result, ["account_id", "forecast"]
    )


def test_injected_anomalies_score_highest_with_expected_reasons(frame):
    def make_remittance(trans_id, day, amount=500.0, partner="1"):
        return (
            trans_id,
            "7",
            day,
            "VYDAJ",
            "PREVOD NA UCET",
            amount,
            0.0,
            None,
            "AB",
            partner,
            date(1999, 1, 1),
            trans_id,
        )

    rows = [
        make_remittance(month, f"{93 + month // 12}{month % 12 + 1:02d}05")
        for month in range(60)
    ]
    rows += [
        make_remittance(100, "970105", amount=90_000.0),
        make_remittance(101, "970125"),
        make_remittance(102, "970105", 500, "2"),
    ]
    ledger = Ledger(RawTables(lambda table: frame(BY_TABLE[table].schema, rows)))
    top_df = (
        compute_anomaly_scores(ledger.transactions)
        .orderBy(F.desc("anomaly_score"))
        .limit(3)
    )
    assert sorted_rows(top_df.select("trans_id", "main_reason")) == [
        (100, "amount"),
        (101, "timing"),
        (102, "partner"),
    ]


@parametrize_jobs("fraud_screening_model", on=["large"])
def test_reported_payments_score_higher_in_holdout_set(result):
    payments = result.to_pandas()
    held_out = payments[payments.held_out]
    assert payments.trans_id.is_unique and payments.score.between(0, 1).all()
    assert compute_roc_auc(held_out.score, held_out.reported) >= 0.85
