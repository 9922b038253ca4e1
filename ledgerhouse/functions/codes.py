"""Source system codes and their reporting labels."""

from __future__ import annotations

from collections.abc import Mapping
from enum import StrEnum
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import ColumnOrName, as_column

UNKNOWN = "unknown"

# The two roles that a client can have on an account.
OWNER = "OWNER"
DISPONENT = "DISPONENT"


class Code(StrEnum):
    """Base enum for source codes. Each member equals its code and has a reporting ``label``."""

    label: str

    def __new__(cls, code: str, label: str) -> Self:
        member = str.__new__(cls, code)
        member._value_ = code
        member.label = label
        return member

    @classmethod
    def labels(cls) -> dict[str, str]:
        """Return the mapping from code to label."""
        return {member.value: member.label for member in cls}


# Source codes with their published labels. Consumers filter on the labels, so their spelling must not change.


class StatementFrequency(Code):
    """How often account statements are issued."""

    MONTHLY = "POPLATEK MESICNE", "monthly issuance"
    WEEKLY = "POPLATEK TYDNE", "weekly issuance"
    PER_TRANSACTION = "POPLATEK PO OBRATU", "issuance after transaction"


class TransactionType(Code):
    """Direction of a transaction: credit or withdrawal."""

    CREDIT = "PRIJEM", "credit"
    WITHDRAWAL = "VYDAJ", "withdrawal"


class Operation(Code):
    """Payment method of a transaction."""

    CARD_WITHDRAWAL = "VYBER KARTOU", "credit card withdrawal"
    CASH_DEPOSIT = "VKLAD", "credit in cash"
    COLLECTION = "PREVOD Z UCTU", "collection from another bank"
    CASH_WITHDRAWAL = "VYBER", "withdrawal in cash"
    REMITTANCE = "PREVOD NA UCET", "remittance to another bank"


class Purpose(Code):
    """Purpose of a transaction or standing order, stored in the ``k_symbol`` column."""

    INSURANCE = "POJISTNE", "insurance payment"
    STATEMENT_FEE = "SLUZBY", "payment for statement"
    INTEREST = "UROK", "interest credited"
    SANCTION = "SANKC. UROK", "sanction interest if negative balance"
    HOUSEHOLD = "SIPO", "household"
    PENSION = "DUCHOD", "old\N{SOFT HYPHEN}age pension"
    LOAN_PAYMENT = "UVER", "loan payment"


class LoanStatus(Code):
    """Repayment status of a loan."""

    REPAID = "A", "contract finished, no problems"
    UNPAID = "B", "contract finished, loan not payed"
    RUNNING = "C", "running contract, OK so far"
    IN_DEBT = "D", "running contract, client in debt"


BAD_LOAN_STATUSES = (LoanStatus.UNPAID, LoanStatus.IN_DEBT)
RUNNING_LOAN_STATUSES = (LoanStatus.RUNNING, LoanStatus.IN_DEBT)


def recode(
    column: ColumnOrName, labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Map codes to labels by exact match, returning ``default`` for null and unmapped codes."""
    label_map = F.create_map(*(F.lit(text) for pair in labels.items() for text in pair))
    return F.coalesce(F.try_element_at(label_map, as_column(column)), F.lit(default))


def code_or_unknown(column: ColumnOrName, codes: type[Code]) -> Column:
    """Return the code if it is a member of ``codes``, otherwise ``unknown``."""
    code = as_column(column)
    return F.when(code.isin(*codes), code).otherwise(UNKNOWN)
