"""Parse birth numbers: ``YYMMDD``, with 50 added to the month for women. Trailing characters are ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import ColumnOrName, as_column
from ledgerhouse.functions.dates import CENTURY, date_from_parts, parse_date_parts

WOMEN_MONTH_OFFSET = 50


def birth_sex(column: ColumnOrName) -> Column:
    """Return ``F`` if the month is above 50, otherwise ``M``, including when the month cannot be parsed."""
    month = as_column(column).substr(3, 2).try_cast("int")
    return F.when(month > WOMEN_MONTH_OFFSET, "F").otherwise("M")


def birth_date(column: ColumnOrName, century: int = CENTURY) -> Column:
    """Return the date of birth, or null if the first six characters are not digits encoding a valid date."""
    year, month, day = parse_date_parts(as_column(column).substr(1, 6), century)
    return date_from_parts(year, month % WOMEN_MONTH_OFFSET, day)
