"""Parse the source system's date strings, which use two-digit years."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import ColumnOrName, as_column

CENTURY = 19
MIN_DATE = date(CENTURY * 100, 1, 1)
MAX_DATE = date(CENTURY * 100 + 99, 12, 31)

# Session config keys read by ``DateRule``.
DATES_SETTING = "spark.ledgerhouse.dates"
CENTURY_SETTING = "spark.ledgerhouse.century"
DATE_MODES = ("exact", "loose", "strict")

_DATETIME_PATTERN = r"^[0-9]{6} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

_MONTH_NAMES = "JANUARY FEBRUARY MARCH APRIL MAY JUNE JULY AUGUST SEPTEMBER OCTOBER NOVEMBER DECEMBER".split()
_YEAR = "((?:19|20)?[0-9]{2})"
# A year that cannot be mistaken for a day of the month. Only dates ending in such a year are parsed day-first.
_UNAMBIGUOUS_YEAR = "((?:19|20)[0-9]{2}|3[2-9]|[4-9][0-9])"
_MONTH = "([0-9]{1,2}|[A-Z]{3,9})"
_SEPARATOR = "[-/. ]+"
_OPTIONAL_TIME = (
    r"(?:[ T]+(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?Z?)?"
)

# Patterns are tried in order. Each captures year, month and day, or the reverse; an empty month or day defaults to 1.
LOOSE_DATE_PATTERNS = {
    "compact": _YEAR + "([0-9]{2})([0-9]{2})" + _OPTIONAL_TIME,
    "compact_with_time": _YEAR
    + "([0-9]{2})([0-9]{2})T?(?:[01][0-9]|2[0-3])(?:[0-5][0-9]){2}",
    "day_first": "([0-9]{1,2})"
    + _SEPARATOR
    + _MONTH
    + _SEPARATOR
    + _UNAMBIGUOUS_YEAR
    + _OPTIONAL_TIME,
    "separated": _YEAR
    + _SEPARATOR
    + _MONTH
    + _SEPARATOR
    + "([0-9]{1,2})"
    + _OPTIONAL_TIME,
    "named_month": _YEAR + "([A-Z]{3,9})([0-9]{1,2})" + _OPTIONAL_TIME,
    "compact_month": "([0-9]{2})([0-9]{2})()" + _OPTIONAL_TIME,
    "separated_month": _YEAR + _SEPARATOR + _MONTH + "()" + _OPTIONAL_TIME,
    "year": "([0-9]{2})()()",
}


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts. Invalid dates return null, whereas ``make_date`` would fail the job."""
    month_start = F.add_months(F.lit(MIN_DATE), (year - MIN_DATE.year) * 12 + month - 1)
    candidate_date = F.date_add(month_start, day - 1)
    return F.when(month.between(1, 12) & (F.day(candidate_date) == day), candidate_date)


def parse_date_parts(
    text: Column, century: int = CENTURY
) -> tuple[Column, Column, Column]:
    """Split up to six characters into year, month and day. Without six ASCII digits, the month is null or below 1."""
    # The leading 1 stops the cast from accepting a sign or padding, and makes the result negative for shorter input.
    digits = F.concat(F.lit("1"), text).try_cast("int") - 1_000_000
    return (
        (digits / 10_000).cast("int") + century * 100,
        (digits / 100).cast("int") % 100,
        digits % 100,
    )


def legacy_date(
    column: ColumnOrName, century: int = CENTURY, strict: bool = False
) -> Column:
    """Parse a ``YYMMDD`` or ``YYMMDD hh:mm:ss`` string as a date.

    Other formats and invalid dates or times return null, or fail the job if ``strict`` is set.
    """
    text = as_column(column)
    # Apply the condition to the input: Spark would skip subexpression elimination inside a conditional branch.
    date_text = F.when(F.octet_length(text) == 6, text).when(
        text.rlike(_DATETIME_PATTERN), text.substr(1, 6)
    )
    parsed = date_from_parts(*parse_date_parts(date_text, century))
    if strict:
        return F.coalesce(
            parsed,
            F.when(
                text.isNotNull(), F.raise_error(F.concat(F.lit("Invalid date: "), text))
            ),
        )
    return parsed


def loose_date(column: ColumnOrName, century: int = CENTURY) -> Column:
    """Parse a date using ``LOOSE_DATE_PATTERNS`` into a struct of the format name (``form``) and date (``day``).

    Padding and case are ignored, and two-digit years are prefixed with ``century``. The struct is null if no
    pattern matches; only ``day`` is null if a pattern matches but the date is invalid.
    """
    text = F.upper(F.trim(column))
    month_names = F.lit(
        [spelling for name in _MONTH_NAMES for spelling in (name[:3], name)]
    )
    default = F.lit(1)
    candidates = []
    for format_name, regex in LOOSE_DATE_PATTERNS.items():
        pattern = rf"^{regex}\z"
        groups = (3, 2, 1) if format_name == "day_first" else (1, 2, 3)
        year, month, day = (F.regexp_extract(text, pattern, group) for group in groups)
        month_from_name = F.when(
            F.length(month) >= 3,
            F.ceil(F.array_position(month_names, month) / 2).cast("int"),
        )
        parsed = date_from_parts(
            F.lpad(year, 4, str(century)).try_cast("int"),
            F.coalesce(month_from_name, month.try_cast("int"), default),
            F.coalesce(day.try_cast("int"), default),
        )
        candidates.append(
            F.when(
                text.rlike(pattern),
                F.struct(F.lit(format_name).alias("form"), parsed.alias("day")),
            )
        )
    return F.coalesce(*candidates)


@dataclass(frozen=True)
class DateRule:
    """Date parsing configuration for the staging views.

    ``exact`` accepts the ``legacy_date`` formats and returns null otherwise, ``loose`` adds ``LOOSE_DATE_PATTERNS``,
    and ``strict`` fails the job on any string that ``exact`` cannot parse. Parsed dates always fall within ``century``.
    """

    mode: str = DATE_MODES[0]
    century: int = CENTURY

    def __post_init__(self) -> None:
        if self.mode not in DATE_MODES:
            raise ValueError(
                f"Dates are read in one of the modes {', '.join(DATE_MODES)}, not {self.mode}"
            )

    @classmethod
    def of(cls, spark: SparkSession) -> DateRule:
        """Create a rule from the session config."""
        return cls(
            spark.conf.get(DATES_SETTING, cls.mode),
            int(spark.conf.get(CENTURY_SETTING, str(cls.century))),
        )

    def read(self, column: ColumnOrName) -> Column:
        """Parse a string column as a date using the configured mode and century."""
        parsed = legacy_date(column, self.century, strict=self.mode == "strict")
        if self.mode != "loose":
            return parsed
        candidates = F.array(loose_date(column, self.century)["day"])
        return F.coalesce(
            parsed,
            F.get(
                F.filter(
                    candidates, lambda dt: F.floor(F.year(dt) / 100) == self.century
                ),
                0,
            ),
        )


def calendar_months_between(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def age_in_years(birth_date: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return the age in completed years as of a date. A 29 February birthday falls on 1 March in non-leap years."""
    is_before_birthday = F.month(as_of_date) * 100 + F.day(as_of_date) < F.month(
        birth_date
    ) * 100 + F.day(birth_date)
    return F.year(as_of_date) - F.year(birth_date) - is_before_birthday.cast("int")
