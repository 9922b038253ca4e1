"""Test column functions against brute-force references. All inputs, including birth numbers, are synthetic."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations, product
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ledgerhouse.functions.birth_numbers import birth_date, birth_sex
from ledgerhouse.functions.codes import LoanStatus, Purpose, code_or_unknown, recode
from ledgerhouse.functions.dates import DateRule, age_in_years, legacy_date, loose_date
from ledgerhouse.functions.delimited import (
    field_text,
    parse_field,
    parse_header,
    split_fields,
)
from ledgerhouse.functions.money import MAX_AMOUNT, exact_sum, round_sum, to_cents
from tests.comparing import sorted_rows

CENTURY_DAYS = [date(1900, 1, 1) + timedelta(days) for days in range(36_524)]
SHORT_LINES = [
    "".join(characters)
    for size in range(9)
    for characters in product('a;"', repeat=size)
]


@pytest.fixture
def evaluate(frame):
    """Return a helper that applies a column function to values and collects the results in input order."""

    def run(function, values, data_type="string"):
        df = frame(f"place int, value {data_type}", enumerate(values))
        return [
            result
            for _, result in sorted_rows(df.select("place", function(F.col("value"))))
        ]

    return run


@pytest.fixture
def six_digits(spark):
    return spark.range(1_000_000).select(
        F.lpad(F.col("id").cast("string"), 6, "0").alias("text")
    )


def test_legacy_date_accepts_exactly_the_valid_calendar_dates(six_digits):
    parsed_df = six_digits.withColumn("day", legacy_date("text")).dropna()
    assert sorted_rows(parsed_df) == [(f"{day:%y%m%d}", day) for day in CENTURY_DAYS]


def test_legacy_date_accepts_time_suffix_and_rejects_malformed_input(evaluate):
    valid = ["930107 00:00:00", "930107 23:59:59"]
    invalid = [
        None,
        "",
        "9301",
        " 30107",
        "+30107",
        "-30107",
        "93010 ",
        "9301.7",
        "930107 ",
        "930107\n",
        "9301077",
    ]
    invalid += [
        "٩٣٠١٠٧",
        "9301é",
        "930107 24:00:00",
        "930107 1:00:00",
        "930107T00:00:00",
        "930107 00:00:00\n",
    ]
    assert evaluate(legacy_date, valid + invalid) == [date(1993, 1, 7)] * len(valid) + [
        None
    ] * len(invalid)


def test_legacy_date_century_is_configurable(evaluate):
    assert evaluate(lambda text: legacy_date(text, century=20), ["000229"]) == [
        date(2000, 2, 29)
    ]


def test_strict_date_parsing_raises_on_invalid_input_but_allows_null(evaluate):
    assert evaluate(lambda text: legacy_date(text, strict=True), [None, "700101"]) == [
        None,
        date(1970, 1, 1),
    ]
    with pytest.raises(SparkRuntimeException, match="Invalid date: 951301"):
        evaluate(lambda text: legacy_date(text, strict=True), ["951301"])


def test_loose_date_detects_and_parses_formats(evaluate):
    day = date(1996, 4, 7)
    cases = {
        "960407": ("compact", day),
        " 19960407 ": ("compact", day),
        "960407T8:30": ("compact", day),
        "960407083000": ("compact_with_time", day),
        "96-04-07": ("separated", day),
        "1996/4/7 08:30:00.5Z": ("separated", day),
        "96.apr.07": ("separated", day),
        "96  April 7": ("separated", day),
        "96Apr07 08:30": ("named_month", day),
        "7.4.96": ("day_first", day),
        "07 apr 1996": ("day_first", day),
        "07.04.25": ("separated", date(1907, 4, 25)),
        "96/4 06:12:26": ("separated_month", date(1996, 4, 1)),
        "9604": ("compact_month", date(1996, 4, 1)),
        "96-4": ("separated_month", date(1996, 4, 1)),
        "96": ("year", date(1996, 1, 1)),
        "96-02-30": ("separated", None),
        "96-xyz-07": ("separated", None),
    }
    assert [tuple(parsed.values()) for parsed in evaluate(loose_date, cases)] == list(
        cases.values()
    )
    assert all(
        evaluate(
            lambda text: loose_date(text).isNull(),
            [None, "", "n/a", "00000101", "960407 25:00"],
        )
    )


def test_birth_numbers_encode_each_date_once_per_sex(six_digits):
    parsed_df = six_digits.select(
        "text", birth_sex("text"), birth_date("text").alias("day")
    ).filter("day IS NOT NULL")
    men = [(f"{day:%y%m%d}", "M", day) for day in CENTURY_DAYS]
    women = [(f"{day:%y}{day.month + 50}{day:%d}", "F", day) for day in CENTURY_DAYS]
    assert sorted_rows(parsed_df) == sorted(men + women)


def test_birth_sex_does_not_require_valid_birth_date(evaluate):
    birth_numbers = ["8253071234", "615017", "005229", "xx51", "00+9", "825", None]
    assert evaluate(birth_sex, birth_numbers) == ["F", "M", "F", "F", "M", "M", "M"]
    assert evaluate(birth_date, birth_numbers) == [date(1982, 3, 7)] + [None] * 6


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(evaluate):
    days = [date(1997, 2, 28), date(1997, 3, 1), date(1996, 2, 29), date(1971, 1, 1)]
    assert evaluate(
        lambda day: age_in_years(F.lit(date(1972, 2, 29)), day), days, "date"
    ) == [24, 25, 24, -2]


def test_codes_match_exactly(evaluate):
    codes = ["DUCHOD", "duchod", "DUCHOD ", "", None]
    assert evaluate(lambda code: recode(code, Purpose.labels(), ""), codes) == [
        "old\xadage pension",
        "",
        "",
        "",
        "",
    ]
    assert evaluate(lambda code: recode(code, LoanStatus.labels()), ["a", None]) == [
        None,
        None,
    ]
    assert evaluate(
        lambda code: code_or_unknown(code, LoanStatus), ["A", "a", None]
    ) == ["A", "unknown", "unknown"]


def round_to_cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_to_cents_rounds_decimal_value_half_away_from_zero(evaluate):
    rng = Random(1)
    amounts = [
        Decimal(rng.randrange(-(10**digits), 10**digits)) / 1000
        for digits in range(2, 15)
        for _ in range(200)
    ]
    assert evaluate(to_cents, map(float, amounts), "double") == [
        int(round_to_cents(amount) * 100) for amount in amounts
    ]


def test_exact_sum_is_rounded_once_after_aggregation(frame):
    rng = Random(2)
    groups = [
        [Decimal(rng.randrange(-9999, 9999)) / 1000 for _ in range(5)]
        for _ in range(300)
    ]
    rows = [
        (key, float(amount)) for key, group in enumerate(groups) for amount in group
    ]
    totals_df = (
        frame("id int, amount double", rows)
        .groupBy("id")
        .agg(exact_sum("amount").alias("total"))
    )
    expected = [
        (key, float(round_to_cents(sum(group))), float(round_to_cents(3 * sum(group))))
        for key, group in enumerate(groups)
    ]
    assert (
        sorted_rows(
            totals_df.select("id", round_sum("total"), round_sum("total", F.lit(3)))
        )
        == expected
    )


def test_exact_sum_handles_extreme_amounts_and_all_null_groups(frame):
    df = frame(
        "id int, amount double",
        [(1, 1e300), (1, 1.0), (2, None), (3, 2e12 + 0.25), (3, 0.01), (3, None)],
    )
    totals_df = df.groupBy("id").agg(round_sum(exact_sum("amount")))
    assert sorted_rows(totals_df) == [(1, 1e300), (2, None), (3, 2_000_000_000_000.26)]


def test_exact_sum_of_large_amounts_is_order_independent(frame):
    rows = [
        (key, amount)
        for key, group in enumerate(permutations([1e17, 0.01, -1e17, 3e12]))
        for amount in group
    ]
    totals_df = (
        frame("id int, amount double", rows)
        .coalesce(1)
        .groupBy("id")
        .agg(round_sum(exact_sum("amount")))
    )
    assert {total for _, total in sorted_rows(totals_df)} == {3_000_000_000_000.01}


def test_to_cents_clamps_to_max_amount(evaluate):
    limit = int(MAX_AMOUNT) * 100
    assert evaluate(to_cents, [1e17, -1e300, float("inf"), None], "double") == [
        10**19,
        -limit,
        limit,
        None,
    ]


def test_date_rule_configures_staging_date_parsing(evaluate):
    inputs = ["960412", "96-Apr-2", "2096-04-02", None]
    assert evaluate(DateRule().read, inputs) == [date(1996, 4, 12), None, None, None]
    assert evaluate(DateRule("loose").read, inputs) == [
        date(1996, 4, 12),
        date(1996, 4, 2),
        None,
        None,
    ]
    assert evaluate(DateRule("loose", 20).read, inputs) == [
        date(2096, 4, 12),
        date(2096, 4, 2),
        date(2096, 4, 2),
        None,
    ]
    with pytest.raises(Exception, match="Invalid date: 96-Apr-2"):
        evaluate(DateRule("strict").read, inputs[:2])


def split_by_hand(line: str) -> list[str] | None:
    fields = [""]
    for character in line:
        if character == ";" and fields[-1].count('"') % 2 == 0:
            fields.append("")
        else:
            fields[-1] += character
    values = [
        field[1:-1].replace('""', '"') if '"' in field else field for field in fields
    ]
    pairs = zip(fields, values, strict=True)
    is_valid = all(
        '"' not in field or field == '"' + value.replace('"', '""') + '"'
        for field, value in pairs
    )
    return values if is_valid else None


def test_split_fields_matches_reference_parser_on_all_short_lines(evaluate):
    def extract_values(line):
        return F.transform(
            split_fields(line), lambda field: F.coalesce(field_text(field), F.lit(""))
        )

    assert evaluate(extract_values, SHORT_LINES) == list(
        map(split_by_hand, SHORT_LINES)
    )


def test_parse_header_matches_reference_parser_and_rejects_duplicate_names():
    for line in SHORT_LINES:
        names = split_by_hand(line)
        has_duplicates = names and any(name and names.count(name) > 1 for name in names)
        assert parse_header(line) == (None if has_duplicates else names)


def test_very_long_lines_do_not_overflow_the_stack(evaluate):
    lines = ['"' + 'a"";' * 200_000 + '";b', "a;" * 200_000, '"' + "a" * 1_000_000]
    assert evaluate(lambda line: F.array_size(split_fields(line)), lines) == [
        2,
        200_001,
        None,
    ]


def test_numeric_fields_are_parsed_strictly(evaluate):
    invalid = [
        "",
        "?",
        " 1",
        "1 ",
        "1\n",
        "+1",
        "1e3",
        "12,50",
        "1.",
        ".5",
        "NaN",
        "Infinity",
        "١",
        "1d",
    ]
    nulls = [None] * len(invalid)
    integers = [
        "007",
        "0" * 30 + "1",
        str(2**63 - 1),
        str(2**63),
        "-1",
        "1.0",
        *invalid,
    ]
    assert evaluate(lambda field: parse_field(field, "bigint"), integers) == [
        7,
        1,
        2**63 - 1,
        None,
        None,
        None,
        *nulls,
    ]
    assert evaluate(
        lambda field: parse_field(field, "double"), ["-012.50", "3", *invalid]
    ) == [-12.5, 3.0, *nulls]
