"""Parse semicolon-delimited lines.

A field is either unquoted and free of quotes, or fully enclosed in double quotes with inner quotes doubled.
Spark's CSV reader silently repairs malformed quoting and short lines, which would exclude them from the
malformed-record threshold, so lines are validated and split with regular expressions. Possessive quantifiers
keep matching linear and avoid stack overflows on long fields.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ANY_FIELD = r'"(?:[^"]++|"")*+"|[^";]*+'
# The common case: a field with no embedded delimiters or quotes.
_PLAIN_FIELD = r'"[^";]*+"|[^";]*+'

# Captures the value of each field in a correctly quoted line, with inner quotes still escaped.
_FIELD_TEXT = r'\G"?((?<=")(?:[^"]++|"")*+|[^";]*+)"?;'

# Valid numeric formats. Casts alone would also accept padding, signs, exponents and NaN.
NUMBER_PATTERNS = {"bigint": r"^[0-9]++\z", "double": r"^-?[0-9]++(?:\.[0-9]++)?\z"}


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their outer quotes, or return null if the quoting is malformed.

    Lines with only plain fields use a fast path at half the cost. Use ``field_text`` to unescape the fields.
    """
    plain = F.split(F.replace(line, F.lit('"')), ";")
    quoted = F.regexp_extract_all(F.concat(line, F.lit(";")), F.lit(_FIELD_TEXT), 1)
    return F.when(_all_fields_match(line, _PLAIN_FIELD), plain).when(
        _all_fields_match(line, _ANY_FIELD), quoted
    )


def field_text(field: Column) -> Column:
    """Unescape the doubled quotes in a split field, or return null if it is empty."""
    return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))


def parse_field(field: Column, data_type: str) -> Column:
    """Parse a split field as ``string``, ``bigint`` or ``double``. Empty fields and invalid numbers return null."""
    if data_type not in NUMBER_PATTERNS:
        return field_text(field)
    return F.when(field.rlike(NUMBER_PATTERNS[data_type]), field.try_cast(data_type))


def parse_header(line: str) -> list[str] | None:
    """Return the column names in a header line, or ``None`` if it has malformed quoting or duplicate names."""
    fields = re.findall(f"({_ANY_FIELD});", line + ";")
    if ";".join(fields) != line:
        return None
    names = [
        field[1:-1].replace('""', '"') if field.startswith('"') else field
        for field in fields
    ]
    non_empty_names = [name for name in names if name]
    return names if len(set(non_empty_names)) == len(non_empty_names) else None


def _all_fields_match(line: Column, field_pattern: str) -> Column:
    return line.rlike(rf"^(?:{field_pattern})(?:;(?:{field_pattern}))*+\z")
