"""Parsing and validation of string cells: missing values, integers, dates and enums."""

import re
from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that spreadsheets and DataFrame libraries write for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

MONTH_FIRST_FORMAT = "MM/dd/yyyy"
DAY_FIRST_FORMAT = "dd/MM/yyyy"
ISO_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")
DATE_FORMATS = (*ISO_FORMATS, MONTH_FIRST_FORMAT)

_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}(\.0+)?\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_DATE_FIELD = re.compile("yyyy|MM?|dd?|HH?|mm|ss")


@cache
def _cached_literals(values: tuple[str, ...]) -> list[Column]:
    """Return cached literal columns, since each costs a JVM call and plans reuse them often."""
    return [F.lit(value) for value in values]


def is_missing(cell: Column) -> Column:
    """Return whether the cell is null or a missing-value token. Never returns null."""
    return F.coalesce(cell.isin(_cached_literals(MISSING_TOKENS)), F.lit(True))


def null_if_token(cell: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return null if the cell exactly matches one of ``tokens``, otherwise the cell."""
    return F.when(~cell.isin(_cached_literals(tuple(tokens))), cell)


def text_or_default(cell: Column, default: str = "") -> Column:
    """Cast the cell to string, replacing missing values with ``default``."""
    return F.coalesce(null_if_token(cell.cast("string")), F.lit(default))


def remove_chars(text: Column, chars: str = ",") -> Column:
    """Remove all occurrences of each character in ``chars``, without trimming."""
    return reduce(F.replace, map(F.lit, chars), text)


def clamp_enum(cell: Column, allowed: Sequence[str], default: str) -> Column:
    """Return the cell if it exactly matches one of ``allowed``, otherwise ``default``."""
    return F.when(cell.isin(*allowed), cell).otherwise(default)


def normalize_text(text: Column) -> Column:
    """Trim and lowercase the text for lenient comparison."""
    return F.lower(F.trim(text))


def is_integer(cell: Column) -> Column:
    """Return whether the cell is an integer of up to 18 digits, e.g. ``05``, ``+2`` or ``15.0``."""
    return cell.rlike(_INTEGER_PATTERN)


def is_decimal_number(cell: Column) -> Column:
    """Return whether the cell is digits with an optional sign and fractional part."""
    return cell.rlike(_DECIMAL_PATTERN)


def is_invalid_integer(cell: Column) -> Column:
    """Whether the cell holds something, but not a whole number. Never null."""
    return ~is_missing(cell) & ~is_integer(cell)


def try_to_int(cell: Column) -> Column:
    """Parse the cell as a bigint, or return null if invalid. Fractions are never truncated."""
    return F.when(is_integer(cell), F.substring_index(cell, ".", 1).try_cast("bigint"))


def to_nullable_int(cell: Column) -> Column:
    """Parse the cell as a bigint. Missing values become null; invalid values fail the job."""
    parse_error = F.raise_error(F.concat(F.lit("not a whole number: "), cell))
    return F.coalesce(try_to_int(cell), F.when(~is_missing(cell), parse_error))


def parse_timestamp(cell: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Strictly parse the cell as a ``timestamp_ntz`` using ``layouts``; return null if invalid.

    Each format consists of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss`` and literal characters.
    A single ``M``, ``d`` or ``H`` matches one or two digits.
    Spark's pattern parser is avoided because it shifts times in the session time zone's DST gaps.
    """
    return F.coalesce(
        *(_parse_with_format(cell, date_format) for date_format in layouts)
    )


def _parse_with_format(cell: Column, date_format: str) -> Column:
    field_letters = [field[0] for field in _DATE_FIELD.findall(date_format)]
    if not {*"yMd"} <= set(field_letters) or len(set(field_letters)) < len(
        field_letters
    ):
        raise ValueError(
            f"a date layout needs a year, a month and a day, once each: {date_format!r}"
        )

    def to_capture_group(field: re.Match) -> str:
        return f"(?<{field[0][0]}>[0-9]{{{len(field[0])},{max(len(field[0]), 2)}}})"

    def to_replacement(field: re.Match) -> str:
        return f"${{{field[0][0]}}}" if field[0][0] in field_letters else "00"

    fields_pattern = _DATE_FIELD.sub(
        to_capture_group, re.escape(date_format).replace("yyyy", "(?!0000)yyyy")
    )
    pattern = rf"\A{fields_pattern}\z"
    iso_text = F.regexp_replace(
        cell, pattern, _DATE_FIELD.sub(to_replacement, "yyyy-MM-dd HH:mm:ss")
    )
    return F.when(cell.rlike(pattern), iso_text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``, regardless of session time zone."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two ``timestamp_ntz`` values as a decimal."""
    return (end - start).cast("decimal(20, 6)")
