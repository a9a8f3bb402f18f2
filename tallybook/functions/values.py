"""Parsers for amounts, dates and ids in exported text. Malformed values yield null instead of raising."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook.schemas import MONEY, MONEY_SUM

ISO_DATE = "yyyy-MM-dd"
DATE_FORMATS = (ISO_DATE, "M/d/yyyy")

# Regex for each date format token. Years before 1900 are rejected as typos.
_DATE_PARTS = {
    "yyyy": r"((?:19|[2-9]\d)\d\d)",
    "MM": r"(\d\d)",
    "M": r"(\d\d?)",
    "dd": r"(\d\d)",
    "d": r"(\d\d?)",
}


def read_amount(text: Column | str) -> Column:
    """Parse an amount with an optional dollar sign and thousands separators. More than two decimals yields null."""
    number = F.replace(F.replace(F.trim(text), F.lit("$")), F.lit(","))
    return F.when(number.rlike(r"^-?\d{1,16}(\.\d{1,2})?\z"), number.try_cast(MONEY))


def read_date(text: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a valid date (1900 or later) using the first matching format. Supported tokens: yyyy, MM, M, dd and d."""
    trimmed = F.trim(text)
    iso_string = F.coalesce(
        *[_to_iso_date_string(trimmed, date_format) for date_format in formats]
    )
    return iso_string.try_cast("date")


def _to_iso_date_string(text: Column, date_format: str) -> Column:
    """Rewrite text in `date_format` as year-month-day, or return null if it does not match.

    Uses a regex because Spark's date parser would throw an exception on every mismatch.
    """
    tokens = re.findall(r"yyyy|MM?|dd?|.", date_format)
    units = [token[0] for token in tokens if token in _DATE_PARTS]
    if sorted(units) != ["M", "d", "y"]:
        raise ValueError(
            f"The date format {date_format} must have yyyy, M or MM, and d or dd, each once"
        )
    pattern = (
        "^"
        + "".join(_DATE_PARTS.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )
    replacement = "-".join(f"${units.index(unit) + 1}" for unit in "yMd")
    iso_string = (
        text
        if date_format == ISO_DATE
        else F.regexp_replace(text, pattern, replacement)
    )
    return F.when(text.rlike(pattern), iso_string)


def parse_whole_number(text: Column) -> Column:
    """Parse a string of 1 to 18 digits as a bigint. Anything else yields null."""
    return F.when(text.rlike(r"^\d{1,18}\z"), text.try_cast("bigint"))


def read_client_id(text: Column | str) -> Column:
    """Parse a client id as a non-negative integer, ignoring surrounding spaces."""
    return parse_whole_number(F.trim(text))


def is_unparseable(text: Column | str, parsed: Column | str) -> Column:
    """True if `text` is non-empty after trimming spaces but its `parsed` value is null. Never returns null."""
    return F.isnull(parsed) & F.isnotnull(text) & (F.trim(text) != "")


def money_or_zero(amount: Column | str) -> Column:
    """Cast the amount to `MONEY_SUM`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_SUM)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return money_or_zero(F.sum(amount))
