"""Calendar month helpers for column expressions and job parameters."""

from calendar import monthrange
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_LABELS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


class Month(NamedTuple):
    """The month of an export file. Its string form, such as 2025-07, is the batch id of the file's load."""

    year: int
    number: int

    @classmethod
    def parse(cls, text: str) -> "Month":
        """Parse a year-month string such as 2025-7 or 2025-07."""
        first_day = datetime.strptime(text, "%Y-%m")
        return cls(first_day.year, first_day.month)

    def __str__(self) -> str:
        return f"{self.year}-{self.number:02d}"

    @property
    def last_day(self) -> date:
        """The last day of the month, used as its reporting as-of date."""
        return date(self.year, self.number, monthrange(self.year, self.number)[1])


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the start of its month. Group by this, then apply `format_month` to the few result rows."""
    return F.trunc(date_col, "month")


def format_month(date_col: Column | str) -> Column:
    """Format a date as the year-month label used in reports, such as 2025-07."""
    return F.date_format(date_col, "yyyy-MM")


def in_file(month: Month) -> Column:
    """True for rows from the given month's export file. Spark pushes this predicate down to the scan."""
    return (F.col("file_year") == month.year) & (F.col("file_month") == month.number)


def is_after_month_file(month: Month) -> Column:
    """True for rows from export files later than `month`."""
    year = F.col("file_year")
    return (year > month.year) | (
        (year == month.year) & (F.col("file_month") > month.number)
    )


def file_batch_id() -> Column:
    """Return the batch id of an export row, which matches the string form of its `Month`."""
    return F.expr(
        "concat(file_year, IF(file_month BETWEEN 0 AND 9, '-0', '-'), file_month)"
    )
