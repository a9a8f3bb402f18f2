"""Load configuration."""

from dataclasses import dataclass
from datetime import date, datetime

from tallybook.functions.values import DATE_FORMATS
from tallybook.schemas import CLEANED_CLIENT_FIELDS


def parse_load_date(text: str) -> date:
    """Parse a date in YYYY_MM_DD or YYYY-MM-DD format."""
    return datetime.strptime(text.replace("_", "-"), "%Y-%m-%d").date()


@dataclass(frozen=True)
class LoadOptions:
    """Configuration options for a load.

    load_date: the ingestion date recorded on new rows.
    strict: raise `LoadValidationError` before writing, instead of quarantining or skipping invalid input.
    date_formats: the date formats used in the exports.
    cleaned_fields: the client fields that a monthly load cleans. Omit `email_address` to preserve its underscores.
    """

    load_date: date
    strict: bool = False
    date_formats: tuple[str, ...] = DATE_FORMATS
    cleaned_fields: tuple[str, ...] = CLEANED_CLIENT_FIELDS

    @classmethod
    def on(cls, load_date: str, **kwargs) -> "LoadOptions":
        """Create options from a load date in YYYY_MM_DD or YYYY-MM-DD format."""
        return cls(parse_load_date(load_date), **kwargs)
