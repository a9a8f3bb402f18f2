"""Column expressions for validating, extracting and normalizing email addresses."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook.functions.text import WHITE_SPACE_CLASS, strip

# Characters allowed in a mailing list address. They are listed individually because Java matches a negated
# class of single characters about ten times faster than one of ranges.
ADDRESS_CHARACTERS = string.ascii_letters + string.digits + ".@_-"

# Delimiters found between and around addresses when several are entered in one field.
ADDRESS_SEPARATOR = f"[{WHITE_SPACE_CLASS},;/<>]"


def has_bad_email_chars(email: Column | str) -> Column:
    """True if any character is not in `ADDRESS_CHARACTERS`, such as a comma, a space or a plus sign."""
    return F.rlike(email, F.lit(f"[^{ADDRESS_CHARACTERS}]"))


def has_multiple_at(email: Column | str) -> Column:
    """True if the value contains more than one @, which usually means several addresses in one field."""
    return F.rlike(email, F.lit("@[^@]*+@"))


def is_valid_email(email: Column | str) -> Column:
    """Lenient validation for mailing lists: non-null, no invalid characters and at most one @, so 'none' passes."""
    return F.isnotnull(email) & ~has_bad_email_chars(email) & ~has_multiple_at(email)


def is_complete_address(email: Column | str) -> Column:
    """Strict validation: passes `is_valid_email` and has a local part, an @ and a dotted domain."""
    return is_valid_email(email) & F.rlike(email, F.lit(r"^[^@]++@.+\.."))


def addresses_in(field: Column | str) -> Column:
    """Extract the distinct complete addresses from a free-text field, lowercased and in order of appearance."""
    addresses = F.filter(F.split(field, ADDRESS_SEPARATOR), is_complete_address)
    return F.array_distinct(F.transform(addresses, lambda address: F.lower(address)))


def email_key(email: Column | str) -> Column:
    """Normalize an address into a match key. Returns null unless the value has exactly one @."""
    return F.when(
        F.contains(email, F.lit("@")) & ~has_multiple_at(email), F.lower(strip(email))
    )
