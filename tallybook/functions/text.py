"""Column expressions for cleaning and normalizing free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters replaced with a space on load: NUL, LF, CR, TAB, both quotes, backslash, percent, underscore, semicolon.
UNSAFE_CHARS = r"""\x00\n\r\t'"\\%_;"""

# The 25 Unicode White_Space characters and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same characters for a regex character class. Java matches a Unicode category much faster than an explicit list.
WHITE_SPACE_CLASS = r"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\p{Z}"

# Matches every character that `clean` may need to replace or strip, except the ASCII space.
_SPECIAL_CHAR_PATTERN = (
    rf"[{UNSAFE_CHARS}\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680-\u3000]"
)


def scrub(text: Column | str) -> Column:
    """Replace each character in `UNSAFE_CHARS` with a space."""
    text = F.col(text) if isinstance(text, str) else text
    # Check first: most values have no unsafe characters, and matching costs less than half as much as replacing.
    return F.when(
        text.rlike(f"[{UNSAFE_CHARS}]"), _replace_unsafe_chars(text)
    ).otherwise(text)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean(text: Column | str) -> Column:
    """Replace unsafe characters, then strip surrounding whitespace. Internal runs of spaces are preserved."""
    return F.when(
        F.rlike(text, F.lit(_SPECIAL_CHAR_PATTERN)), strip(_replace_unsafe_chars(text))
    ).otherwise(F.trim(text))


def _replace_unsafe_chars(text: Column | str) -> Column:
    return F.regexp_replace(text, f"[{UNSAFE_CHARS}]", " ")


def has_content(text: Column | str) -> Column:
    """True if the text would be non-empty after cleaning. Returns null for null input.

    The match stops at the first content character, so this filter is much cheaper than one on the cleaned text.
    """
    return F.rlike(text, F.lit(f"[^{UNSAFE_CHARS}{WHITE_SPACE_CLASS}]"))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.nullif(text, F.lit(""))


def plain_form(name: Column | str) -> Column:
    """Normalize a name by lowercasing it, collapsing whitespace and trimming."""
    return F.trim(F.regexp_replace(F.lower(name), f"[{WHITE_SPACE_CLASS}]+", " "))


def phone_digits(phone: Column | str, min_digits: int = 10) -> Column:
    """Extract the digits of a phone number. Returns null if there are fewer than `min_digits`."""
    digits = F.regexp_replace(phone, r"\D", "")
    return F.when(F.length(digits) >= min_digits, digits)
