"""Format-preserving pseudonymization of personally identifiable information (PII).

Only valid values are replaced, and their pseudonyms are valid too: a card number passes the Luhn check, an IBAN has
correct check digits, a date exists. A pseudonym depends only on the value and the key, so it is consistent across
documents and runs without a lookup table, and anyone with the key can restore the original.
"""

import re
import string
from collections.abc import Callable, Iterable, Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.feistel import FeistelPermutation
from tallybook.llm.tasks import map_texts

DIGITS = string.digits
LETTERS = string.ascii_lowercase
CAPITALS = string.ascii_uppercase
# Lowercase Latin-1 letters whose uppercase form is also in Latin-1.
ACCENTED_LETTERS = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
MONTH_NAMES = "January February March April May June July August September October November December".split()
# Valid values of an IP address octet, keyed by its number of digits.
OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of a social security number.
SSN_FIELDS = (
    tuple(area for area in range(1, 900) if area != 666),
    range(1, 100),
    range(1, 10_000),
)


def _permute_email(value: str, moves: FeistelPermutation) -> str | None:
    """Permute the local part of an email address, preserving case and punctuation."""
    local_part, domain = value.rsplit("@", 1)
    alphabets = {
        i: a
        for i, c in enumerate(local_part)
        for a in (LETTERS, DIGITS, ACCENTED_LETTERS)
        if c in a + a.upper()
    }
    permuted = moves.fields(
        [local_part[i].lower() for i in alphabets],
        list(alphabets.values()),
        f"email {domain.lower()}",
    )
    replacements = {
        i: c.upper() if local_part[i].isupper() else c
        for i, c in zip(alphabets, permuted)
    }
    return (
        "".join(replacements.get(i, c) for i, c in enumerate(value))
        if replacements
        else None
    )


def _permute_iban(value: str, moves: FeistelPermutation) -> str | None:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""

    def compute_check_digits(account: str) -> str:
        return f"{98 - int(''.join(str(int(c, 36)) for c in account + value[:2]) + '00') % 97:02}"

    account = value[4:].replace(" ", "")
    if len(account) < 11 or compute_check_digits(account) != value[2:4]:
        return None
    permuted = "".join(
        moves.fields(
            account,
            [DIGITS if c in DIGITS else CAPITALS for c in account],
            f"iban {value[:2]}",
        )
    )
    return _apply_original_format(
        value, value[:2] + compute_check_digits(permuted) + permuted
    )


def _permute_card(value: str, moves: FeistelPermutation) -> str | None:
    """Permute a card number, preserving the first digit (industry identifier) and recomputing the Luhn check digit."""

    def compute_luhn_digit(payload: str) -> str:
        return str(
            -sum(
                sum(divmod(int(d) * (2 - i % 2), 10))
                for i, d in enumerate(reversed(payload))
            )
            % 10
        )

    digits = _extract_digits(value)
    if len(set(digits)) == 1 or compute_luhn_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + "".join(
        moves.fields(digits[1:-1], [DIGITS] * (len(digits) - 2), f"card {digits[0]}")
    )
    return _apply_original_format(value, payload + compute_luhn_digit(payload))


def _permute_ssn(value: str, moves: FeistelPermutation) -> str | None:
    fields = [int(part) for part in value.split("-")]
    if not all(field in domain for field, domain in zip(fields, SSN_FIELDS)):
        return None
    return "{:03}-{:02}-{:04}".format(*moves.fields(fields, SSN_FIELDS, "ssn"))


def _permute_date(value: str, moves: FeistelPermutation) -> str | None:
    """Permute a date written as yyyy-MM-dd, yyyy/MM/dd, M/d/yyyy, d.M.yyyy, or with an English month name.

    A date gets the same pseudonym in all these formats. d/M/yyyy is only recognized when the day is over 12, so such a
    date is permuted repeatedly (cycle walking) until its day is over 12 again.
    """
    fields = re.findall(r"\w+", value)
    numbers = [
        MONTH_NAMES.index(field) + 1 if field in MONTH_NAMES else int(field)
        for field in fields
    ]
    has_month_name = any(field in MONTH_NAMES for field in fields)
    if len(fields[2]) == 2:
        order = "year", "month", "day"
    elif fields[0] in MONTH_NAMES or "/" in value and numbers[0] <= 12:
        order = "month", "day", "year"
    else:
        order = "day", "month", "year"

    def permute_once(day: date) -> date:
        return date.fromordinal(
            DATE_ORDINALS[
                moves.number(
                    DATE_ORDINALS.index(day.toordinal()), len(DATE_ORDINALS), "date"
                )
            ]
        )

    try:
        permuted = permute_once(date(**dict(zip(order, numbers))))
    except ValueError:
        return None
    while "/" in value and order[0] == "day" and permuted.day <= 12:
        permuted = permute_once(permuted)
    long_form = {
        "year": str(permuted.year),
        "month": MONTH_NAMES[permuted.month - 1],
        "day": str(permuted.day),
    }
    formatted_fields = (
        long_form[field] if has_month_name else f"{getattr(permuted, field):02}"
        for field in order
    )
    return re.sub(r"\w+", lambda _: next(formatted_fields), value)


def _permute_ip_address(value: str, moves: FeistelPermutation) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets, domains = zip(
        *[(int(part), OCTET_RANGES[len(part)]) for part in value.split(".")]
    )
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, moves.fields(octets, domains, "ip")))


def _permute_phone(value: str, moves: FeistelPermutation) -> str | None:
    """Permute a phone number.

    A North American number gets the same pseudonym with or without +1. Other numbers keep their first two digits.
    """
    digits = _extract_digits(value)
    if value.startswith("+") and digits[0] != "1":
        prefix = digits[:2]
        domains = [DIGITS] * (len(digits) - 2)
    else:
        prefix = digits[:-10]
        domains = [DIGITS[2:] if digits[-10] > "1" else "01", *[DIGITS] * 9]
    if not 9 <= len(digits) <= 15:
        return None
    return _apply_original_format(
        value,
        [
            *prefix,
            *moves.fields(digits[len(prefix) :], domains, f"phone {prefix or 1}"),
        ],
    )


_MONTH_PATTERN = f"(?:{'|'.join(MONTH_NAMES)})"
# Maps each PII kind to its regex and the function that validates and permutes a value. Patterns are tried in order.
PII_FORMATS: dict[str, tuple[str, Callable[[str, FeistelPermutation], str | None]]] = {
    "email": (
        r"\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "iban": (
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        _permute_iban,
    ),
    "card": (
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        _permute_card,
    ),
    "ssn": (r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _permute_ssn),
    "date": (
        r"[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}|[0-9]{1,2}(?:/[0-9]{1,2}/|\.[0-9]{1,2}\.)[0-9]{4}"
        rf"|(?:[0-9][0-9]? {_MONTH_PATTERN}|{_MONTH_PATTERN} [0-9][0-9]?),? [0-9]{{4}}",
        _permute_date,
    ),
    "ip": (r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _permute_ip_address),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}|\+1 ?[2-9][0-9]{9}"
        r"|\+[2-9](?:[ .-]?\(?[0-9]\)?){7,13}[ .-]?[0-9]",
        _permute_phone,
    ),
}
# A match must not be part of a longer word or dotted number, but a time of day may follow a date.
_PII_PATTERN = re.compile(
    r"(?<!\w)(?<![0-9]\.)(?:"
    + "|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in PII_FORMATS.items())
    + r")(?:(?!\w|\.[0-9])|(?=T[0-9]{2}:))"
)
# Every PII value contains a digit or an @ and never spans lines, so only lines with one of those are searched.
_CANDIDATE_LINE_PATTERN = re.compile(r"^[^0-9@\n]*+[0-9@].*", re.MULTILINE)


def replace_pii(
    text: str, moves: FeistelPermutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with valid PII values pseudonymized, and their `(kind, start, end)` spans in the original."""
    parts, spans, last_end = [], [], 0
    for line in _CANDIDATE_LINE_PATTERN.finditer(text):
        for match, pseudonym in _iter_valid_matches(text, *line.span(), moves):
            parts += [text[last_end : match.start()], pseudonym]
            spans.append((match.lastgroup, *match.span()))
            last_end = match.end()
    return "".join(parts) + text[last_end:], spans


def _iter_valid_matches(
    text: str, start: int, end: int, moves: FeistelPermutation
) -> Iterator[tuple[re.Match, str]]:
    """Yield each valid match with its pseudonym.

    An invalid match may overlap a valid one, so retry without its trailing words, then from the next character.
    """
    while match := _PII_PATTERN.search(text, start, end):
        start = match.start() + 1
        while (
            match
            and (pseudonym := PII_FORMATS[match.lastgroup][1](match[0], moves)) is None
        ):
            match = (
                _PII_PATTERN.match(text, match.start(), text.rindex(" ", *match.span()))
                if " " in match[0]
                else None
            )
        if match:
            yield match, pseudonym
            start = match.end()


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` with pseudonyms and add `replaced`, an array of `(kind, start, end)` spans.

    Offsets are in code points of the original text. `PII_FORMATS` lists the supported kinds; names and street
    addresses are not detected. No shuffle is needed.

    Null and empty texts are unchanged, and a text of any length is searched in full. Rows are processed independently,
    so duplicates and null ids pass through. An existing `replaced` column is overwritten, and empty input gives empty
    output.
    """
    return _with_permuted_pii(docs, FeistelPermutation(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymize`. Texts are restored exactly, except for leading zeros in days and months.

    A card number or IBAN in groups of four can be misparsed if an adjacent group happens to make the checksum pass.
    """
    return _with_permuted_pii(docs, FeistelPermutation(key, step=-1))


def _with_permuted_pii(docs: DataFrame, moves: FeistelPermutation) -> DataFrame:
    if not moves.key:
        raise ValueError("The key must not be empty")
    result_type = "text string, spans array<struct<kind string, start long, end long>>"
    result = map_texts(
        F.col("text"), lambda text: replace_pii(text, moves), result_type
    )
    return docs.withColumns(
        {"text": F.when(F.isnotnull("text"), result.text), "replaced": result.spans}
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _apply_original_format(value: str, characters: Iterable[str]) -> str:
    """Replace the digits and uppercase letters of `value` with `characters`, preserving its separators."""
    replacements = iter(characters)
    return re.sub("[0-9A-Z]", lambda _: next(replacements), value)
