"""Detect and redact credentials in text.

Aho-Corasick automata find the keywords of all rules at once. A rule's regular expression is tried only where one of
its keywords starts, and a match must then pass the rule's validator, which for some tokens checks an embedded checksum.
"""

import base64
import json
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.tasks import map_texts

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# The alphabet and generator polynomial of the Bech32 checksum (BIP 173).
BECH32 = "QPZRY9X8GF2TVDW0S3JN54KHCE6MUA7L"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Keywords are matched against normalized text. Mapping hex digits to 0 lets a keyword of zeros match any hex run.
CASE_FOLDING = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
HEX_DIGIT_FOLDING = bytes.maketrans(b"123456789abcdef", b"0" * 15)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Every match of `pattern` must start with one of the ASCII `keywords`, after both are normalized with `folding`.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool
    folding: bytes = CASE_FOLDING


def has_crc32(match: re.Match) -> bool:
    """Return True if group 2 is the base62-encoded CRC-32 of group 1."""
    checksum = sum(
        BASE62.index(digit) * 62**power
        for power, digit in enumerate(reversed(match[2]))
    )
    return checksum == zlib.crc32(match[1].encode())


def has_bech32_checksum(match: re.Match) -> bool:
    """Return True if group 2 is valid Bech32 data for the human-readable prefix in group 1."""
    prefix, checksum = match[1].lower().encode(), 1
    for value in [
        *(byte >> 5 for byte in prefix),
        0,
        *(byte & 31 for byte in prefix),
        *map(BECH32.index, match[2]),
    ]:
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            checksum ^= term * (high_bits >> bit & 1)
    return checksum == 1


def has_token_header(match: re.Match) -> bool:
    """Return True if group 1 decodes to a JSON Web Token header."""
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(match[1] + "=="))
    except (ValueError, RecursionError):
        return False


BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    SecretRule("access", ("AKIA",), "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", ("0" * 16,), "[0-9a-f]{16,}", folding=HEX_DIGIT_FOLDING),
)
# The published formats of some widely used tokens.
TOKEN_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})\b",
        has_crc32,
    ),
    SecretRule(
        "npm", ("npm_",), r"\bnpm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})\b", has_crc32
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"(AGE-SECRET-KEY-)1([{BECH32}]{{58}})\b",
        has_bech32_checksum,
    ),
    SecretRule(
        "jwt",
        ("eyJ",),
        r"(?<![\w-])(eyJ[\w-]{8,}+)\.[\w-]{8,}+\.[\w-]{16,}",
        has_token_header,
    ),
    SecretRule("slack", ("xox",), r"\bxox[abprs]-\d{8,}-[0-9A-Za-z-]{16,}"),
    SecretRule("stripe", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[0-9A-Za-z]{24,}"),
    SecretRule(
        "pem",
        ("-----BEGIN ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?)-----(?:[^-]++|-(?!-))++-----END \1-----",
    ),
)
RULES = BASE_RULES + TOKEN_RULES


class SecretScanner:
    """Scans text for secrets, with the rules compiled into one automaton per `folding` table."""

    def __init__(self, rules: Sequence[SecretRule] = RULES) -> None:
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        self._automata = {
            folding: ahocorasick.Automaton()
            for folding in {rule.folding for rule in rules}
        }
        for rule_index, rule in enumerate(rules):
            automaton = self._automata[rule.folding]
            for keyword in rule.keywords:
                normalized = keyword.encode("ascii").translate(rule.folding).decode()
                automaton.add_word(
                    normalized,
                    [*automaton.get(normalized, []), (rule_index, len(normalized))],
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return `(kind, start, end)` for each secret, sorted by start offset and then by rule order.

        Within a kind, matches are leftmost and non-overlapping.
        """
        matches = []
        for rule_index, starts in self._keyword_starts(text).items():
            (rule, pattern), last_end = self._rules[rule_index], 0
            for start in sorted(starts):
                if start >= last_end and (match := pattern.match(text, start)):
                    last_end = match.end()
                    if rule.is_valid(match):
                        matches.append((start, rule_index, last_end, rule.kind))
        return [(kind, start, end) for start, _, end, kind in sorted(matches)]

    def redacted(self, text: str, mask: str) -> str:
        """Return the text with secrets replaced by `mask`. Overlapping secrets share a single mask."""
        parts, last_end = [], 0
        for _, start, end in self.spans(text):
            if start >= last_end:
                parts += [text[last_end:start], mask]
            last_end = max(last_end, end)
        return "".join(parts) + text[last_end:]

    def _keyword_starts(self, text: str) -> dict[int, list[int]]:
        # Encode each code point as one byte so that offsets match the original text.
        ascii_bytes = text.encode("ascii", "replace")
        starts = defaultdict(list)
        for folding, automaton in self._automata.items():
            for end_index, matched_rules in automaton.iter(
                ascii_bytes.translate(folding).decode()
            ):
                for rule_index, length in matched_rules:
                    starts[rule_index].append(end_index + 1 - length)
        return starts


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add `secrets`, an array of `(kind, start, end)` in code points, end exclusive. Does not shuffle.

    Null or empty text has no secrets, and long texts are not truncated. Secrets with the same start follow the order
    of `rules`. Rows are scanned independently, so duplicate rows and null ids pass through. An existing `secrets`
    column is replaced, and empty input gives empty output.
    """
    spans = map_texts(
        F.col("text"),
        SecretScanner(rules).spans,
        "array<struct<kind string, start long, end long>>",
    )
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in the `text` column with `mask`. Null text stays null."""
    scanner = SecretScanner(rules)
    redacted = map_texts(
        F.col("text"), lambda text: scanner.redacted(text, mask), "string"
    )
    return docs.withColumn("text", F.when(F.isnotnull("text"), redacted))
