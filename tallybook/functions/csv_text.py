"""CSV dialects of the export files, and column expressions for parsing raw records without a schema."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Values treated as null in export files, in addition to the empty string.
NULL_TOKENS = (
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


@dataclass(frozen=True)
class Dialect:
    """A CSV file's field separator and the character that escapes quotes inside quoted fields."""

    separator: str = ","
    escape: str = '"'

    @property
    def options(self) -> dict[str, str]:
        """Spark CSV reader and writer options. Without `charToEscapeQuoteEscaping`, NUL is dropped inside quotes."""
        return {
            "sep": self.separator,
            "escape": self.escape,
            "charToEscapeQuoteEscaping": self.escape,
        }

    def field_count(self, record: Column) -> Column:
        """Count the fields in a record, ignoring separators inside quotes."""
        quoted_field_pattern = f'{self._field_start}"{self._quoted_text}"'
        without_quoted_text = F.when(
            record.contains('"'), F.regexp_replace(record, quoted_field_pattern, "")
        ).otherwise(record)
        return F.size(F.split(without_quoted_text, self._separator))

    def fields(self, record: Column) -> Column:
        """Split a record into an array of unquoted fields."""
        field_pattern = (
            f'((?:"{self._quoted_text}")?[^{self._separator}]*+){self._separator}'
        )
        raw_fields = F.regexp_extract_all(
            F.concat(record, F.lit(self.separator)), F.lit(field_pattern)
        )
        return F.transform(raw_fields, lambda field: self._unquote(field))

    def ends_inside_quotes(self, line: Column) -> Column:
        """True if the line ends inside a quoted field, meaning it starts a multiline record."""
        complete_field_pattern = (
            f'(?:"{self._quoted_text}"|(?!"))[^{self._separator}]*+{self._separator}'
        )
        return line.rlike(rf'^(?:{complete_field_pattern})*+"{self._quoted_text}\\?\z')

    def _unquote(self, field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        unescaped = F.regexp_replace(inner, f'{self._escape}(["{self._escape}])', "$1")
        return F.when(field.rlike(rf'^"{self._quoted_text}"\z'), unescaped).otherwise(
            field
        )

    @property
    def _separator(self) -> str:
        return rf"\x{ord(self.separator):02x}"

    @property
    def _escape(self) -> str:
        return rf"\x{ord(self.escape):02x}"

    @property
    def _field_start(self) -> str:
        return f"(?<![^{self._separator}])"

    @property
    def _quoted_text(self) -> str:
        # Possessive quantifiers keep Java's regex engine from recursing, so long fields cannot overflow the stack.
        escape_pattern = '""' if self.escape == '"' else f"{self._escape}(?s:.)"
        return f'(?:[^"{self._escape}]++|{escape_pattern})*+'


COMMA_DIALECT = Dialect()
TAB_DIALECT = Dialect(separator="\t")
BACKSLASH_DIALECT = Dialect(escape="\\")

# Non-default dialects, keyed by path pattern relative to the export folder. These cover the initial load's client
# snapshot and the incremental monthly invoice files, which are stored in per-year folders.
DIALECT_OVERRIDES = {
    r"^clients/clients\.csv$": BACKSLASH_DIALECT,
    r"^invoices/[0-9]{4}/": TAB_DIALECT,
}


def by_dialect(file_path: Column, build_expr: Callable[[Dialect], Column]) -> Column:
    """Apply `build_expr` using the dialect of each row's source file."""
    result = build_expr(COMMA_DIALECT)
    for pattern, dialect in DIALECT_OVERRIDES.items():
        result = F.when(file_path.rlike(pattern), build_expr(dialect)).otherwise(result)
    return result
