"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def row_hash() -> Column:
    """Hash `doc_id` and `text`. A few collisions are expected across billions of rows."""
    return F.xxhash64("doc_id", "text")


def row_key() -> Column:
    """Build a binary key from `row_hash` and `doc_id`.

    Different ids never collide, and the hash distinguishes rows that share an id.
    """
    return F.concat(
        F.unhex(F.lpad(F.hex(row_hash()), 16, "0")),
        F.coalesce(F.unhex(F.hex("doc_id")), F.lit(b"")),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return `(key, row)`, nesting all input columns in the `row` struct to avoid clashes with temporary columns."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all uses in `body`. Spark would otherwise recompute it per element in array lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` for use in a select so that Spark cannot inline it into downstream filters and projections."""
    return F.explode(F.array(value))
