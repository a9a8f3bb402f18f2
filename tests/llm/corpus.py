"""Test helpers for building small synthetic text corpora."""

import random
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq

from tallybook.sources.local_rows import create_local_df

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "spans",
    "size",
    "counts",
    "failures",
    "block",
    "shard",
    "node",
    "score",
    "secrets",
    "a.b",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, n_words):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (index % 11 == 10) for index, word in enumerate(words))


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and duplicate IDs."""
    long_text = "\n".join(generate_prose(line_index, 40) for line_index in range(1500))
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \n\t\x0b\r\n", None),
        (4, generate_prose("x", 80), None),
        (4, generate_prose("x", 80), None),
        (4, generate_prose("y", 70), "b"),
        (None, generate_prose("z", 60), "b"),
        (None, None, None),
        (5, long_text, "b"),
        (6, "x" * 100_000, "a"),
        (7, "née 😀 \x00 \N{NO-BREAK SPACE} İß\N{LINE SEPARATOR}", ""),
    ]


def documents(spark, rows, clashing=False):
    """Create a DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows. `clashing` adds `CONFLICTING_COLUMNS`."""
    extra_columns = CONFLICTING_COLUMNS if clashing else ()
    full_rows = [
        (row[0], row[1], None, (*row, "web")[2], len(row[1] or ""), *extra_columns)
        for row in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return create_local_df(
        spark,
        full_rows,
        ", ".join([schema, *(f"`{name}` string" for name in extra_columns)]),
    )


def collect_multiset(df):
    return Counter(map(tuple, df.collect()))


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def query_multiset(sql, documents_df):
    connection = duckdb.connect()
    connection.register("documents", documents_df.toArrow())
    return Counter(connection.execute(sql).fetchall())
