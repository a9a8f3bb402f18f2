"""Helpers to union DataFrames with compatible schemas."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.schemas import DocumentKind


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like `union_all`, but prepend a `label_col` column identifying each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def for_each_kind(
    documents: Mapping[DocumentKind, DataFrame],
    operator: Callable[[DataFrame, DocumentKind], DataFrame],
) -> DataFrame:
    """Apply an operator to estimates and to invoices, and union the results with a `kind` label column."""
    return union_with_label(
        {kind.name: operator(df, kind) for kind, df in documents.items()}, "kind"
    )
