"""Input data for a monthly load."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.months import Month, file_batch_id, in_file
from tallybook.operators.combine import union_all
from tallybook.operators.conform import (
    map_client_columns,
    map_estimate_columns,
    map_invoice_columns,
)
from tallybook.plans.header_check import HeaderVerdict, check_header, refuse_files
from tallybook.scale.concurrency import run_concurrently
from tallybook.scale.scratch import materialized
from tallybook.schemas import DOCUMENT_KINDS, ESTIMATES, INVOICES, DocumentKind
from tallybook.sources.export_folder import (
    ExportFolder,
    malformed_rows,
    month_path,
    snapshot_path,
    well_formed,
)


@dataclass(frozen=True)
class Delivery:
    """Raw export data for one or more months. Each month is a batch, identified by `batch_id` on its document rows.

    A delivery read from files also holds their malformed records, their header validation results, and, in
    `awaited`, the document kinds whose file has not arrived yet.
    """

    batches: tuple[str, ...]
    snapshot: DataFrame
    documents: Mapping[DocumentKind, DataFrame]
    malformed: DataFrame | None = None
    headers: tuple[HeaderVerdict, ...] = ()
    awaited: tuple[DocumentKind, ...] = ()

    @classmethod
    def from_tables(
        cls,
        snapshot_df: DataFrame,
        exports: Mapping[DocumentKind, DataFrame],
        months: Sequence[Month],
    ) -> "Delivery":
        """Build a delivery for the given months from already parsed exports."""
        month_filter = reduce(operator.or_, map(in_file, months), F.lit(False))
        documents = {
            kind: df.filter(month_filter).withColumn("batch_id", file_batch_id())
            for kind, df in exports.items()
        }
        return cls(tuple(map(str, months)), snapshot_df, documents)

    @classmethod
    def from_folder(
        cls, folder: ExportFolder, month: Month, allow_awaited: bool = False
    ) -> "Delivery":
        """Read a month's three files. Each is parsed once and materialized, so later steps can prune columns.

        Raises `LoadValidationError` if a file has no known header. With `allow_awaited`, a document file may be missing.
        """
        paths = {kind: month_path(kind, month) for kind in DOCUMENT_KINDS}
        pending_kinds = tuple(
            kind
            for kind, path in paths.items()
            if allow_awaited and not folder.has_file(path)
        )
        input_paths = [
            snapshot_path(month.year),
            *(path for kind, path in paths.items() if kind not in pending_kinds),
        ]
        header_results = tuple(map(check_header, folder.describe(input_paths)))
        refuse_files(result for result in header_results if not result.is_recognised)

        def read_and_materialize(reader: Callable[[], DataFrame]) -> DataFrame:
            return materialized(reader(), "parsed")

        def read_or_empty(
            kind: DocumentKind, reader: Callable[[Month], DataFrame]
        ) -> DataFrame:
            return (
                folder.read_files([], kind.headers)
                if kind in pending_kinds
                else reader(month)
            )

        readers = [
            lambda: map_client_columns(
                folder.read_client_snapshot(snapshot_path(month.year))
            ),
            lambda: map_estimate_columns(
                read_or_empty(ESTIMATES, folder.read_month_estimates)
            ),
            lambda: map_invoice_columns(
                read_or_empty(INVOICES, folder.read_month_invoices)
            ),
        ]
        parsed_dfs = run_concurrently(
            folder.spark, [partial(read_and_materialize, reader) for reader in readers]
        )
        lineage_cols = {
            "batch_id": F.lit(str(month)),
            "file_year": F.lit(month.year),
            "file_month": F.lit(month.number),
        }
        snapshot_df, estimates_df, invoices_df = map(well_formed, parsed_dfs)
        documents = {
            ESTIMATES: estimates_df.withColumns(lineage_cols),
            INVOICES: invoices_df.withColumns(lineage_cols),
        }
        return cls(
            (str(month),),
            snapshot_df,
            documents,
            union_all(map(malformed_rows, parsed_dfs)),
            header_results,
            pending_kinds,
        )
