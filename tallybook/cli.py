"""Load exports of clients, estimates and invoices into a store, and write lists and reports from it."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallybook.errors import LoadValidationError
from tallybook.functions.months import Month
from tallybook.functions.values import DATE_FORMATS
from tallybook.plans import (
    audits,
    change_feed,
    checked_staging,
    database_copy,
    first_load,
    maintenance,
    month_end,
    monthly_load,
    publishing,
    staging,
    undo,
)
from tallybook.plans.options import LoadOptions, parse_load_date
from tallybook.queries.catalog import all_queries
from tallybook.schemas import DOCUMENT_KINDS, INVOICES
from tallybook.session import build_session
from tallybook.sources.csv_reports import save_csv_report
from tallybook.sources.database import SETTINGS_PREFIX, Database
from tallybook.sources.export_folder import ExportFolder
from tallybook.sources.filesystem import FileSystem
from tallybook.sources.store import Store
from tallybook.streaming.jobs import STREAMED_TABLES, StreamingJobRunner

log = logging.getLogger("tallybook")

ROWS_SHOWN = 200


def _run_initial_load(spark: SparkSession, args: Namespace) -> None:
    """Build the store from the client snapshot and the historical monthly files."""
    first_load.run_first_load(
        Store(spark, args.store), _open_exports(spark, args), _options(args)
    )


def _reload_files(spark: SparkSession, args: Namespace) -> None:
    """Reload corrected history files, leaving data from other files unchanged."""
    first_load.reload_history_files(
        _store(spark, args), _open_exports(spark, args), args.files, _options(args)
    )


def _run_monthly_load(spark: SparkSession, args: Namespace) -> None:
    """Load one month: new clients, then estimates and invoices."""
    counts_df = monthly_load.run_month(
        _store(spark, args),
        _open_exports(spark, args),
        args.month,
        _options(args),
        args.reload,
    )
    counts_df.orderBy("target").show(truncate=False)


def _load_pending_months(spark: SparkSession, args: Namespace) -> None:
    """Load all pending months from the export folder in chronological order."""
    counts_df = monthly_load.run_new_months(
        _store(spark, args), _open_exports(spark, args), _options(args)
    )
    counts_df.orderBy("batch_id", "target").show(ROWS_SHOWN, truncate=False)


def _backfill_join_dates(spark: SparkSession, args: Namespace) -> None:
    """Backfill join dates for clients loaded on a given date, using their earliest estimate."""
    maintenance.backfill_join_dates(_store(spark, args), args.date)


def _release_quarantined(spark: SparkSession, args: Namespace) -> None:
    """Load quarantined documents whose client now exists."""
    for kind in DOCUMENT_KINDS:
        released_df = maintenance.release_quarantined(
            _store(spark, args), kind, LoadOptions(args.date)
        )
        log.info("Released %d %s", released_df.count(), kind.name)


def _rollback_load(spark: SparkSession, args: Namespace) -> None:
    """Roll back and archive all rows loaded on a given date, except clients that other loads depend on."""
    undo.undo_load(_store(spark, args), args.day).groupBy(
        "target", "action"
    ).count().orderBy("target").show()


def _diff_client_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Save a change feed of clients added, removed, renamed or updated between two snapshots."""
    _show_change_counts(
        change_feed.derive_change_feed(
            _store(spark, args), _open_exports(spark, args), args.older, args.newer
        )
    )


def _merge_clients(spark: SparkSession, args: Namespace) -> None:
    """Upsert clients from the latest snapshot."""
    snapshot_df = staging.read_latest_snapshot(_open_exports(spark, args))
    _show_change_counts(
        maintenance.upsert_snapshot(_store(spark, args), snapshot_df, _options(args))
    )


def _merge_invoices(spark: SparkSession, args: Namespace) -> None:
    """Merge re-exported months into the stored invoices, keyed by invoice number."""
    export_df = staging.read_monthly_files(
        _open_exports(spark, args), INVOICES, args.months
    )
    _show_change_counts(
        maintenance.merge_reexported(_store(spark, args), export_df, _options(args))
    )


def _merge_name_variants(spark: SparkSession, args: Namespace) -> None:
    """Merge clients whose names differ only in case or whitespace, and save a list of the merged names."""
    save_csv_report(
        maintenance.consolidate_names(_store(spark, args)).orderBy("old_name"),
        args.output,
    )


def _deduplicate_documents(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate documents that were loaded more than once."""
    for kind in DOCUMENT_KINDS:
        removed_counts_df = maintenance.remove_duplicate_loads(
            _store(spark, args), kind
        )
        log.info(
            "Removed %d %s",
            sum(row.rows_removed for row in removed_counts_df.collect()),
            kind.name,
        )


def _write_contact_lists(spark: SparkSession, args: Namespace) -> None:
    """Write the six contact and email-quality lists."""
    publishing.run_contact_exports(_store(spark, args), args.output, args.single_file)


def _write_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the six monthly reports and their year-by-month grid."""
    publishing.run_reports(_store(spark, args), args.output, args.date, args.years)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query against the store's tables and save the result."""
    publishing.sql_report(_store(spark, args), args.query, args.output)


def _run_month_end_close(spark: SparkSession, args: Namespace) -> None:
    """Load one month, backfill join dates, and write all lists and reports."""
    store = _store(spark, args)
    folder = _open_exports(spark, args)
    summary_df = month_end.close_month(
        store, folder, args.month, _options(args), args.output, args.years
    )
    summary_df.orderBy("step", "item", "metric").show(ROWS_SHOWN, truncate=False)


def _check_exports(spark: SparkSession, args: Namespace) -> None:
    """Report header drift, missing months, duplicate files and malformed records, without loading anything."""
    audits.check_export_folder(_open_exports(spark, args), args.output, _options(args))


def _stage_exports(spark: SparkSession, args: Namespace) -> None:
    """Stage the export folder in the store as raw text, for the named queries that read exports."""
    staging.stage_exports(_store(spark, args), _open_exports(spark, args))


def _stage_files(spark: SparkSession, args: Namespace) -> None:
    """Copy each CSV file into the matching staging table, rejecting files that are missing a key column."""
    files_df = checked_staging.stage_checked_files(
        Store(spark, args.store), _open_exports(spark, args), args.strict
    )
    files_df.orderBy("file_path").show(ROWS_SHOWN, truncate=False)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a store table by streaming export rows from an inbox folder."""
    runner = StreamingJobRunner(Store(spark, args.store), args.every)
    runner.follow_inbox(
        args.table, _require_folder(spark, args.inbox), _options(args)
    ).awaitTermination()


def _import_database(spark: SparkSession, args: Namespace) -> None:
    """Copy clients, estimates and invoices from a database into the store."""
    database_copy.import_tables(
        Store(spark, args.store), _get_database(spark), dict(args.rename)
    )


def _export_database(spark: SparkSession, args: Namespace) -> None:
    """Append clients, estimates and invoices to a database."""
    database_copy.export_tables(_store(spark, args), _get_database(spark), args.batches)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a read-only named query against a store or a folder of Parquet tables and save the result."""
    query = all_queries()[args.name]
    query_params = {
        name: value
        for name in ("month", "year", "as_of")
        if (value := getattr(args, name))
    }
    if unknown := sorted(
        set(query_params).difference(inspect.signature(query).parameters)
    ):
        raise SystemExit(
            f"The query {args.name} takes no --{unknown[0].replace('_', '-')}"
        )
    save_csv_report(
        query(spark, _require_folder(spark, args.data), **query_params), args.output
    )


OPTIONS = {
    "--store": {"required": True, "help": "the folder of the store"},
    "--exports": {
        "required": True,
        "help": "the folder that holds clients/, estimates/ and invoices/",
    },
    "--output": {"required": True, "help": "the folder for the CSV output"},
    "--data": {"required": True, "help": "a store, or a folder of Parquet tables"},
    "--inbox": {
        "required": True,
        "help": "the folder that holds client_export/, estimate_export/ or invoice_export/",
    },
    "--every": {
        "help": "how often to look for new files, such as '1 minute'; by default, stop once caught up"
    },
    "--month": {
        "required": True,
        "type": Month.parse,
        "help": "the month to work on, such as 2025-7",
    },
    "--months": {
        "required": True,
        "nargs": "+",
        "type": Month.parse,
        "help": "the months that were exported again",
    },
    "--year": {"type": int, "help": "the year to work on"},
    "--as-of": {"type": parse_load_date, "help": "the day to report on"},
    "--date": {
        "type": parse_load_date,
        "help": "the day of the run, as YYYY_MM_DD or YYYY-MM-DD; today by default",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail before writing if any input is bad; set nothing aside",
    },
    "--reload": {
        "action": "store_true",
        "help": "replace the documents of a month that is loaded already",
    },
    "--date-formats": {
        "nargs": "+",
        "default": DATE_FORMATS,
        "help": "how the exports write dates, such as d.M.yyyy",
    },
    "--rename": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("FOUND", "KNOWN"),
        "help": "read the header or column FOUND as KNOWN; may be repeated",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write each list as one file; for lists that one task can write",
    },
    "--years": {
        "nargs": "+",
        "type": int,
        "help": "the years of the grid; all by default",
    },
    "--batches": {"nargs": "+", "help": "only these batches, such as 2025-07"},
    "day": {
        "type": parse_load_date,
        "help": "the day of the load, as YYYY_MM_DD or YYYY-MM-DD",
    },
    "files": {
        "nargs": "+",
        "help": "paths in the export folder, such as estimates/2021-3.csv",
    },
    "older": {"help": "the path of the older snapshot in the export folder"},
    "newer": {"help": "the path of the newer one"},
    "query": {"help": "the text of the query"},
    "table": {"choices": STREAMED_TABLES, "help": "the table to keep current"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

_LOAD_OPTIONS = (
    "--exports",
    "--store",
    "--date",
    "--strict",
    "--date-formats",
    "--rename",
)

COMMANDS = {
    "first-load": (_run_initial_load, _LOAD_OPTIONS),
    "reload-files": (_reload_files, ("files", *_LOAD_OPTIONS)),
    "monthly-load": (_run_monthly_load, (*_LOAD_OPTIONS, "--month", "--reload")),
    "catch-up": (_load_pending_months, _LOAD_OPTIONS),
    "backfill": (_backfill_join_dates, ("--store", "--date")),
    "release": (_release_quarantined, ("--store", "--date")),
    "undo": (_rollback_load, ("day", "--store")),
    "client-changes": (
        _diff_client_snapshots,
        ("older", "newer", "--exports", "--store", "--rename"),
    ),
    "merge-clients": (_merge_clients, ("--exports", "--store", "--date", "--rename")),
    "merge-invoices": (
        _merge_invoices,
        ("--exports", "--store", "--months", "--date", "--date-formats", "--rename"),
    ),
    "merge-names": (_merge_name_variants, ("--store", "--output")),
    "remove-doubles": (_deduplicate_documents, ("--store",)),
    "contacts": (_write_contact_lists, ("--store", "--output", "--single-file")),
    "reports": (_write_reports, ("--store", "--output", "--date", "--years")),
    "sql": (_sql, ("--store", "--output", "query")),
    "close": (_run_month_end_close, (*_LOAD_OPTIONS, "--month", "--output", "--years")),
    "check-exports": (
        _check_exports,
        ("--exports", "--output", "--date-formats", "--rename"),
    ),
    "stage-exports": (_stage_exports, ("--exports", "--store", "--rename")),
    "stage-files": (_stage_files, ("--exports", "--store", "--strict", "--rename")),
    "stream": (_stream, ("table", "--inbox", "--store", "--every", "--date")),
    "import-database": (_import_database, ("--store", "--rename")),
    "export-database": (_export_database, ("--store", "--batches")),
    "query": (
        _run_query,
        ("name", "--data", "--output", "--month", "--year", "--as-of"),
    ),
}

# (command, option) pairs for which a normally required option is optional.
OPTIONAL = {("query", "--month")}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per `COMMANDS` entry, using each handler's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="tallybook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            overrides = {"required": False} if (name, option) in OPTIONAL else {}
            subparser.add_argument(option, **(OPTIONS[option] | overrides))
        subparser.set_defaults(
            run=handler,
            date=date.today(),
            rename=[],
            strict=False,
            date_formats=DATE_FORMATS,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Logs a short error and returns 1 if the input is rejected."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (
        LoadValidationError,
        FileNotFoundError,
        FileExistsError,
        AnalysisException,
    ) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _require_folder(spark: SparkSession, folder: str) -> str:
    """Return `folder`, or raise `FileNotFoundError` if it does not exist.

    A mistyped path would otherwise be treated as an empty folder, and empty reports would overwrite valid ones.
    """
    if not FileSystem(spark, folder).exists(folder):
        raise FileNotFoundError(f"{folder} does not exist")
    return folder


def _store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, _require_folder(spark, args.store))


def _open_exports(spark: SparkSession, args: Namespace) -> ExportFolder:
    return ExportFolder(
        spark, _require_folder(spark, args.exports), header_aliases=dict(args.rename)
    )


def _options(args: Namespace) -> LoadOptions:
    return LoadOptions(args.date, args.strict, tuple(args.date_formats))


def _show_change_counts(changes_df: DataFrame) -> None:
    changes_df.groupBy("change").count().orderBy("change").show()


def _get_database(spark: SparkSession) -> Database:
    if database := Database.from_session(spark):
        return database
    raise SystemExit(f"Name the database with the Spark setting {SETTINGS_PREFIX}.url")
