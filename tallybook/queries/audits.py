"""Data quality checks for the exports (pre-load) and the store (post-load)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.months import Month
from tallybook.operators import export_audit, reconcile, store_audit
from tallybook.operators.combine import for_each_kind
from tallybook.plans import audits, first_load
from tallybook.plans.delivery import Delivery
from tallybook.plans.options import LoadOptions
from tallybook.queries.defaults import FIRST_LOAD_DATE, LAST_STORED_MONTH, NEW_MONTH
from tallybook.schemas import INVOICES
from tallybook.sources.export_archive import restore_export_folder
from tallybook.sources.tables import DataFolder


def malformed_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the records that have more or fewer fields than their file's header."""
    data = DataFolder(spark, data_dir)
    return audits.quarantine_malformed_records(data.working_copy(), *data.archive)


def export_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's missing and unknown headers to detect schema drift in the source app."""
    return export_audit.header_drift(*DataFolder(spark, data_dir).archive)


def export_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage by month, flagging months that were missed or downloaded twice during manual export."""
    return export_audit.month_coverage(*DataFolder(spark, data_dir).archive)


def overlapping_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document files that overlap with another file and would create duplicates in an initial load."""
    files_df, records_df = DataFolder(spark, data_dir).archive
    folder = restore_export_folder(
        files_df.filter(~F.col("file_path").startswith("clients/")), records_df
    )
    loadable_paths = first_load.list_loadable_files(
        folder, LoadOptions(FIRST_LOAD_DATE)
    )
    return export_audit.repeated_records(
        files_df.filter(F.col("file_path").isin(loadable_paths)), records_df
    )


def reconcile_loaded_months(
    spark: SparkSession, data_dir: str, month: Month = LAST_STORED_MONTH
) -> DataFrame:
    """Reconcile the store and re-exports in both directions by document number, through the last stored `month`."""
    data = DataFolder(spark, data_dir)
    return for_each_kind(
        data.documents,
        lambda df, kind: store_audit.reconcile_with_export(
            df, data.export(kind), kind, month
        ),
    )


def unreadable_document_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported amounts and dates that fail to parse, so that they can be corrected before loading."""
    return for_each_kind(
        DataFolder(spark, data_dir).exports, export_audit.unreadable_values
    )


def blank_name_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported documents with a null or blank client name, which an initial load drops."""
    return for_each_kind(DataFolder(spark, data_dir).exports, export_audit.blank_names)


def late_document_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in months from issue to export, showing how long late-arriving data affects a monthly report."""
    return for_each_kind(
        DataFolder(spark, data_dir).exports,
        lambda df, _: export_audit.arrival_delays(df),
    )


def client_cleaning_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the effect of the two text cleaners on each client column: changed, emptied and distinct value counts."""
    return export_audit.cleaning_profile(DataFolder(spark, data_dir).snapshot)


def monthly_load_audit(
    spark: SparkSession, data_dir: str, month: Month = NEW_MONTH
) -> DataFrame:
    """Save and return a month's client load metrics: rows read, and unique, new, orphaned and inserted names."""
    data = DataFolder(spark, data_dir)
    delivery = Delivery.from_tables(data.snapshot, data.exports, [month])
    return audits.audit_month(data.working_copy("clients"), delivery).drop("batch_id")


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client names on stored documents that have no match in the clients table."""
    data = DataFolder(spark, data_dir)
    return for_each_kind(
        data.documents,
        lambda df, _: reconcile.find_foreign_key_violations(df, data.clients),
    )


def repeated_document_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate document numbers in the store, distinguishing duplicate loads from conflicting documents."""
    return for_each_kind(
        DataFolder(spark, data_dir).documents, store_audit.repeated_numbers
    )


def document_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored documents whose total does not equal subtotal plus tax."""
    return for_each_kind(
        DataFolder(spark, data_dir).documents, store_audit.amount_mismatches
    )


def reexported_invoice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored invoice values that differ from a later export, to preview what a merge would overwrite."""
    data = DataFolder(spark, data_dir)
    return store_audit.find_changes_since_load(
        data.invoices, data.export(INVOICES), INVOICES
    )


def stale_join_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the client join dates that a backfill would change, per load date."""
    data = DataFolder(spark, data_dir)
    return store_audit.summarize_join_date_drift(data.clients, data.estimates)


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the stored invoice number sequence, which indicate invoices that were deleted or never loaded."""
    return store_audit.find_number_gaps(DataFolder(spark, data_dir).invoices, INVOICES)
