"""Mailing lists and email data quality checks. Each `export_` function also writes its list as CSV."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import contacts
from tallybook.operators.combine import union_with_label
from tallybook.plans import publishing
from tallybook.scale.scratch import scratch_folder
from tallybook.schemas import MAIN_TABLES
from tallybook.sources.tables import DataFolder


def export_customer_contacts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export `customers`: clients with an invoice and a valid email, deduplicated by email."""
    return _export(spark, data_dir, "customers", output)


def export_lead_contacts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export `leads`: clients with an estimate, no invoice and a valid email, deduplicated by email."""
    return _export(spark, data_dir, "leads", output)


def export_all_contacts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export `all_clients`: one row per valid email, with the client name that sorts first."""
    return _export(spark, data_dir, "all_clients", output)


def export_clients_without_email(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export `clients_without_email`: full client rows with a null email."""
    return _export(spark, data_dir, "clients_without_email", output)


def export_email_issues(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export `email_issues`: full client rows whose email contains an invalid character."""
    return _export(spark, data_dir, "email_issues", output)


def export_multiple_emails(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export `multiple_emails`: one full client row per distinct email value containing more than one @."""
    return _export(spark, data_dir, "multiple_emails", output)


def run_contact_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all six lists in one run and return their client names and emails, labeled by `list_name`."""
    store = DataFolder(spark, data_dir).working_copy(*MAIN_TABLES)
    contact_lists = publishing.run_contact_exports(
        store, output or scratch_folder(spark, "output")
    )
    return union_with_label(
        {
            name: df.select("full_name", "email_address")
            for name, df in contact_lists.items()
        },
        "list_name",
    )


def recover_email_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid addresses from exported email fields that fail mailing list validation."""
    return contacts.recovered_addresses(DataFolder(spark, data_dir).snapshot)


def shared_email_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails shared by multiple clients, for which mailing list deduplication keeps only one client."""
    data = DataFolder(spark, data_dir)
    return contacts.find_shared_emails(data.clients, data.estimates, data.invoices)


def emails_broken_by_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients excluded from the mailing lists only because a load replaced an underscore in their email."""
    data = DataFolder(spark, data_dir)
    return contacts.find_emails_broken_by_cleaning(data.clients, data.snapshot)


def _export(
    spark: SparkSession, data_dir: str, name: str, output: str | None
) -> DataFrame:
    store = DataFolder(spark, data_dir).working_copy(*MAIN_TABLES)
    return publishing.publish_contact_list(
        store, name, output or scratch_folder(spark, "output")
    )
