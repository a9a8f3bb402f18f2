"""Sales analytics on the stored documents: leads, customers and accounts receivable."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import accounts, funnel, sketches
from tallybook.queries.defaults import AS_OF
from tallybook.sources.tables import DataFolder


def client_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's segment (customer, lead or inactive), document counts, totals and latest activity."""
    data = DataFolder(spark, data_dir)
    return funnel.client_overview(data.clients, data.estimates, data.invoices)


def lead_conversion_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate and time to conversion for each monthly lead cohort."""
    data = DataFolder(spark, data_dir)
    return funnel.conversion_by_cohort(data.estimates, data.invoices)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention and repeat revenue for each annual customer cohort."""
    return funnel.retention_by_cohort(DataFolder(spark, data_dir).invoices)


def invoice_to_estimate_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each invoice to its client's latest preceding estimate to compare billed and quoted amounts."""
    data = DataFolder(spark, data_dir)
    return funnel.match_invoices_to_estimates(data.invoices, data.estimates)


def estimate_revision_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each client's estimates into revision runs, since every edit creates a new estimate and inflates counts."""
    return funnel.revision_runs(DataFolder(spark, data_dir).estimates)


def open_hot_leads(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return clients to follow up with: those with an estimate in the last 90 days and no invoice since."""
    data = DataFolder(spark, data_dir)
    return funnel.find_hot_leads(data.clients, data.estimates, data.invoices, as_of)


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each client's outstanding invoice balance by aging bucket."""
    return accounts.aged_receivables(DataFolder(spark, data_dir).invoices, as_of)


def sales_tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up invoiced subtotal and tax by client state and quarter, with state totals and a grand total."""
    data = DataFolder(spark, data_dir)
    return accounts.tax_by_state(data.invoices, data.clients)


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of clients with a document, per month, per year and overall."""
    data = DataFolder(spark, data_dir)
    return sketches.active_clients(data.estimates, data.invoices)


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of invoice totals, per month and overall."""
    return sketches.total_quantiles(DataFolder(spark, data_dir).invoices)


def approx_busiest_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: names on at least 0.5% of all estimates, such as large accounts and placeholder names."""
    return sketches.busiest_clients(DataFolder(spark, data_dir).estimates)
