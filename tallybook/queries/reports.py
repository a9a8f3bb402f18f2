"""Monthly reports and client rankings. Functions that take an `output` folder also write their report there as CSV."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import monthly, rankings
from tallybook.plans import publishing
from tallybook.queries.defaults import AS_OF, CHART_YEARS
from tallybook.scale.scratch import scratch_folder
from tallybook.schemas import MAIN_TABLES
from tallybook.sources.tables import DataFolder

# Pre-aggregate both sides to avoid join fan-out on frequent names.
CLIENT_MONTH_REPORT = """
SELECT date_format(month_start, 'yyyy-MM') AS month, full_name,
       CAST(total * client_rows AS DECIMAL(28, 2)) AS total_value
FROM (SELECT trunc(date_issued, 'month') AS month_start, full_name, sum(total) AS total FROM invoices GROUP BY 1, 2)
JOIN (SELECT full_name, count(*) AS client_rows FROM clients GROUP BY 1) USING (full_name)
ORDER BY month NULLS LAST, full_name
"""


def clients_per_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the clients who joined in each month."""
    return _publish_series(spark, data_dir, "clients", output)


def estimates_per_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the estimates issued in each month."""
    return _publish_series(spark, data_dir, "estimates", output)


def invoices_per_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the invoices issued in each month."""
    return _publish_series(spark, data_dir, "invoices", output)


def invoice_value_per_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum invoice totals by month."""
    return _publish_series(spark, data_dir, "sum_invoices", output)


def top_five_client_months(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the first five client-month totals overall, ordered by month, then by value descending."""
    output = output or scratch_folder(spark, "output")
    return publishing.publish_ranking(
        _client_months(spark, data_dir), "top5_high", output
    )


def bottom_five_client_months(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the first five positive client-month totals overall, ordered by month, then by value ascending."""
    output = output or scratch_folder(spark, "output")
    return publishing.publish_ranking(
        _client_months(spark, data_dir), "top5_low", output
    )


def run_monthly_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Collection[int] = CHART_YEARS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write all six reports in one run and return twelve monthly rows per report and selected year."""
    store = DataFolder(spark, data_dir).working_copy(*MAIN_TABLES)
    return publishing.run_reports(
        store, output or scratch_folder(spark, "output"), as_of, years
    )["year_grid"]


def run_sql_report(
    spark: SparkSession,
    data_dir: str,
    query: str = CLIENT_MONTH_REPORT,
    path: str | None = None,
) -> DataFrame:
    """Query `clients`, `estimates` and `invoices` and save the result. Defaults to value per client and month."""
    store = DataFolder(spark, data_dir).working_copy(*MAIN_TABLES)
    return publishing.sql_report(store, query, path or scratch_folder(spark, "output"))


def clients_joined_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new client counts per month, with year, label and position columns for a timeline chart."""
    return monthly.monthly_timeline(
        monthly.clients_per_month(DataFolder(spark, data_dir).clients), "clients_joined"
    )


def top_clients_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five clients with the highest invoiced value in each month."""
    return rankings.rank_clients_per_month(_client_months(spark, data_dir))


def bottom_clients_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five clients with the lowest positive invoiced value in each month."""
    return rankings.rank_clients_per_month(_client_months(spark, data_dir), lowest=True)


def ranked_value_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoiced totals for each month's top five and bottom five clients."""
    return rankings.top_and_bottom_value(_client_months(spark, data_dir))


def invoice_value_year_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot invoiced value to one row per year and one column per month, for seasonal comparison."""
    series = monthly.invoice_value_per_month(DataFolder(spark, data_dir).invoices)
    return monthly.year_columns_grid(series, "total_invoices")


def year_over_year_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly invoiced value year over year, with year-to-date and trailing twelve-month totals."""
    return monthly.year_over_year(DataFolder(spark, data_dir).invoices)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by lifetime value, with a cumulative share to show revenue concentration."""
    return rankings.rank_by_lifetime_value(DataFolder(spark, data_dir).invoices)


def _publish_series(
    spark: SparkSession, data_dir: str, name: str, output: str | None
) -> DataFrame:
    store = DataFolder(spark, data_dir).working_copy(*MAIN_TABLES)
    return publishing.publish_series(
        store, name, output or scratch_folder(spark, "output")
    )


def _client_months(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return rankings.client_month_value(data.invoices, data.clients)
