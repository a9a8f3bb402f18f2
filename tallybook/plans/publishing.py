"""Publish contact lists and monthly reports to `<output>/<name>/`, overwriting any previous output."""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.operators import contacts, monthly, rankings
from tallybook.operators.combine import union_with_label
from tallybook.scale.concurrency import run_concurrently
from tallybook.scale.scratch import cached
from tallybook.schemas import CLIENT_COLUMNS, KEYED_TABLES, MONEY_SUM
from tallybook.sources.csv_reports import write_csv_report
from tallybook.sources.keyed_table import KeyedTable
from tallybook.sources.store import Store

# List name -> (operator, input tables passed after the clients DataFrame).
CONTACT_LISTS: Mapping[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "customers": (contacts.customer_contacts, ("invoices",)),
    "leads": (contacts.lead_contacts, ("estimates", "invoices")),
    "all_clients": (contacts.all_contacts, ()),
    "clients_without_email": (contacts.missing_email_clients, ()),
    "email_issues": (contacts.malformed_email_clients, ()),
    "multiple_emails": (contacts.multi_email_clients, ()),
}

# Series name -> (aggregation, source table). Both rankings take the invoice value per client and month as input.
SERIES = {
    "clients": (monthly.clients_per_month, "clients"),
    "estimates": (monthly.estimates_per_month, "estimates"),
    "invoices": (monthly.invoices_per_month, "invoices"),
    "sum_invoices": (monthly.invoice_value_per_month, "invoices"),
}
RANKINGS = {"top5_high": rankings.top_clients, "top5_low": rankings.bottom_clients}


def publish_contact_list(
    store: Store, name: str, output: str, single_file: bool = False
) -> DataFrame:
    """Write one of `CONTACT_LISTS`, sorted by name, and return its rows."""
    build_list, tables = CONTACT_LISTS[name]
    contacts_df = build_list(
        store.read("clients").select(*CLIENT_COLUMNS), *map(store.read, tables)
    )
    sorted_df = monthly.sort_report(contacts_df, "full_name", "email_address")
    return write_csv_report(sorted_df, f"{output}/{name}", single_file)


def run_contact_exports(
    store: Store, output: str, single_file: bool = False
) -> dict[str, DataFrame]:
    """Write all six contact lists and return them keyed by name. Raises if any write fails."""
    write_tasks = [
        partial(publish_contact_list, store, name, output, single_file)
        for name in CONTACT_LISTS
    ]
    return dict(zip(CONTACT_LISTS, run_concurrently(store.spark, write_tasks)))


def publish_series(store: Store, name: str, output: str) -> DataFrame:
    """Write one of `SERIES` as `<name>_per_month`, and return its rows."""
    aggregate, table = SERIES[name]
    return _write_series(aggregate(store.read(table)), name, output)


def publish_ranking(client_months: DataFrame, name: str, output: str) -> DataFrame:
    """Write one of `RANKINGS` as `<name>_invoices_per_month`, and return its rows."""
    return _write_small_report(
        RANKINGS[name](client_months), f"{output}/{name}_invoices_per_month", "position"
    )


def run_reports(
    store: Store, output: str, as_of: date, years: Collection[int] | None = None
) -> dict[str, DataFrame]:
    """Write the six monthly reports for all years, plus `year_grid`, and return them keyed by name.

    The grid has twelve months per report for each of `years`, with months after `as_of` masked.
    """
    with (
        cached(rankings.sum_by_name_and_month(store.read("invoices"))) as sums_df,
        cached(
            rankings.known_client_value(sums_df, store.read("clients"))
        ) as client_months,
    ):
        # Reuse the cached aggregate so that all four invoice reports share a single scan.
        totals = {
            "invoices": sums_df.groupBy("month").agg(
                F.sum("invoices").alias("invoices_count")
            ),
            "sum_invoices": sums_df.groupBy("month").agg(
                F.sum("total").cast(MONEY_SUM).alias("total_invoices")
            ),
        }
        write_tasks = {
            name: partial(publish_series, store, name, output)
            for name in SERIES
            if name not in totals
        }
        write_tasks |= {
            name: partial(_write_series, totals[name], name, output) for name in totals
        }
        write_tasks |= {
            name: partial(publish_ranking, client_months, name, output)
            for name in RANKINGS
        }
        reports = dict(
            zip(write_tasks, run_concurrently(store.spark, write_tasks.values()))
        )

    def to_series(name: str) -> DataFrame:
        series = (
            rankings.ranked_value_per_month(reports[name])
            if name in RANKINGS
            else reports[name]
        )
        return series.select(
            "month", F.col(series.columns[-1]).cast(MONEY_SUM).alias("value")
        )

    all_series_df = union_with_label(
        {name: to_series(name) for name in reports}, "report"
    )
    grid_df = monthly.mask_open_year(
        monthly.year_month_grid(all_series_df, "value", years, by=["report"]), as_of
    )
    return reports | {
        "year_grid": _write_small_report(
            grid_df, f"{output}/year_grid", "report", "year", "month_number"
        )
    }


def sql_report(
    store: Store, query: str, path: str, args: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a Spark SQL query, write the result as CSV preserving row order, and return it.

    Each store table is registered as a temporary view of the same name. `args` binds named parameters such as `:year`.
    """
    for table in store.tables():
        df = (
            KeyedTable(store, table).read()
            if table in KEYED_TABLES
            else store.read(table)
        )
        df.createOrReplaceTempView(table)
    # Only a query parses inside parentheses, so DDL and DML statements are rejected before they can run.
    return write_csv_report(
        store.spark.sql(f"({query.strip().rstrip(';')}\n)", args=args), path
    )


def _write_series(series: DataFrame, name: str, output: str) -> DataFrame:
    return _write_small_report(series, f"{output}/{name}_per_month", "month")


def _write_small_report(df: DataFrame, path: str, *sort_columns: str) -> DataFrame:
    """Sort a report in a single partition and write one file. Only for reports whose size is bounded by month count."""
    sorted_df = df.repartition(1).sortWithinPartitions(
        *[F.asc_nulls_last(column) for column in sort_columns]
    )
    return write_csv_report(sorted_df, path)
