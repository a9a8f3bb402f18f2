"""Client rankings by invoiced value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.values import sum_or_zero
from tallybook.operators.combine import union_all
from tallybook.operators.monthly import aggregate_by_month
from tallybook.scale.ordering import ordered_scan
from tallybook.schemas import MONEY_SUM

RANKING_SIZE = 5


def join_client_counts(invoice_sums: DataFrame, clients: DataFrame) -> DataFrame:
    """Inner join invoice sums to the number of client rows per name, added as `client_rows`.

    Joining the raw tables would fan out each invoice to every matching client row. The count carries the same
    information, and pre-aggregating by name and month leaves only a few rows to join, even for the largest client.
    """
    return invoice_sums.join(
        clients.groupBy("full_name").agg(F.count("*").alias("client_rows")), "full_name"
    )


def sum_by_name_and_month(invoices: DataFrame) -> DataFrame:
    """Aggregate invoice count and total by month and name. Every invoice report can be derived from the result."""
    aggregates = F.count("*").alias("invoices"), F.sum("total").alias("total")
    return aggregate_by_month(invoices, "date_issued", *aggregates, by=["full_name"])


def client_month_value(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the invoiced value per month and known client. A client stored twice is counted twice."""
    return known_client_value(sum_by_name_and_month(invoices), clients)


def known_client_value(invoice_sums: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute `client_month_value` from the output of `sum_by_name_and_month`."""
    total_value = (F.col("total") * F.col("client_rows")).cast(MONEY_SUM)
    return join_client_counts(invoice_sums, clients).select(
        "month", "full_name", total_value.alias("total_value")
    )


def filter_positive_client_months(client_months: DataFrame) -> DataFrame:
    """Keep only the months in which a client's invoices and credits have a positive net value."""
    return client_months.filter(F.col("total_value") > 0)


def _top_n_overall(
    client_months: DataFrame, value_order: Column, size: int
) -> DataFrame:
    sort_order = [F.asc_nulls_last("month"), value_order, F.asc("full_name")]
    top_rows = client_months.orderBy(*sort_order).limit(size)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("position"), "*"
    )


def top_clients(client_months: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the first `size` rows overall, ordered by month and then descending value (null values first).

    For a ranking within each month, see `rank_clients_per_month`.
    """
    return _top_n_overall(client_months, F.desc_nulls_first("total_value"), size)


def bottom_clients(client_months: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the first `size` rows overall with a positive value, ordered by month and then ascending value."""
    return _top_n_overall(
        filter_positive_client_months(client_months), F.asc("total_value"), size
    )


def rank_clients_per_month(
    client_months: DataFrame, lowest: bool = False, size: int = RANKING_SIZE
) -> DataFrame:
    """Return each month's `size` clients with the highest value, or the lowest positive value if `lowest` is set.

    Spark also applies the rank limit before the shuffle, so each task emits at most `size` rows per month.
    """
    candidates = (
        filter_positive_client_months(client_months) if lowest else client_months
    )
    value_order = F.asc("total_value") if lowest else F.desc_nulls_last("total_value")
    position = F.row_number().over(
        Window.partitionBy("month").orderBy(value_order, "full_name")
    )
    ranked = candidates.select(
        "month", position.alias("position"), "full_name", "total_value"
    )
    return ranked.filter(F.col("position") <= size)


def ranked_value_per_month(
    ranking: DataFrame, value_columns: tuple[str, ...] = ("total_value",)
) -> DataFrame:
    """Sum a ranking into a monthly series, excluding null months. Months with only null values sum to 0."""
    dated = ranking.filter(F.isnotnull("month"))
    return dated.groupBy("month").agg(
        *[sum_or_zero(column).alias(column) for column in value_columns]
    )


def top_and_bottom_value(
    client_months: DataFrame, size: int = RANKING_SIZE
) -> DataFrame:
    """Return each month's total invoiced value for its top clients and for its bottom clients."""
    top = rank_clients_per_month(client_months, size=size).withColumnRenamed(
        "total_value", "top_value"
    )
    bottom = rank_clients_per_month(client_months, True, size).withColumnRenamed(
        "total_value", "bottom_value"
    )
    return ranked_value_per_month(
        union_all([top, bottom]), ("top_value", "bottom_value")
    )


def rank_by_lifetime_value(invoices: DataFrame) -> DataFrame:
    """Rank names with a positive lifetime value in descending order, with a running total and cumulative share."""
    per_name = (
        invoices.filter(F.isnotnull("full_name"))
        .groupBy("full_name")
        .agg(F.sum("total").alias("invoiced"))
    )
    positive = per_name.filter(F.col("invoiced") > 0)
    ranked = ordered_scan(
        positive,
        [F.desc("invoiced"), "full_name"],
        running_sums={"running_total": "invoiced"},
    )

    running_total = F.col("running_total").cast(MONEY_SUM)
    grand_total = ranked.agg(F.sum("invoiced").cast("double")).scalar()
    return ranked.select(
        "full_name",
        "position",
        "invoiced",
        running_total.alias("running_total"),
        (running_total.cast("double") / grand_total).alias("running_share"),
    )
