"""Monthly time series aggregations and their report layouts.

A series is `(month, value)`, where `month` is a string such as 2025-07. Its size depends on the number of months
rather than the size of the store, so the unpartitioned windows here process only a few hundred rows.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.months import MONTH_LABELS, month_start, format_month
from tallybook.functions.values import money_or_zero, sum_or_zero
from tallybook.schemas import MONEY_SUM


def aggregate_by_month(
    df: DataFrame, date_column: str, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by the month of `date_column`. Null dates form a null month, and months without rows are omitted."""
    aggregated = df.groupBy(month_start(date_column).alias("month"), *by).agg(
        *aggregates
    )
    return aggregated.withColumn("month", format_month("month"))


def sort_report(report: DataFrame, *columns: str) -> DataFrame:
    """Sort a report by `columns` in ascending code point order, nulls last.

    Ties are broken by source partition id, so rows with a heavily skewed sort key still spread across tasks.
    """
    return report.orderBy(
        *[F.asc_nulls_last(column) for column in columns], F.spark_partition_id()
    )


def clients_per_month(clients: DataFrame) -> DataFrame:
    """Count client rows by join month, excluding those with a null join date."""
    return aggregate_by_month(
        clients.filter(F.isnotnull("join_date")),
        "join_date",
        F.count("*").alias("clients_joined"),
    )


def estimates_per_month(estimates: DataFrame) -> DataFrame:
    """Count estimates by issue month. Each revision is counted separately."""
    return aggregate_by_month(
        estimates, "date_issued", F.count("*").alias("estimates_count")
    )


def invoices_per_month(invoices: DataFrame) -> DataFrame:
    """Count invoices by issue month."""
    return invoice_totals(invoices).select("month", "invoices_count")


def invoice_value_per_month(invoices: DataFrame) -> DataFrame:
    """Sum invoice totals by issue month. The sum is null if all of a month's totals are null."""
    return invoice_totals(invoices).select("month", "total_invoices")


def invoice_totals(invoices: DataFrame) -> DataFrame:
    """Return the invoice count and total value for each issue month."""
    invoice_count = F.count("*").alias("invoices_count")
    total_value = F.sum("total").alias("total_invoices")
    return aggregate_by_month(invoices, "date_issued", invoice_count, total_value)


def add_to_totals(totals: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add new invoices to existing `invoice_totals` by issue month, and return the values before and after."""
    combined = totals.withColumn("is_new", F.lit(False))
    combined = combined.unionByName(
        invoice_totals(invoices).withColumn("is_new", F.lit(True))
    )
    is_existing = ~F.col("is_new")
    return combined.groupBy("month").agg(
        F.sum(F.when(is_existing, F.col("invoices_count")).otherwise(0)).alias(
            "count_before"
        ),
        sum_or_zero(F.when(is_existing, F.col("total_invoices"))).alias("value_before"),
        F.sum("invoices_count").alias("invoices_count"),
        sum_or_zero("total_invoices").alias("total_invoices"),
        F.bool_or("is_new").alias("touched"),
    )


def _year(month_column: str = "month") -> Column:
    return F.substring_index(month_column, "-", 1).cast("int")


def _month_number(month_column: str = "month") -> Column:
    return F.substring_index(month_column, "-", -1).cast("int")


def _collect_monthly_values(
    series: DataFrame,
    value_column: str,
    years: Collection[int] | None,
    by: Sequence[str],
) -> DataFrame:
    """Collect each year of the series into a 12-element `values` array. Missing months become 0; nulls stay null."""
    with_year = series.filter(F.isnotnull("month")).withColumn("year", _year())
    filtered = (
        with_year if years is None else with_year.filter(F.col("year").isin(*years))
    )
    by_month = F.map_from_entries(
        F.collect_list(F.struct(_month_number(), value_column))
    )
    month_map = F.col("by_month")
    values = F.transform(
        F.sequence(F.lit(1), F.lit(12)),
        lambda month_number: F.when(
            F.map_contains_key(month_map, month_number), month_map[month_number]
        ).otherwise(0),
    )
    return (
        filtered.groupBy(*by, "year")
        .agg(by_month.alias("by_month"))
        .select(*by, "year", values.alias("values"))
    )


def year_month_grid(
    series: DataFrame,
    value_column: str,
    years: Collection[int] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return twelve `(year, month_number, value)` rows for each year in the series, optionally limited to `years`.

    The `by` columns identify each series when the input holds several.
    """
    exploded = _collect_monthly_values(series, value_column, years, by).select(
        *by, "year", F.posexplode("values")
    )
    return exploded.select(
        *by,
        "year",
        (F.col("pos") + 1).alias("month_number"),
        F.col("col").alias("value"),
    )


def year_columns_grid(
    series: DataFrame, value_column: str, years: Collection[int] | None = None
) -> DataFrame:
    """Return `year_month_grid` in wide format: one row per year, with columns `value_jan` to `value_dec`."""
    values = F.col("values")
    columns = [
        values[index].alias(f"value_{label.lower()}")
        for index, label in enumerate(MONTH_LABELS)
    ]
    return _collect_monthly_values(series, value_column, years, by=()).select(
        "year", *columns
    )


def mask_open_year(grid: DataFrame, as_of: date) -> DataFrame:
    """Set values after the `as_of` month to null, so that a chart ends there instead of dropping to 0."""
    is_future = (
        12 * F.col("year") + F.col("month_number") > 12 * as_of.year + as_of.month
    )
    return grid.withColumn("value", F.when(~is_future, F.col("value")))


def monthly_timeline(series: DataFrame, value_column: str) -> DataFrame:
    """Add chart axis columns to each month of a series: year, month label and zero-based position."""
    return series.filter(F.isnotnull("month")).select(
        "month",
        _year().alias("year"),
        F.element_at(F.lit(list(MONTH_LABELS)), _month_number()).alias("month_label"),
        (F.row_number().over(Window.orderBy(_year(), _month_number())) - 1).alias(
            "position"
        ),
        value_column,
    )


def fill_missing_months(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fill gaps between the first and last month with rows of nulls. Here `month` must be a month start date."""
    month = F.col("month")
    next_month = F.lead(month).over(Window.partitionBy(*by).orderBy(month))
    spans = df.withColumn("_until", F.coalesce(F.add_months(next_month, -1), month))
    exploded = spans.withColumn(
        "_step",
        F.explode(F.sequence(F.lit(0), F.months_between("_until", month).cast("int"))),
    )
    is_original = F.col("_step") == 0
    values = [
        F.when(is_original, F.col(name)).alias(name)
        for name in df.columns
        if name not in ("month", *by)
    ]
    return exploded.select(*by, F.add_months(month, "_step").alias("month"), *values)


def year_over_year(invoices: DataFrame) -> DataFrame:
    """Compare monthly invoiced value with the prior year, and add year-to-date and trailing 12-month sums."""
    dated = invoices.filter(F.isnotnull("date_issued"))
    monthly_totals = dated.groupBy(month_start("date_issued").alias("month")).agg(
        F.sum("total").alias("value")
    )
    series = fill_missing_months(monthly_totals).withColumn(
        "value", money_or_zero("value")
    )

    month_window = Window.orderBy("month")
    ytd_window = Window.partitionBy(F.year("month")).orderBy("month")
    value = F.col("value")
    prior = F.col("prior_year_value")
    metrics = series.withColumns(
        {
            "prior_year_value": F.lag(value, 12).over(month_window),
            "year_to_date": F.sum(value).over(ytd_window).cast(MONEY_SUM),
            "trailing_12": F.sum(value)
            .over(month_window.rowsBetween(-11, 0))
            .cast(MONEY_SUM),
        }
    )
    growth = F.when(prior > 0, (value - prior).cast("double") / prior.cast("double"))
    return metrics.select(
        format_month("month").alias("month"),
        value,
        prior,
        growth.alias("growth"),
        "year_to_date",
        "trailing_12",
    )
