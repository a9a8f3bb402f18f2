"""Estimate-to-invoice funnel analysis per client.

Clients with skewed document counts are pre-aggregated to one row per day before any ordered window, which bounds
each window partition by the number of days rather than documents. Other clients skip that extra shuffle.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.emails import is_valid_email
from tallybook.functions.values import sum_or_zero
from tallybook.operators.combine import union_with_label, union_all
from tallybook.operators.monthly import aggregate_by_month
from tallybook.scale.key_filter import split_skewed_names
from tallybook.scale.lookup import lookup_join

CONVERSION_DAYS = 90
REVISION_DAYS = 30
HOT_LEAD_DAYS = 90


def client_overview(
    clients: DataFrame, estimates: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Summarize segment, document counts and amounts per client name, using a single aggregation and no join."""
    total, side = F.col("total"), F.col("side")
    sources = {
        "client": clients.select("full_name"),
        "estimate": estimates.select(
            "full_name", "date_issued", total.alias("estimated")
        ),
        "invoice": invoices.select(
            "full_name",
            "date_issued",
            total.alias("invoiced"),
            F.col("payment_received_less_refunds").alias("paid"),
        ),
    }
    activity = union_with_label(sources, "side").filter(F.isnotnull("full_name"))
    estimates_count = F.count_if(side == "estimate")
    invoices_count = F.count_if(side == "invoice")
    per_name = activity.groupBy("full_name").agg(
        F.when(invoices_count > 0, "customer")
        .when(estimates_count > 0, "lead")
        .otherwise("inactive")
        .alias("segment"),
        estimates_count.alias("estimates_count"),
        invoices_count.alias("invoices_count"),
        *[
            sum_or_zero(amount).alias(amount)
            for amount in ("estimated", "invoiced", "paid")
        ],
        F.max("date_issued").alias("last_activity"),
        F.bool_or(side == "client").alias("is_client"),
    )
    return per_name.filter("is_client").drop("is_client")


def _filter_dated_documents(documents: DataFrame) -> DataFrame:
    return documents.filter(F.isnotnull("full_name") & F.isnotnull("date_issued"))


def add_days_to_conversion(leads: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add `days` from each lead's `start_date` to its next invoice, or null if none. Expects one row per name."""
    invoice_dates = (
        _filter_dated_documents(invoices)
        .groupBy("full_name")
        .agg(F.collect_set("date_issued").alias("_invoice_days"))
    )
    next_invoice = F.array_min(
        F.filter("_invoice_days", lambda day: day >= F.col("start_date"))
    )
    joined = leads.join(invoice_dates, "full_name", "left")
    return joined.withColumn("days", F.datediff(next_invoice, "start_date")).drop(
        "_invoice_days"
    )


def conversion_by_cohort(estimates: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute conversion counts, rate and median days to conversion, by month of first estimate."""
    leads = (
        _filter_dated_documents(estimates)
        .groupBy("full_name")
        .agg(F.min("date_issued").alias("start_date"))
    )
    # The exact median keeps one counter per distinct number of days, not one entry per lead.
    cohorts = aggregate_by_month(
        add_days_to_conversion(leads, invoices),
        "start_date",
        F.count("*").alias("leads"),
        F.count("days").alias("converted"),
        F.count_if(F.col("days") <= CONVERSION_DAYS).alias("converted_90d"),
        (F.count("days") / F.count("*")).alias("conversion_rate"),
        F.median("days").alias("median_days"),
    )
    return cohorts.withColumnRenamed("month", "cohort")


def retention_by_cohort(invoices: DataFrame) -> DataFrame:
    """Compute yearly customer retention and invoiced value, by year of first invoice."""
    by_name_and_year = _filter_dated_documents(invoices).groupBy(
        "full_name", F.year("date_issued").alias("year")
    )
    cohort = F.min("year").over(Window.partitionBy("full_name"))
    yearly_totals = by_name_and_year.agg(F.sum("total").alias("total")).withColumn(
        "cohort", cohort
    )
    cohorts = yearly_totals.groupBy(
        "cohort", (F.col("year") - F.col("cohort")).alias("years_later")
    ).agg(F.count("*").alias("customers"), sum_or_zero("total").alias("invoiced"))
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return cohorts.withColumn("retention", F.col("customers") / cohort_size)


def match_invoices_to_estimates(invoices: DataFrame, estimates: DataFrame) -> DataFrame:
    """As-of join each invoice to its client's latest estimate issued on or before the invoice date."""
    key_cols = ["full_name", "date_issued"]
    sources = {
        "estimate": _filter_dated_documents(estimates).select(
            *key_cols, "date_created", F.col("estimate_number").alias("number"), "total"
        ),
        "invoice": invoices.select(
            *key_cols, F.col("invoice_number").alias("number"), "total"
        ),
    }
    documents = (
        union_with_label(sources, "side")
        .withColumn("is_invoice", F.col("side") == "invoice")
        .drop("side")
    )
    skewed, non_skewed = split_skewed_names(documents)

    latest_quote = F.max(
        F.when(
            ~F.col("is_invoice"),
            F.struct("date_issued", "date_created", "number", "total"),
        )
    )
    # The range frame includes all rows of the current day. Undated invoices sort first, so they match no estimate.
    as_of_window = Window.partitionBy("full_name").orderBy("date_issued")
    # Repartition and sort first; the window's own shuffle and sort would carry each estimate as both columns and a struct.
    presorted = non_skewed.repartition("full_name").sortWithinPartitions(*key_cols)
    matched = presorted.withColumn("quote", latest_quote.over(as_of_window)).filter(
        "is_invoice"
    )

    daily = (
        _filter_dated_documents(skewed)
        .groupBy(*key_cols)
        .agg(latest_quote.alias("quote"), F.bool_or("is_invoice").alias("has_invoice"))
    )
    forward_filled = F.last("quote", ignorenulls=True).over(as_of_window)
    quotes = (
        daily.withColumn("quote", forward_filled)
        .filter("has_invoice")
        .select(*key_cols, "quote")
    )
    # With a shuffle hash join, each task holds one quote per name and day and avoids sorting the large invoice side.
    skewed_matched = lookup_join(
        skewed.filter("is_invoice"), quotes.hint("shuffle_hash"), key_cols
    )
    return union_all([matched, skewed_matched]).select(
        F.col("number").alias("invoice_number"),
        "full_name",
        F.col("date_issued").alias("invoice_date"),
        F.col("total").alias("invoice_total"),
        F.col("quote.number").alias("estimate_number"),
        F.col("quote.date_issued").alias("estimate_date"),
        F.col("quote.total").alias("estimate_total"),
        F.datediff("date_issued", "quote.date_issued").alias("days_between"),
    )


def revision_runs(
    estimates: DataFrame, max_pause_days: int = REVISION_DAYS
) -> DataFrame:
    """Sessionize each name's estimates into runs. A creation date gap over `max_pause_days` starts a new run."""
    dated = estimates.filter(F.isnotnull("full_name") & F.isnotnull("date_created"))
    key_cols = ["full_name", "date_created"]
    skewed, non_skewed = split_skewed_names(dated.select(*key_cols, "total"))
    daily = skewed.groupBy(*key_cols).agg(
        F.max("total").alias("total"), F.count("*").alias("rows")
    )
    # Sorting makes each name's rows adjacent, which greatly improves shuffle compression.
    unaggregated = non_skewed.sortWithinPartitions(*key_cols).withColumn(
        "rows", F.lit(1)
    )
    return _sessionize_estimates(union_all([daily, unaggregated]), max_pause_days)


def _sessionize_estimates(estimates: DataFrame, max_pause_days: int) -> DataFrame:
    """Build runs from input rows that each represent `rows` same-day estimates, with `total` as their maximum.

    Each run is derived from its first and last row. All windows share one sort, so no task needs a hash table of runs.
    """
    created_date = F.col("date_created")
    window = Window.partitionBy("full_name").orderBy("date_created")

    def is_run_boundary(earlier: Column, later: Column) -> Column:
        return F.coalesce(
            F.datediff(later, earlier) > max(max_pause_days, 0), F.lit(True)
        )

    flagged = estimates.select(
        "full_name",
        created_date,
        is_run_boundary(F.lag(created_date).over(window), created_date).alias(
            "starts_run"
        ),
        is_run_boundary(created_date, F.lead(created_date).over(window)).alias(
            "ends_run"
        ),
        F.max("total")
        .over(window.rangeBetween(Window.currentRow, Window.currentRow))
        .alias("highest_of_day"),
        F.sum("rows").over(window).alias("rows_up_to_day"),
    )
    run_start_date = F.when(F.col("starts_run"), created_date)
    boundaries = flagged.filter("starts_run OR ends_run").select(
        "*",
        F.max(run_start_date).over(window).alias("first_created"),
        F.max_by("highest_of_day", run_start_date).over(window).alias("first_total"),
    )
    return boundaries.filter("ends_run").select(
        "full_name",
        F.count("*").over(window).alias("run_number"),
        "first_created",
        created_date.alias("last_created"),
        (
            F.col("rows_up_to_day") - F.lag("rows_up_to_day", default=0).over(window)
        ).alias("estimates_count"),
        "first_total",
        F.col("highest_of_day").alias("last_total"),
    )


def find_hot_leads(
    clients: DataFrame,
    estimates: DataFrame,
    invoices: DataFrame,
    as_of: date,
    lookback_days: int = HOT_LEAD_DAYS,
) -> DataFrame:
    """Find clients whose latest estimate is recent and not yet followed by an invoice, with a valid email if any."""
    issued = F.col("date_issued")
    email = F.col("email_address")
    recent_estimates = estimates.filter(
        issued.between(as_of - timedelta(days=lookback_days), as_of)
    )
    sources = [
        clients.select("full_name", email, F.lit(True).alias("is_client")),
        recent_estimates.select(
            "full_name", F.struct(issued, "total").alias("estimate")
        ),
        invoices.filter(issued <= as_of).select("full_name", issued.alias("invoiced")),
    ]
    activity = union_all(sources).filter(F.isnotnull("full_name"))
    per_name = activity.groupBy("full_name").agg(
        F.bool_or("is_client").alias("is_client"),
        F.min(F.when(is_valid_email(email), email)).alias("email_address"),
        F.max("estimate").alias("latest"),
        F.max("invoiced").alias("last_invoice"),
    )
    last_estimate = F.col("latest.date_issued")
    last_invoice = F.col("last_invoice")
    is_open = (
        F.col("is_client")
        & last_estimate.isNotNull()
        & (last_invoice.isNull() | (last_invoice < last_estimate))
    )
    return per_name.filter(is_open).select(
        "full_name",
        email,
        last_estimate.alias("last_estimate_date"),
        F.col("latest.total").alias("last_estimate_total"),
        last_invoice.isNotNull().alias("was_customer"),
    )
