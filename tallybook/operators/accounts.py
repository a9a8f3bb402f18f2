"""Accounting reports on invoices: aged receivables and tax by state."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.text import empty_to_null, strip
from tallybook.functions.values import sum_or_zero
from tallybook.operators.combine import union_with_label
from tallybook.schemas import PAYMENT_COLUMN

UNKNOWN_STATE = "UNKNOWN"


def aged_receivables(invoices: DataFrame, as_of: date) -> DataFrame:
    """Sum unpaid balances per name into aging buckets. Overpayments do not offset other invoices."""
    balance, age = F.col("balance"), F.col("age")
    aged = invoices.withColumns(
        {
            "balance": F.col("total") - F.coalesce(PAYMENT_COLUMN, F.lit(0)),
            "age": F.datediff(F.lit(as_of), "date_issued"),
        }
    )
    aging_buckets = {
        "due_0_30": age.between(0, 30),
        "due_31_60": age.between(31, 60),
        "due_61_90": age.between(61, 90),
        "due_over_90": age > 90,
        "due_undated": age.isNull(),
    }
    unpaid = aged.filter(
        (balance > 0) & (F.isnull("date_issued") | (F.col("date_issued") <= as_of))
    )
    return unpaid.groupBy("full_name").agg(
        F.count("*").alias("open_invoices"),
        *[
            sum_or_zero(F.when(in_bucket, balance)).alias(name)
            for name, in_bucket in aging_buckets.items()
        ],
        sum_or_zero(balance).alias("due_total"),
    )


def with_client_state(totals: DataFrame, clients: DataFrame) -> DataFrame:
    """Add the client's `state` to rows already aggregated by name and period.

    If a name has several client rows, the first state in code point order is used.
    """
    state = empty_to_null(F.upper(strip("state_province")))
    states = clients.groupBy("full_name").agg(F.min(state).alias("state"))
    return totals.join(states, "full_name", "left").fillna({"state": UNKNOWN_STATE})


def tax_by_state(invoices: DataFrame, clients: DataFrame) -> DataFrame:
    """Aggregate invoiced subtotal and tax at three levels: per state and quarter, per state, and overall."""
    dated = invoices.filter(F.isnotnull("date_issued"))
    per_name = dated.groupBy(
        "full_name", F.trunc("date_issued", "quarter").alias("quarter")
    ).agg(
        F.count("*").alias("invoices_count"),
        F.sum("subtotal").alias("subtotal_sum"),
        F.sum("tax").alias("tax_sum"),
    )
    aggs = [
        F.coalesce(F.sum("invoices_count"), F.lit(0)).alias("invoices_count"),
        sum_or_zero("subtotal_sum").alias("subtotal_sum"),
        sum_or_zero("tax_sum").alias("tax_sum"),
    ]
    quarterly = (
        with_client_state(per_name, clients).groupBy("state", "quarter").agg(*aggs)
    )
    quarterly = quarterly.withColumn("quarter", F.date_format("quarter", "yyyy-'Q'Q"))

    # Unlike a rollup, this yields a grand total row even for empty input. All levels reuse the shuffles above.
    levels = {
        "quarter": quarterly,
        "state": quarterly.groupBy("state").agg(*aggs),
        "all": quarterly.agg(*aggs),
    }
    return union_with_label(levels, "level")
