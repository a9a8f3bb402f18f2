"""Month-end close: run every step that follows a monthly export as a single job."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.months import Month
from tallybook.operators.combine import union_with_label
from tallybook.plans.maintenance import backfill_join_dates
from tallybook.plans.monthly_load import run_month
from tallybook.plans.options import LoadOptions
from tallybook.plans.publishing import run_contact_exports, run_reports
from tallybook.scale.concurrency import run_concurrently
from tallybook.schemas import LOAD_COUNTERS
from tallybook.sources.export_folder import ExportFolder
from tallybook.sources.local_rows import create_local_df
from tallybook.sources.store import Store


def close_month(
    store: Store,
    folder: ExportFolder,
    month: Month,
    options: LoadOptions,
    output_dir: str,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Load the month, backfill join dates for its new clients, and regenerate all contact lists and reports.

    Writes lists to `<output_dir>/contacts` and reports to `<output_dir>/reports`. An interrupted run can be retried
    on any day: the load resumes, and the later steps are idempotent.

    Returns run metrics as `(step, item, metric, n)`, which are also saved to the `month_end_closes` table.
    """
    load_counts_df = run_month(store, folder, month, options)
    # An attempt on an earlier day may have added the clients, so read the dates to backfill from the store.
    load_dates = (
        store.read("clients", [str(month)]).select("ingested_date").distinct().collect()
    )
    backfill_count = sum(
        backfill_join_dates(store, load_date) for (load_date,) in load_dates
    )
    contact_lists, reports = run_concurrently(
        store.spark,
        [
            partial(run_contact_exports, store, f"{output_dir}/contacts"),
            partial(run_reports, store, f"{output_dir}/reports", month.last_day, years),
        ],
    )

    def create_metrics_df(rows: list[tuple]) -> DataFrame:
        return create_local_df(
            store.spark, rows, "item string, metric string, n bigint"
        )

    def build_output_metrics(outputs: dict[str, DataFrame]) -> DataFrame:
        written_df = union_with_label(
            {name: df.select() for name, df in outputs.items()}, "item"
        )
        written_df = written_df.select("item", F.lit("rows_written"), F.lit(1))
        return create_metrics_df([(name, "rows_written", 0) for name in outputs]).union(
            written_df
        )

    metrics_by_step = {
        "load": load_counts_df.withColumnRenamed("target", "item").unpivot(
            "item", list(LOAD_COUNTERS), "metric", "n"
        ),
        "backfill": create_metrics_df([("clients", "rows_selected", backfill_count)]),
        "contacts": build_output_metrics(contact_lists),
        "reports": build_output_metrics(reports),
    }
    summary_df = (
        union_with_label(metrics_by_step, "step")
        .groupBy("step", "item", "metric")
        .agg(F.sum("n").alias("n"))
    )
    store.replace_batches("month_end_closes", summary_df, [str(month)])
    return store.last_written("month_end_closes").drop("batch_id")
