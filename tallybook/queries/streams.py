"""Streaming jobs that replay full export tables. Each job runs in several micro-batches, is stopped and resumed
partway through, and returns its output table."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallybook.plans.options import LoadOptions
from tallybook.queries.defaults import CATCH_UP_DATE
from tallybook.scale.sizing import shuffle_partitions, task_count
from tallybook.schemas import ESTIMATES, INVOICES
from tallybook.sources.tables import DataFolder
from tallybook.streaming.inbox import replay
from tallybook.streaming.jobs import StreamingJobRunner


def stream_load_estimates(
    spark: SparkSession, data_dir: str, load_date: date = CATCH_UP_DATE
) -> DataFrame:
    """Parse incoming estimates, validate them against the clients table and load each row exactly once."""
    data = DataFolder(spark, data_dir)
    runner = StreamingJobRunner(data.working_copy("clients"))
    replay(
        [data.export(ESTIMATES)],
        partial(runner.load, kind=ESTIMATES, options=LoadOptions(load_date)),
    )
    return runner.store.read("estimates").select(
        "row_pos", "file_year", "file_month", *ESTIMATES.fields
    )


def stream_monthly_invoice_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain invoice counts and totals per month. Late-arriving invoices count toward their issue month."""
    data = DataFolder(spark, data_dir)
    # One partition is enough: state has one row per month, and each task pre-aggregates before the shuffle.
    runner = StreamingJobRunner(data.working_copy(), state_partitions=1)
    replay([data.export(INVOICES)], runner.track_invoice_value)
    return runner.store.read("invoice_value")


def stream_latest_client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each client from snapshot rows that may arrive out of order."""
    data = DataFolder(spark, data_dir)
    tables = [data.snapshot]
    runner = _create_sized_streams(data, tables)
    replay(tables, runner.track_client_versions)
    return runner.client_versions.read()


def stream_distinct_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the invoice stream within and across monthly files."""
    data = DataFolder(spark, data_dir)
    tables = [data.export(INVOICES)]
    runner = _create_sized_streams(data, tables)
    replay(tables, runner.pass_distinct_invoices)
    return runner.store.read("distinct_invoices").drop("batch_id")


def stream_client_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each client's status (lead or customer) from the estimate and invoice streams."""
    data = DataFolder(spark, data_dir)
    tables = [data.export(ESTIMATES), data.export(INVOICES)]
    runner = _create_sized_streams(data, tables)
    replay(tables, runner.track_client_status)
    return runner.client_status.read()


def _create_sized_streams(
    data: DataFolder, tables: Sequence[DataFrame]
) -> StreamingJobRunner:
    """Create a runner for jobs whose state grows with the input. AQE cannot repartition state, so size it up front."""
    num_partitions = min(max(map(task_count, tables)), shuffle_partitions(data.spark))
    return StreamingJobRunner(data.working_copy(), state_partitions=num_partitions)
