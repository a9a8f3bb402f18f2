"""Tests for streaming recovery from a crash after a micro-batch is written but before Spark checkpoints its commit.

All test rows, including the malformed ones, are synthetic.
"""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallybook.plans.options import LoadOptions
from tallybook.schemas import INVOICES
from tallybook.sources.keyed_table import KeyedTable
from tallybook.sources.local_rows import create_local_df
from tallybook.sources.store import Store
from tallybook.sources.tables import TABLE_SCHEMAS
from tallybook.streaming.inbox import read_inbox, replay
from tallybook.streaming.jobs import StreamingJobRunner
from tests.support import (
    SimulatedCrash,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)


class CrashAfterCommitStore(Store):
    def _commit(self, *args):
        super()._commit(*args)
        raise SimulatedCrash


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Write rows to an inbox and run a job on it. With `simulate_crash`, the first attempt fails after its write."""

    def write_and_run(job, table_name, rows, simulate_crash=False):
        inbox_dir = str(tmp_path / "inbox")
        table(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
            inbox_dir
        )
        stream_df = read_inbox(spark, inbox_dir, TABLE_SCHEMAS[table_name])
        if simulate_crash:
            with pytest.raises(StreamingQueryException):
                job(
                    StreamingJobRunner(CrashAfterCommitStore(spark, store.root)),
                    stream_df,
                ).awaitTermination()
        job(StreamingJobRunner(store, state_partitions=2), stream_df).awaitTermination()

    return write_and_run


def test_documents_are_loaded_or_quarantined_exactly_once(store, deliver):
    job = partial(
        StreamingJobRunner.load, kind=INVOICES, options=LoadOptions(date(2025, 8, 1))
    )
    deliver(job, "invoice_export", [{"total": "1"}, {"total": "TBD"}])
    deliver(
        job,
        "invoice_export",
        [{"total": "1"}, {"total": "2", "full_name": "Zed"}],
        simulate_crash=True,
    )
    assert collect_sorted_values(store.read("invoices"), "total") == [1, 1]
    assert collect_sorted_values(store.read("rejected_invoices"), "outcome") == [
        "unknown_client",
        "unreadable",
    ]


def test_late_arriving_invoice_is_aggregated_into_its_issue_month(store, deliver):
    old_invoice = {"total": "5", "date_issued": "1/1/2001"}
    new_invoice = {"total": "1", "date_issued": "2025-07-01"}
    deliver(
        StreamingJobRunner.track_invoice_value,
        "invoice_export",
        [old_invoice, new_invoice],
    )
    assert collect_sorted_rows(store.read("invoice_value")) == [
        ("2001-01", 1, 5),
        ("2025-07", 1, 1),
    ]
    deliver(
        StreamingJobRunner.track_invoice_value,
        "invoice_export",
        [old_invoice],
        simulate_crash=True,
    )
    assert collect_sorted_rows(store.read("invoice_value")) == [
        ("2001-01", 2, 10),
        ("2025-07", 1, 1),
    ]


def test_late_arriving_older_version_is_ignored(store, deliver):
    def make_versions(**client_ids):
        return [
            {"full_name": name, "client_id": client_id}
            for name, client_id in client_ids.items()
        ]

    deliver(
        StreamingJobRunner.track_client_versions,
        "client_export",
        make_versions(Ann="10", Bo="1", Cy="1"),
    )
    deliver(
        StreamingJobRunner.track_client_versions,
        "client_export",
        make_versions(Ann="9", Bo="2"),
        simulate_crash=True,
    )
    latest_versions = collect_sorted_rows(
        StreamingJobRunner(store).client_versions.read(), "full_name", "client_id"
    )
    assert latest_versions == [("Ann", 10), ("Bo", 2), ("Cy", 1)]


def test_invoice_deduplication_state_persists_across_restarts(store, deliver):
    deliver(
        StreamingJobRunner.pass_distinct_invoices,
        "invoice_export",
        [{"total": "$1,200.50"}],
    )
    deliver(
        StreamingJobRunner.pass_distinct_invoices,
        "invoice_export",
        [{"total": "1200.5"}, {"total": "3"}],
        simulate_crash=True,
    )
    assert collect_sorted_values(store.read("distinct_invoices"), "total") == [
        3,
        1200.5,
    ]


def test_lead_becomes_customer_after_first_invoice(store, deliver):
    def start_status_job(runner, stream_df):
        return runner.track_client_status(
            stream_df.filter("total IS NULL"), stream_df.filter("total IS NOT NULL")
        )

    def read_status():
        return collect_sorted_rows(
            StreamingJobRunner(store).client_status.read(),
            "status",
            "estimates_count",
            "invoices_count",
        )

    deliver(start_status_job, "invoice_export", [{"full_name": "Ann"}])
    assert read_status() == [("lead", 1, 0)]
    deliver(
        start_status_job,
        "invoice_export",
        [{"full_name": "Ann;", "total": "1"}],
        simulate_crash=True,
    )
    assert read_status() == [("customer", 1, 1)]


def test_replay_runs_multiple_micro_batches_and_preserves_session_config(spark, store):
    original_conf = dict(spark.conf.getAll)
    invoices = table(
        spark, "invoice_export", [{"total": str(total)} for total in range(60)]
    )
    replay(
        [invoices.coalesce(2)],
        StreamingJobRunner(store, state_partitions=1).pass_distinct_invoices,
    )
    assert (
        len(store.batches("distinct_invoices")),
        store.read("distinct_invoices").count(),
    ) == (3, 60)
    assert dict(spark.conf.getAll) == original_conf


def test_compaction_keeps_latest_rows_when_epoch_is_retried(spark, store):
    keyed_table = KeyedTable(store, "latest", compact_after=2)
    for epoch, name in [(0, "a"), (1, "b"), (2, "a"), (2, "a")]:
        keyed_table.upsert(
            create_local_df(spark, [(name, epoch)], "full_name string, epoch int"),
            epoch,
        )
    assert collect_sorted_rows(keyed_table.read()) == [("a", 2), ("b", 1)]
    assert store.read("latest").count() == 2
