"""Audit jobs that persist their findings without modifying the main tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.operators import export_audit
from tallybook.plans.delivery import Delivery
from tallybook.plans.first_load import list_loadable_files
from tallybook.plans.options import LoadOptions
from tallybook.scale.concurrency import run_concurrently
from tallybook.schemas import ESTIMATES, INVOICES
from tallybook.sources.csv_reports import write_csv_report
from tallybook.sources.export_folder import ExportFolder
from tallybook.sources.store import Store

FOLDER_CHECKS = {
    "headers": export_audit.header_drift,
    "months": export_audit.month_coverage,
    "repeated_records": export_audit.repeated_records,
    "malformed_records": export_audit.malformed_records,
}


def check_export_folder(
    folder: ExportFolder, output_dir: str, options: LoadOptions
) -> dict[str, DataFrame]:
    """Run all `FOLDER_CHECKS` on an export folder, write each to `<output_dir>/<name>/`, and return results by name."""
    files, records = folder.to_archive()
    # Duplicates only matter among the files that an initial load would ingest.
    files_by_check = {
        "repeated_records": files.filter(
            F.col("file_path").isin(list_loadable_files(folder, options))
        )
    }

    def run_check(name: str) -> DataFrame:
        findings = FOLDER_CHECKS[name](files_by_check.get(name, files), records)
        return write_csv_report(
            findings.orderBy(*findings.columns), f"{output_dir}/{name}"
        )

    return dict(
        zip(
            FOLDER_CHECKS,
            run_concurrently(
                folder.spark, [partial(run_check, name) for name in FOLDER_CHECKS]
            ),
        )
    )


def quarantine_malformed_records(
    store: Store, files: DataFrame, records: DataFrame
) -> DataFrame:
    """Validate every record of an archived export folder, and overwrite `export_quarantine` with the malformed ones."""
    store.rewrite("export_quarantine", export_audit.malformed_records(files, records))
    return store.read("export_quarantine")


def audit_month(store: Store, delivery: Delivery) -> DataFrame:
    """Count how loading one month would affect the clients, and write the counts to that batch of `load_audit`."""
    estimates = delivery.documents[ESTIMATES]
    invoices = delivery.documents[INVOICES]
    counts = export_audit.load_audit(
        estimates, invoices, delivery.snapshot, store.read("clients")
    )
    store.replace_batches("load_audit", counts, delivery.batches)
    return store.read("load_audit", delivery.batches)
