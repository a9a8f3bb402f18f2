"""Write lists and reports as CSV for use in spreadsheets."""

import re
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from tallybook.functions.csv_text import COMMA_DIALECT
from tallybook.scale.scratch import checkpoint
from tallybook.sources.filesystem import FileSystem

WRITE_OPTIONS = {
    **COMMA_DIALECT.options,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

REPLACED_FOLDER = "_replaced"

_CSV_SUPPORTED_TYPES = (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
)

# Matches the entries that Spark creates in a report folder, whether or not the write completed.
_REPORT_FILE_PATTERN = re.compile(r"part-\d+-.*\.csv|_SUCCESS|_temporary")


def write_csv_report(
    report: DataFrame, path: str, single_file: bool = False
) -> DataFrame:
    """Checkpoint the report, write it with `save_csv_report` and return it for reuse without recomputation."""
    checkpointed_df = checkpoint(report)
    save_csv_report(checkpointed_df, path, single_file)
    return checkpointed_df


def save_csv_report(report: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the report as CSV part files with a header, preserving row order and replacing any previous report.

    The report is staged next to `path` and renamed only when complete, so a failed job leaves the previous report
    intact. Nothing is deleted: the previous report is moved to `_replaced/` next to `path`, and `FileExistsError` is
    raised if `path` contains anything but a report. Use `single_file` only if one task can write the whole report.
    """
    fs = FileSystem(report.sparkSession, path)
    if unexpected := [
        entry.name
        for entry in fs.entries(path)
        if not _REPORT_FILE_PATTERN.fullmatch(entry.name)
    ]:
        raise FileExistsError(
            f"{path} is not a report and will not be replaced: it holds {unexpected[0]}"
        )

    parent, _, name = fs.qualified(path).rpartition("/")
    version = f"{name}-{uuid4().hex[:8]}"
    _stringify_unsupported_columns(
        report.coalesce(1) if single_file else report
    ).write.options(**WRITE_OPTIONS).csv(f"{parent}/_{version}")
    if fs.exists(path):
        fs.rename(path, f"{parent}/{REPLACED_FOLDER}/{version}")
    fs.rename(f"{parent}/_{version}", path)


def _stringify_unsupported_columns(report: DataFrame) -> DataFrame:
    """Cast types that CSV does not support, such as arrays, to strings. Selects by position, as names may repeat."""
    is_supported = [
        isinstance(field.dataType, _CSV_SUPPORTED_TYPES) for field in report.schema
    ]
    if all(is_supported):
        return report
    positional_names = [f"_{index}" for index in range(len(is_supported))]
    exprs = [
        name if supported else f"string({name})"
        for name, supported in zip(positional_names, is_supported)
    ]
    return report.toDF(*positional_names).selectExpr(*exprs).toDF(*report.columns)
