"""Read the folder of CSV files exported from the invoicing app.

    clients/clients.csv           all clients, for the initial load
    estimates/2021-3.csv, ...     history, one file per month; invoices/ likewise
    clients/2025/Clients.csv      all clients, for the monthly loads of that year
    estimates/2025/2025-7.csv     a new month; invoices/2025/ likewise, but tab-separated

Any file may instead be a folder of the same name containing part files, each with a header, as written by Spark.
"""

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import Executor, ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallybook.errors import LoadValidationError
from tallybook.functions.csv_text import (
    BYTE_ORDER_MARK,
    COMMA_DIALECT,
    NULL_TOKENS,
    DIALECT_OVERRIDES,
    Dialect,
)
from tallybook.functions.months import Month
from tallybook.schemas import (
    CLIENT_HEADERS,
    DOCUMENT_KINDS,
    ESTIMATES,
    HEADERS_BY_FOLDER,
    INVOICES,
    MALFORMED_COLUMN,
    DocumentKind,
    export_schema,
)
from tallybook.sources.filesystem import Entry, FileSystem
from tallybook.sources.local_rows import create_empty_df, create_local_df
from tallybook.sources.long_files import split_into_records

log = logging.getLogger(__name__)

INITIAL_SNAPSHOT_PATH = "clients/clients.csv"

# A file up to this size is parsed by one task, without a shuffle. Larger files are split.
LARGE_FILE_BYTES = 512 * 1024 * 1024

# Number of part file headers to fetch concurrently.
HEADER_READER_THREADS = 32

# The lower 33 bits of `monotonically_increasing_id` hold the row number within a partition.
ROWS_PER_TASK = 1 << 33


def snapshot_path(year: int) -> str:
    """Return the relative path of the client snapshot used by a year's monthly loads."""
    return f"clients/{year}/Clients.csv"


def month_path(kind: DocumentKind, month: Month) -> str:
    """Return the relative path of the estimates or invoices file for a monthly load."""
    return f"{kind.name}/{month.year}/{month.year}-{month.number}.csv"


@dataclass(frozen=True)
class Layout:
    """The dialect, header and line ending that files must share to be read in a single scan."""

    dialect: Dialect
    header_line: str
    line_end: str

    @classmethod
    def of(cls, first_line: str, dialect: Dialect) -> "Layout":
        """Infer a file's layout from the text before its first line feed."""
        return cls(
            dialect,
            first_line.removesuffix("\r"),
            "\r\n" if first_line.endswith("\r") else "\n",
        )

    @property
    def headers(self) -> list[str]:
        """The column names in the header line."""
        escape = None if self.dialect.escape == '"' else self.dialect.escape
        line = self.header_line.removeprefix(BYTE_ORDER_MARK)
        return next(
            csv.reader([line], delimiter=self.dialect.separator, escapechar=escape)
        ) or [""]


@dataclass(frozen=True)
class ExportFile:
    """A single file or a folder of part files, identified by its path in the export folder.

    A single file has itself as its only part. `headers` holds the headers common to all parts, with aliases resolved.
    """

    file_path: str
    parts: tuple[tuple[Entry, Layout], ...]
    headers: frozenset[str]


class ExportFolder:
    """Reads export files into string columns, using each file's own header.

    Every reader returns the records with `file_path`, relative to the folder; `row_pos`, which increases within a file;
    a column for each known header, null if the file lacks it; and `malformed_text`, which is the raw record if its
    field count does not match its header, and null otherwise.

    `dialects` maps path patterns to the dialect of files that are not plain CSV. `header_aliases` maps alternative
    header spellings to their canonical names.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dialects: Mapping[str, Dialect] = DIALECT_OVERRIDES,
        header_aliases: Mapping[str, str] | None = None,
        long_file_bytes: int = LARGE_FILE_BYTES,
    ):
        self.spark = spark
        self.root = root
        self._files = FileSystem(spark, root)
        self._dialects = dialects
        self._aliases = header_aliases or {}
        self._long_file_bytes = long_file_bytes

    def has_file(self, file_path: str) -> bool:
        """Return True if the path exists in the export folder."""
        return self._files.exists(f"{self.root}/{file_path}")

    def read_client_snapshot(self, file_path: str = INITIAL_SNAPSHOT_PATH) -> DataFrame:
        """Read a full client snapshot, by default the one for the initial load."""
        return self.read_files([file_path], CLIENT_HEADERS)

    def read_month_estimates(self, month: Month) -> DataFrame:
        """Read the estimates for a monthly load."""
        return self.read_files([month_path(ESTIMATES, month)], ESTIMATES.headers)

    def read_month_invoices(self, month: Month) -> DataFrame:
        """Read the invoices for a monthly load."""
        return self.read_files([month_path(INVOICES, month)], INVOICES.headers)

    def history_paths(self, kind: DocumentKind) -> list[str]:
        """List the .csv files directly under a document kind's folder."""
        names = [
            entry.name for entry in self._files.entries(f"{self.root}/{kind.name}")
        ]
        return [f"{kind.name}/{name}" for name in names if name.endswith(".csv")]

    def month_files(self, kind: DocumentKind) -> dict[str, Month]:
        """Recursively find a document kind's files that are named after a month, and map each path to its month."""
        matches = [
            re.fullmatch(r".*/(\d{4})-(1[0-2]|[1-9])\.csv", path)
            for path in self._walk(kind.name)
        ]
        return {
            match[0]: Month(int(match[1]), int(match[2])) for match in matches if match
        }

    def new_months(self) -> list[Month]:
        """List the months that have a monthly load file in their year's folder, in chronological order."""
        files = [
            (kind, *file)
            for kind in DOCUMENT_KINDS
            for file in self.month_files(kind).items()
        ]
        return sorted(
            {month for kind, path, month in files if path == month_path(kind, month)}
        )

    def newest_snapshot_path(self) -> str:
        """Return the path of the latest yearly client snapshot, falling back to the initial snapshot."""
        yearly_paths = [
            path
            for path in self._walk("clients")
            if re.fullmatch(r"clients/\d{4}/Clients\.csv", path)
        ]
        return max(yearly_paths, default=INITIAL_SNAPSHOT_PATH)

    def read_export_folder(self, kind: DocumentKind) -> DataFrame:
        """Read all history files of one document kind."""
        return self.read_files(self.history_paths(kind), kind.headers)

    def all_paths(self) -> list[str]:
        """Recursively list the files under clients/, estimates/ and invoices/."""
        return [path for kind in HEADERS_BY_FOLDER for path in self._walk(kind)]

    def describe(self, file_paths: Sequence[str]) -> list[ExportFile]:
        """Collect file metadata by listing each file's parts and reading only their first lines."""
        with ThreadPoolExecutor(HEADER_READER_THREADS) as pool:
            return [self._describe(file_path, pool) for file_path in file_paths]

    def read_files(
        self, file_paths: Sequence[str], known_headers: Collection[str]
    ) -> DataFrame:
        """Read records from files whose headers may differ."""
        return self.parse(self.describe(file_paths), known_headers)

    def parse(
        self, files: Sequence[ExportFile], known_headers: Collection[str]
    ) -> DataFrame:
        """Parse the files returned by `describe`. A scan maps columns by position, so each layout needs its own."""
        metadata_cols = ["uri", "row_pos", MALFORMED_COLUMN]
        scans = []
        for layout, parts in _group_parts_by_layout(files).items():
            columns = [*metadata_cols, *self._known_columns(layout, known_headers)]
            if small_parts := [
                part for part in parts if part.size <= self._long_file_bytes
            ]:
                scans.append(
                    self._parse_whole(layout, small_parts).selectExpr(*columns)
                )
            if large_parts := [
                part for part in parts if part.size > self._long_file_bytes
            ]:
                scans.append(
                    self._parse_split(layout, large_parts).selectExpr(*columns)
                )

        records = reduce(
            DataFrame.union,
            scans
            or [
                create_empty_df(
                    self.spark, export_schema(*metadata_cols, *known_headers)
                )
            ],
        )
        null_tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
        exprs = [
            f"CASE WHEN `{name}` NOT IN ({null_tokens}) THEN `{name}` END AS `{name}`"
            for name in known_headers
        ]
        return self._located(records, files).selectExpr(
            "file_path", "row_pos", MALFORMED_COLUMN, *exprs
        )

    def raw_records(self, files: Sequence[ExportFile]) -> DataFrame:
        """Read unparsed records from the files returned by `describe`, as `(row_pos, record_text, file_path)`.

        The separator determines where a quoted field can start. A file may use the wrong separator, so it is detected
        from the header line.
        """
        parts_by_format = defaultdict(list)
        for layout, parts in _group_parts_by_layout(files).items():
            separator = max(
                [layout.dialect.separator, *",\t;"], key=layout.header_line.count
            )
            parts_by_format[
                replace(layout.dialect, separator=separator), layout.line_end
            ] += parts
        scans = [
            split_into_records(self.spark, _escape_glob_paths(parts), *fmt)
            for fmt, parts in parts_by_format.items()
        ]
        empty_df = create_empty_df(
            self.spark, export_schema("uri", "row_pos", "record_text")
        )
        return self._located(reduce(DataFrame.union, scans, empty_df), files)

    def to_archive(self) -> tuple[DataFrame, DataFrame]:
        """Return the whole folder as the two inputs of the export audits: a file listing and the unparsed records."""
        files = self.describe(self.all_paths())
        header_lines = [
            file.parts[0][1].header_line if file.parts else "" for file in files
        ]
        listing = [
            (file_id, file.file_path, header_lines[file_id])
            for file_id, file in enumerate(files)
        ]
        listing = create_local_df(
            self.spark, listing, "file_id bigint, file_path string, header_line string"
        )
        records = self.raw_records(files).join(listing, "file_path")
        return listing, records.select(
            F.col("row_pos").alias("record_pos"), "file_id", "record_text"
        )

    def _walk(self, folder: str) -> list[str]:
        paths = []
        for entry in self._files.entries(f"{self.root}/{folder}"):
            if entry.is_folder and ".csv" not in entry.name:
                paths += self._walk(f"{folder}/{entry.name}")
            elif entry.name.endswith(".csv") or not _is_hidden(entry):
                paths.append(f"{folder}/{entry.name}")
        return paths

    def _describe(self, file_path: str, pool: Executor) -> ExportFile:
        entries = self._files.entries(f"{self.root}/{file_path}")
        if not entries and not self.has_file(file_path):
            raise FileNotFoundError(
                f"{file_path} is not in the export folder {self.root}"
            )
        if any(
            _is_hidden(entry) and entry.path.endswith(f"/{file_path}")
            for entry in entries
        ):
            raise LoadValidationError(
                f"Rename {file_path}: Spark reads no file whose name starts with a dot or an underscore"
            )
        parts = [
            entry
            for entry in entries
            if entry.size and not entry.is_folder and not _is_hidden(entry)
        ]
        parts.sort(
            key=lambda part: re.sub(r"\d+", lambda match: match[0].zfill(20), part.name)
        )

        dialect = next(
            (
                dialect
                for path, dialect in self._dialects.items()
                if re.search(path, file_path)
            ),
            COMMA_DIALECT,
        )
        first_lines = pool.map(self._files.first_line, [part.path for part in parts])
        layouts = [Layout.of(first_line, dialect) for first_line in first_lines]
        headers = [
            frozenset(self._aliases.get(name, name) for name in layout.headers)
            for layout in set(layouts)
        ]
        return ExportFile(
            file_path,
            tuple(zip(parts, layouts)),
            frozenset.intersection(*headers or [frozenset()]),
        )

    def _known_columns(
        self, layout: Layout, known_headers: Collection[str]
    ) -> list[str]:
        """Build SQL expressions that select each known header by its position in the layout, or null if missing."""
        headers = [self._aliases.get(header, header) for header in layout.headers]
        if unknown := sorted(set(headers).difference(known_headers)):
            log.info("Ignoring unknown columns: %s", unknown)
        fields = {header: f"_c{headers.index(header)}" for header in headers}
        return [
            f"{fields.get(header, 'string(NULL)')} AS `{header}`"
            for header in known_headers
        ]

    def _parse_whole(self, layout: Layout, parts: list[Entry]) -> DataFrame:
        column_names = _positional_names(layout)
        reader = self.spark.read.schema(_string_schema(column_names)).options(
            **layout.dialect.options,
            header=True,
            multiLine=True,
            lineSep=layout.line_end,
            columnNameOfCorruptRecord=MALFORMED_COLUMN,
            columnPruning=False,
        )
        scan = reader.csv(_escape_glob_paths(parts))
        records = scan.selectExpr(
            "_metadata.file_path",
            f"monotonically_increasing_id() % {ROWS_PER_TASK}",
            "*",
        )
        # Spark rejects queries that reference only the corrupt record column, so make it depend on a data column.
        raw_text = F.expr(
            f"CASE WHEN {MALFORMED_COLUMN} IS NOT NULL OR _c0 IS NULL THEN {MALFORMED_COLUMN} END"
        )
        return records.toDF("uri", "row_pos", *column_names).withColumn(
            MALFORMED_COLUMN, raw_text
        )

    def _parse_split(self, layout: Layout, parts: list[Entry]) -> DataFrame:
        records = split_into_records(
            self.spark, _escape_glob_paths(parts), layout.dialect, layout.line_end
        )
        options = {
            **layout.dialect.options,
            "columnNameOfCorruptRecord": MALFORMED_COLUMN,
        }
        fields = F.from_csv(
            "record_text", _string_schema(_positional_names(layout)).toDDL(), options
        )
        return records.select("uri", "row_pos", F.inline(F.array(fields)))

    def _located(self, records: DataFrame, files: Sequence[ExportFile]) -> DataFrame:
        """Convert each record's part URI and position in that part to its file path and position in that file."""
        parts = []
        for file in files:
            offset = 0
            for part, _ in file.parts:
                parts.append((self._files.uri(part.path), file.file_path, offset))
                offset += max(part.size + 1, ROWS_PER_TASK)
        # Safe to broadcast: this listing is no larger than the file index Spark keeps for the scan itself.
        listing = F.broadcast(
            create_local_df(
                self.spark, parts, "uri string, file_path string, first_pos bigint"
            )
        )
        file_path = F.coalesce(
            "file_path",
            F.raise_error(F.concat(F.lit("A file that was not listed: "), "uri")),
        )
        lineage_cols = {
            "file_path": file_path,
            "row_pos": F.col("first_pos") + F.col("row_pos"),
        }
        return (
            records.join(listing, "uri", "left")
            .withColumns(lineage_cols)
            .drop("uri", "first_pos")
        )


def well_formed(records: DataFrame) -> DataFrame:
    """Return the records whose field count matches their header."""
    return records.filter(F.isnull(MALFORMED_COLUMN)).drop(MALFORMED_COLUMN)


def malformed_rows(records: DataFrame) -> DataFrame:
    """Return the location and raw text of records whose field count does not match their header."""
    return records.filter(F.isnotnull(MALFORMED_COLUMN)).select(
        "file_path", "row_pos", F.col(MALFORMED_COLUMN).alias("record_text")
    )


def _is_hidden(entry: Entry) -> bool:
    return entry.name.startswith((".", "_"))


def _group_parts_by_layout(files: Sequence[ExportFile]) -> dict[Layout, list[Entry]]:
    parts = defaultdict(list)
    for file in files:
        for part, layout in file.parts:
            parts[layout].append(part)
    return parts


def _positional_names(layout: Layout) -> list[str]:
    return [*(f"_c{index}" for index in range(len(layout.headers))), MALFORMED_COLUMN]


def _string_schema(names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _escape_glob_paths(parts: list[Entry]) -> list[str]:
    """Return the part paths with wildcard characters escaped, since Spark treats paths as glob patterns."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", part.path) for part in parts]
