"""Export headers, stored table schemas and the mappings between them."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)

PAYMENT_COLUMN = "payment_received_less_refunds"
DATE_FIELDS = ("date_issued", "date_created")

# The `source` of a stub client, which was added only because a document references it.
STUB_SOURCE = "upstream"

# Maps the client snapshot headers, as the invoicing app writes them, to column names.
CLIENT_HEADERS = {
    "Name": "full_name",
    "Email Address": "email_address",
    "Phone (mobile)": "phone_mobile",
    "Phone (other)": "phone_other",
    "Address": "address",
    "Address 2": "address_2",
    "City": "city",
    "State / Province": "state_province",
    "Zip / Postal Code": "zip_postal_code",
    "Private Notes": "private_notes",
    "**(Do not edit) Client ID": "client_id",
}

# Headers of the monthly estimate files. Files from before 2024 use "Sales tax" where later ones use "Tax".
ESTIMATE_HEADERS = {
    "Estimate #": "estimate_number",
    "Client Name": "full_name",
    "Subtotal": "subtotal",
    "Sales tax": "sales_tax",
    "Tax": "tax",
    "Total": "total",
    "Date Issued": "date_issued",
    "Date Created": "date_created",
}

# Headers of the monthly invoice files.
INVOICE_HEADERS = {
    "Invoice #": "invoice_number",
    "Client Name": "full_name",
    "Subtotal": "subtotal",
    "Tax": "tax",
    "Total": "total",
    "Date Issued": "date_issued",
    "Date Created": "date_created",
    "Payment Received Less Refunds": PAYMENT_COLUMN,
}

HEADERS_BY_FOLDER = {
    "clients": CLIENT_HEADERS,
    "estimates": ESTIMATE_HEADERS,
    "invoices": INVOICE_HEADERS,
}

CLIENT_FIELDS = tuple(CLIENT_HEADERS.values())
CLIENT_TEXT_FIELDS = tuple(field for field in CLIENT_FIELDS if field != "client_id")
CLIENT_DETAIL_FIELDS = tuple(
    field for field in CLIENT_TEXT_FIELDS if field != "full_name"
)
POSTAL_FIELDS = ("address", "address_2", "city", "state_province", "zip_postal_code")

# Monthly loads clean these client fields. Phone numbers and the postal code are left as entered.
CLEANED_CLIENT_FIELDS = (
    "full_name",
    "email_address",
    "address",
    "address_2",
    "city",
    "state_province",
    "private_notes",
)

INGESTION_COLUMNS = ("ingested_time", "ingested_date")
CLIENT_COLUMNS = (*CLIENT_FIELDS, "join_date", "source", *INGESTION_COLUMNS)

# Lineage of a stored document, where known: the batch that wrote it, its source file and its position in that file.
LINEAGE_COLUMNS = ("batch_id", "file_path", "file_year", "file_month", "row_pos")

# The raw text of a record whose field count does not match its header; null for any other record.
MALFORMED_COLUMN = "malformed_text"

# A merge stores the rows from a month's file in a separate batch, such as merged-2025-06.
MERGED = "merged"

LOAD_COUNTERS = ("rows_read", "rows_added", "rows_rejected", "rows_malformed")


@dataclass(frozen=True, eq=False)
class DocumentKind:
    """Table and column definitions for one document kind: estimates or invoices."""

    name: str
    number: str
    headers: Mapping[str, str]
    payments: tuple[str, ...] = ()

    @property
    def amounts(self) -> tuple[str, ...]:
        """The monetary columns."""
        return ("subtotal", "tax", "total", *self.payments)

    @property
    def fields(self) -> tuple[str, ...]:
        """The typed columns of a document."""
        return (
            self.number,
            "full_name",
            "subtotal",
            "tax",
            "total",
            *DATE_FIELDS,
            *self.payments,
        )

    @property
    def export_fields(self) -> tuple[str, ...]:
        """The raw string columns of an exported document."""
        return tuple(self.headers.values())

    @property
    def quarantine(self) -> str:
        """The name of the quarantine table for rejected rows."""
        return f"rejected_{self.name}"


ESTIMATES = DocumentKind("estimates", "estimate_number", ESTIMATE_HEADERS)
INVOICES = DocumentKind(
    "invoices", "invoice_number", INVOICE_HEADERS, payments=(PAYMENT_COLUMN,)
)
DOCUMENT_KINDS = (ESTIMATES, INVOICES)
MAIN_TABLES = ("clients", "estimates", "invoices")

# Streaming jobs store each of these as a `KeyedTable`, in which only the latest row per name is current.
KEYED_TABLES = ("client_status", "client_versions")

_POSITION_TYPES = {
    "file_id": LongType(),
    "file_year": IntegerType(),
    "file_month": IntegerType(),
    "record_pos": LongType(),
    "row_pos": LongType(),
}

_VALUE_TYPES = {
    **dict.fromkeys(INVOICES.amounts, MONEY),
    **dict.fromkeys((*DATE_FIELDS, "join_date", "ingested_date"), DateType()),
    **dict.fromkeys(("client_id", *LOAD_COUNTERS), LongType()),
    "value_added": MONEY_SUM,
    "ingested_time": TimestampNTZType(),
}


def _schema(columns: tuple[str, ...], types: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(column, types.get(column, StringType())) for column in columns]
    )


def export_schema(*columns: str) -> StructType:
    """Build a schema for raw export columns, in which every exported value is still a string."""
    return _schema(columns, _POSITION_TYPES)


def stored_schema(*columns: str) -> StructType:
    """Build a schema for stored columns. A column has the same type in every table."""
    return _schema(columns, _POSITION_TYPES | _VALUE_TYPES)


def _quarantine_schema(kind: DocumentKind) -> StructType:
    """Build the schema for rejected rows: rejection reason, parsed values, lineage and the exported text in `raw`."""
    return stored_schema("outcome", *kind.fields, *LINEAGE_COLUMNS).add(
        "raw", export_schema(*kind.export_fields)
    )


STORE_SCHEMAS = {
    "clients": stored_schema(*CLIENT_COLUMNS, "batch_id"),
    "dup_name_clients": stored_schema(
        *CLIENT_FIELDS, *INGESTION_COLUMNS, "batch_id", "file_path", "row_pos"
    ),
    "load_counts": stored_schema("batch_id", "target", *LOAD_COUNTERS, "value_added"),
    "malformed_records": stored_schema(
        "record_text", "batch_id", "file_path", "row_pos"
    ),
    "missing_columns": stored_schema("column_name", "batch_id", "file_path"),
    **{
        kind.name: stored_schema(*kind.fields, *INGESTION_COLUMNS, *LINEAGE_COLUMNS)
        for kind in DOCUMENT_KINDS
    },
    **{kind.quarantine: _quarantine_schema(kind) for kind in DOCUMENT_KINDS},
}
# Rows from rolled-back loads, with their original batch in `loaded_in`.
STORE_SCHEMAS |= {
    f"undone_{table}": stored_schema(*STORE_SCHEMAS[table].names, "loaded_in")
    for table in MAIN_TABLES
}
