"""DuckDB SQL fragments for the cleaning and parsing rules, shared by the `_sql` modules.

They deliberately share no code with the Spark expressions, so the tests compare two independent implementations
of each rule.
"""

WHITESPACE_PATTERN = r"[\pZ\x09-\x0d\x1c-\x1f\x{85}]"

TEXT_FIELDS = (
    "full_name, email_address, phone_mobile, phone_other, address, address_2, city, state_province, "
    "zip_postal_code, private_notes"
)
DETAIL_FIELDS = TEXT_FIELDS.split(", ")[1:]
PAYMENT_COLUMN = "payment_received_less_refunds"
ESTIMATE_FIELDS = (
    "estimate_number, full_name, subtotal, tax, total, date_issued, date_created"
)
INVOICE_FIELDS = f"invoice_number, full_name, subtotal, tax, total, date_issued, date_created, {PAYMENT_COLUMN}"

IN_NEW_MONTH = "file_year = 2025 AND file_month = 7"
IS_NAMED = "full_name <> ''"
VALID_EMAIL = "regexp_full_match(email_address, '[a-zA-Z0-9._-]*@?[a-zA-Z0-9._-]*')"


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for `<name>` in the template and join the results with `separator`."""
    return separator.join(template.replace("<name>", str(name)) for name in names)


def scrub(text: str) -> str:
    """Replace each disallowed character with a space."""
    return rf"""regexp_replace({text}, '[\x00\n\r\t''"\\%_;]', ' ', 'g')"""


def strip(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def clean(text: str) -> str:
    """Replace disallowed characters with spaces, then trim whitespace."""
    return strip(scrub(text))


def normalize_name(name: str) -> str:
    """Lowercase and trim a name, collapsing whitespace to single spaces."""
    return (
        f"regexp_replace({strip(f'lower({name})')}, '{WHITESPACE_PATTERN}+', ' ', 'g')"
    )


def parse_amount(text: str) -> str:
    """Parse a string as a decimal amount, or null if invalid."""
    number = f"regexp_replace(trim({text}, ' '), '[$,]', '', 'g')"
    pattern = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
    return f"CASE WHEN regexp_full_match({number}, '{pattern}') THEN TRY_CAST({number} AS DECIMAL(18, 2)) END"


def day(text: str) -> str:
    """Parse a yyyy-MM-dd or M/d/yyyy string as a date, or null if invalid."""
    trimmed = f"trim({text}, ' ')"
    year_pattern = "(19|[2-9][0-9])[0-9][0-9]"
    return f"""CAST(CASE
        WHEN regexp_full_match({trimmed}, '{year_pattern}-[0-9][0-9]-[0-9][0-9]') THEN try_strptime({trimmed}, '%Y-%m-%d')
        WHEN regexp_full_match({trimmed}, '[0-9][0-9]?/[0-9][0-9]?/{year_pattern}') THEN try_strptime({trimmed}, '%m/%d/%Y')
        END AS DATE)"""


def client_id(text: str) -> str:
    """Parse a string as a BIGINT client ID, or null if invalid."""
    return f"CASE WHEN regexp_full_match({text}, ' *[0-9]{{1,18}} *') THEN TRY_CAST({text} AS BIGINT) END"


def month(date_expr: str) -> str:
    """Format a date as yyyy-MM."""
    return f"strftime({date_expr}, '%Y-%m')"


def cast_money(expr: str) -> str:
    """Cast an expression to the decimal type used for summed amounts."""
    return f"CAST({expr} AS DECIMAL(28, 2))"


def sum_or_zero(expr: str, condition: str = "true") -> str:
    """Sum an expression over the rows matching `condition`, defaulting to 0."""
    return cast_money(f"coalesce(sum({expr}) FILTER ({condition}), 0)")


def name_in(table: str, name: str = "full_name") -> str:
    """Build a predicate for an exact match on `full_name` in `table`. It never evaluates to null."""
    return f"coalesce({name} IN (SELECT full_name FROM {table}), false)"


def cast_documents(rows: str, amount_cols: list[str], date_cols: list[str]) -> str:
    """Clean client names, parse the given amount and date columns, and flag parse failures as `unreadable`."""
    parsed = {field: parse_amount(field) for field in amount_cols} | {
        field: day(field) for field in date_cols
    }
    replacements = ", ".join(f"{expr} AS {field}" for field, expr in parsed.items())
    parse_failed = " OR ".join(
        f"(trim({field}, ' ') <> '' AND {expr} IS NULL)"
        for field, expr in parsed.items()
    )
    return f"""(SELECT * REPLACE ({clean("full_name")} AS full_name, {replacements}),
        coalesce({parse_failed}, false) AS unreadable FROM {rows})"""


def typed_estimates(rows: str = "estimate_export") -> str:
    """Select exported estimates with all amount and date columns parsed."""
    with_tax = f"(SELECT * REPLACE (coalesce(tax, sales_tax) AS tax) FROM {rows})"
    return cast_documents(
        with_tax, ["subtotal", "tax", "total"], ["date_issued", "date_created"]
    )


def typed_invoices(rows: str = "invoice_export") -> str:
    """Select exported invoices with all amount and date columns parsed."""
    return cast_documents(
        rows,
        ["subtotal", "tax", "total", PAYMENT_COLUMN],
        ["date_issued", "date_created"],
    )


def cleaned_names(rows: str) -> str:
    """Select the rows with `full_name` cleaned."""
    return f"(SELECT * REPLACE ({clean('full_name')} AS full_name) FROM {rows})"


def versions(snapshot: str = "client_export") -> str:
    """Select snapshot rows with cleaned names and parsed IDs. `age` is 1 for the latest version of each name."""
    return f"""(SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY client_id DESC NULLS LAST, row_pos) AS age,
        count(*) OVER (PARTITION BY full_name) AS versions
        FROM (SELECT * REPLACE ({client_id("client_id")} AS client_id) FROM {cleaned_names(snapshot)}))"""


_CLEANED_FIELDS = [
    "email_address",
    "address",
    "address_2",
    "city",
    "state_province",
    "private_notes",
]

CURRENT_CLIENTS = f"""(SELECT * REPLACE ({expand_template(f"{clean('<name>')} AS <name>", _CLEANED_FIELDS)})
    FROM {versions()} WHERE age = 1 AND {IS_NAMED})"""

SNAPSHOT = cleaned_names("client_export")
NEW_ESTIMATES = f"(SELECT * FROM {typed_estimates()} WHERE {IN_NEW_MONTH})"
NEW_INVOICES = f"(SELECT * FROM {typed_invoices()} WHERE {IN_NEW_MONTH})"
READABLE_INVOICES = f"(SELECT * FROM {cast_documents('invoice_export', ['total'], ['date_issued'])} WHERE NOT unreadable)"

LATEST_INVOICES = f"""(SELECT * FROM {typed_invoices()} WHERE invoice_number IS NOT NULL AND NOT unreadable
    QUALIFY 1 = row_number() OVER (
        PARTITION BY invoice_number ORDER BY file_year DESC, file_month DESC, row_pos DESC))"""

STORED_DOCUMENTS = """(SELECT 'estimates' AS kind, estimate_number AS document_number, * FROM stored_estimates
    UNION ALL BY NAME SELECT 'invoices' AS kind, invoice_number AS document_number, * FROM stored_invoices)"""


def split_fields(record: str) -> str:
    """Split a record or header into unquoted fields, using the CSV dialect for its `file_path`."""

    def split(separator: str, quoted_pattern: str, escape_pattern: str) -> str:
        field_pattern = (
            f"""'("{quoted_pattern}"|[^' || {separator} || ']*)' || {separator}"""
        )
        unquoted = rf"""if(f LIKE '"%"', regexp_replace(f[2:-2], '{escape_pattern}', '\1', 'g'), f)"""
        return f"[{unquoted} FOR f IN regexp_extract_all({record} || {separator}, {field_pattern}, 1)]"

    quote_escaping = ('(?:[^"]|"")*', '"(")')
    backslash_escaping = (r'(?s:[^"\\]|\\.)*', r'\\(["\\])')
    return f"""CASE WHEN file_path = 'clients/clients.csv' THEN {split("','", *backslash_escaping)}
        WHEN file_path LIKE 'invoices/2025/%' THEN {split("chr(9)", *quote_escaping)} ELSE {split("','", *quote_escaping)} END"""


FILES = f"""(SELECT *, {split_fields("regexp_replace(header_line, '^' || chr(65279), '')")} AS headers,
    (SELECT count(*) FROM export_records r WHERE r.file_id = export_files.file_id) AS record_count FROM export_files)"""

RECORDS = f"(SELECT *, {split_fields('record_text')} AS fields FROM export_records JOIN {FILES} USING (file_id))"

CLIENT_HEADERS = [
    "Name",
    "Email Address",
    "Phone (mobile)",
    "Phone (other)",
    "Address",
    "Address 2",
    "City",
    "State / Province",
    "Zip / Postal Code",
    "Private Notes",
    "**(Do not edit) Client ID",
]
ESTIMATE_HEADERS = [
    "Estimate #",
    "Client Name",
    "Subtotal",
    "Tax",
    "Total",
    "Date Issued",
    "Date Created",
]
INVOICE_HEADERS = ["Invoice #", *ESTIMATE_HEADERS[1:], "Payment Received Less Refunds"]
