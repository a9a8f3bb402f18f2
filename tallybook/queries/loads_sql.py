"""DuckDB reference queries for the functions in `loads`."""

from tallybook.queries import sql_terms as t

# CSV field values that are parsed as null.
_NULL_TOKENS = """'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
    'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"""

_COLUMNS = {
    "clients": dict(zip(t.CLIENT_HEADERS, f"{t.TEXT_FIELDS}, client_id".split(", "))),
    "estimates": dict(
        zip(
            [*t.ESTIMATE_HEADERS, "Sales tax"],
            f"{t.ESTIMATE_FIELDS}, sales_tax".split(", "),
        )
    ),
    "invoices": dict(zip(t.INVOICE_HEADERS, t.INVOICE_FIELDS.split(", "))),
}
_TYPED = {"estimates": t.typed_estimates, "invoices": t.typed_invoices}
_FIRST_LOAD = "TIMESTAMP '2025-07-11 00:00:00' AS ingested_time"


def _records(kind: str, path_pattern: str, transform=str) -> str:
    def column_sql(header: str) -> str:
        field = f"fields[list_position(headers, '{header}')]"
        return transform(f"CASE WHEN {field} NOT IN ({_NULL_TOKENS}) THEN {field} END")

    columns = ", ".join(
        f"{column_sql(header)} AS {name}" for header, name in _COLUMNS[kind].items()
    )
    return f"""(SELECT file_path, record_pos AS row_pos, len(fields) <> len(headers) AS malformed, {columns}
        FROM {t.RECORDS} WHERE regexp_full_match(file_path, '{path_pattern}[.]csv'))"""


def _well_formed_sql(kind: str, path_pattern: str, transform=str) -> str:
    return (
        f"(SELECT * FROM {_records(kind, path_pattern, transform)} WHERE NOT malformed)"
    )


def _history_sql(kind: str) -> str:
    return f"""(SELECT * FROM {_TYPED[kind](_records(kind, f"{kind}/[^/]*", t.scrub))}
        QUALIFY {t.IS_NAMED}
            AND NOT bool_or(malformed OR (unreadable AND {t.IS_NAMED})) OVER (PARTITION BY file_path))"""


def _is_loadable_sql(new_clients: str) -> str:
    return f"NOT unreadable AND (full_name IS NULL OR {t.name_in('stored_clients')} OR {t.name_in(new_clients)})"


def _month_outcomes_sql(rows: str, fields: str) -> str:
    return f"""
SELECT row_pos, outcome, {fields}, CASE WHEN outcome = 'loaded' THEN DATE '2025-08-26' END AS ingested_date
FROM (SELECT *, CASE WHEN unreadable THEN 'unreadable'
                     WHEN full_name IS NULL OR {t.name_in("stored_clients")} THEN 'loaded'
                     ELSE 'unknown_client' END AS outcome FROM {rows})"""


_FIRST_SNAPSHOT = t.versions(_well_formed_sql("clients", "clients/clients", t.scrub))

LOAD_CLIENTS_FULL = f"""
WITH snapshot AS {_FIRST_SNAPSHOT}
SELECT 'clients' AS target, {t.TEXT_FIELDS}, client_id, {_FIRST_LOAD} FROM snapshot
QUALIFY row_pos = min(row_pos) OVER (PARTITION BY full_name)
UNION ALL SELECT 'dup_name_clients', {t.TEXT_FIELDS}, client_id, {_FIRST_LOAD} FROM snapshot WHERE versions > 1"""

LOAD_ESTIMATES_FULL = f"SELECT file_path, {t.ESTIMATE_FIELDS}, {_FIRST_LOAD} FROM {_history_sql('estimates')}"

LOAD_INVOICES_FULL = f"SELECT file_path, {t.INVOICE_FIELDS}, {_FIRST_LOAD} FROM {_history_sql('invoices')}"

RUN_FIRST_LOAD = f"""
WITH snapshot AS {_FIRST_SNAPSHOT}, estimates AS {_history_sql("estimates")}, invoices AS {_history_sql("invoices")},
clients AS (SELECT full_name FROM snapshot UNION SELECT full_name FROM estimates UNION SELECT full_name FROM invoices)
SELECT full_name, full_name IS NOT NULL AND NOT {t.name_in("snapshot")} AS is_stub,
    (SELECT count(*) FROM estimates e WHERE e.full_name = c.full_name) AS estimates_count,
    (SELECT count(*) FROM invoices i WHERE i.full_name = c.full_name) AS invoices_count,
    (SELECT {t.sum_or_zero("total")} FROM invoices i WHERE i.full_name = c.full_name) AS invoiced
FROM clients c"""

STUB_CLIENTS = f"""
SELECT DISTINCT full_name, 'upstream' AS source, TIMESTAMP '2025-11-03 00:00:00' AS ingested_time
FROM {t.cleaned_names("(SELECT full_name FROM estimate_export UNION ALL SELECT full_name FROM invoice_export)")}
WHERE {t.IS_NAMED} AND NOT {t.name_in("stored_clients")}"""

LOAD_NEW_CLIENTS = f"""
SELECT {t.TEXT_FIELDS}, client_id, join_date, DATE '2025-08-26' AS ingested_date
FROM {t.CURRENT_CLIENTS}
JOIN (SELECT full_name, min(date_created) AS join_date FROM {t.NEW_ESTIMATES} GROUP BY 1) USING (full_name)
WHERE NOT {t.name_in("stored_clients")}"""

LOAD_ESTIMATES_MONTH = _month_outcomes_sql(t.NEW_ESTIMATES, t.ESTIMATE_FIELDS)

LOAD_INVOICES_MONTH = _month_outcomes_sql(t.NEW_INVOICES, t.INVOICE_FIELDS)

RUN_MONTHLY_LOAD = f"""
WITH snapshot AS {t.versions(_well_formed_sql("clients", "clients/2025/Clients"))},
estimates AS {t.typed_estimates(_well_formed_sql("estimates", "estimates/2025/2025-7"))},
invoices AS {t.typed_invoices(_well_formed_sql("invoices", "invoices/2025/2025-7"))},
added AS (
    SELECT full_name, max(client_id) AS client_id, min(date_created) AS join_date
    FROM snapshot JOIN estimates USING (full_name)
    WHERE age = 1 AND {t.IS_NAMED} AND NOT {t.name_in("stored_clients")} GROUP BY 1)
SELECT 'clients' AS target, * FROM added
UNION ALL BY NAME SELECT 'estimates' AS target, full_name, estimate_number AS document_number, total, date_issued
FROM estimates WHERE {_is_loadable_sql("added")}
UNION ALL BY NAME SELECT 'invoices' AS target, full_name, invoice_number AS document_number, total, date_issued
FROM invoices WHERE {_is_loadable_sql("added")}"""

RESUME_MONTHLY_LOAD = f"""
WITH added AS ({LOAD_NEW_CLIENTS}),
store AS (
    SELECT kind AS target, ingested_date, full_name, total FROM {t.STORED_DOCUMENTS}
    UNION ALL SELECT 'clients', ingested_date, full_name, NULL FROM stored_clients
    UNION ALL SELECT 'clients', ingested_date, full_name, NULL FROM added
    UNION ALL SELECT 'estimates', DATE '2025-08-26', full_name, total FROM {t.NEW_ESTIMATES} WHERE {_is_loadable_sql("added")}
    UNION ALL SELECT 'invoices', DATE '2025-08-26', full_name, total FROM {t.NEW_INVOICES} WHERE {_is_loadable_sql("added")})
SELECT target, ingested_date, count(*) AS row_count, count(DISTINCT full_name) AS name_count,
    {t.cast_money("sum(total)")} AS total_sum
FROM store GROUP BY ALL"""

# CTEs for the documents after June 2025 and the month each client is added. `loads` flags rows their month accepts.
OUTSTANDING_MONTHS = f"""
outstanding AS (
    SELECT *, file_year * 12 + file_month AS period
    FROM (SELECT 'estimates' AS kind, * FROM {t.typed_estimates()}
          UNION ALL BY NAME SELECT 'invoices' AS kind, * FROM {t.typed_invoices()})
    WHERE period > 2025 * 12 + 6),
added AS (
    SELECT full_name, min(period) AS added_in FROM outstanding
    WHERE kind = 'estimates' AND {t.IS_NAMED} AND {t.name_in(t.SNAPSHOT)} AND NOT {t.name_in("stored_clients")}
    GROUP BY 1),
checked AS (
    SELECT *, NOT unreadable AND
        (full_name IS NULL OR {t.name_in("stored_clients")} OR coalesce(added_in <= period, false)) AS loads
    FROM outstanding LEFT JOIN added USING (full_name))"""

CATCH_UP_MONTHS = f"""
WITH {OUTSTANDING_MONTHS}
SELECT file_year, file_month, count(DISTINCT full_name) FILTER (added_in = period) AS clients_added,
    count(*) FILTER (kind = 'estimates' AND loads) AS estimates_loaded,
    count(*) FILTER (kind = 'estimates' AND NOT loads) AS estimates_rejected,
    count(*) FILTER (kind = 'invoices' AND loads) AS invoices_loaded,
    count(*) FILTER (kind = 'invoices' AND NOT loads) AS invoices_rejected,
    {t.sum_or_zero("total", "kind = 'invoices' AND loads")} AS invoiced
FROM checked GROUP BY ALL"""

STRICT_MONTH_GATE = f"""
SELECT kind, file_year, file_month, count(*) AS rows_read, count(*) FILTER (unreadable) AS unreadable_rows,
    count(full_name) FILTER (NOT {t.name_in("stored_clients")}) AS unknown_client_rows,
    unreadable_rows + unknown_client_rows = 0 AS accepted, if(accepted, rows_read, 0) AS rows_written
FROM (SELECT 'estimates' AS kind, * FROM {t.typed_estimates()}
      UNION ALL BY NAME SELECT 'invoices' AS kind, * FROM {t.typed_invoices()})
GROUP BY 1, 2, 3"""


LOADED_HISTORY_FILES = " UNION ".join(
    f"SELECT file_path FROM {_history_sql(kind)}" for kind in _TYPED
)


def _header_check_sql(kind: str, key_columns: list[str]) -> str:
    header_map = {
        header: name.replace("sales_tax", "tax")
        for header, name in _COLUMNS[kind].items()
    }
    found = ", ".join(
        f"if(list_contains(headers, '{header}'), '{name}', '')"
        for header, name in header_map.items()
    )
    expected = sorted(set(header_map.values()))
    return f"""
SELECT file_path, '{kind}' AS kind, if(refused, 'refused', if(missing = [], 'complete', 'warned')) AS outcome,
    coalesce(array_to_string(missing, '|'), '') AS missing_columns,
    count(row_pos) FILTER (NOT (refused OR malformed)) AS rows_staged,
    count(row_pos) FILTER (refused OR malformed) AS rows_quarantined,
    count(DISTINCT full_name) FILTER (NOT (refused OR malformed)) AS name_count
FROM (SELECT *, len(missing) = {len(expected)} OR list_has_any(missing, {key_columns}) AS refused
      FROM (SELECT file_path, [name FOR name IN {expected} IF NOT list_contains([{found}], name)] AS missing
            FROM {t.FILES} WHERE file_path LIKE '{kind}/%.csv'))
LEFT JOIN {_records(kind, f"{kind}/.*")} USING (file_path) GROUP BY 1, 2, 3, 4"""


_KEY_COLUMNS = {
    "clients": ["full_name", "client_id"],
    "estimates": ["full_name", "date_created"],
    "invoices": [],
}

LOAD_WITH_HEADER_CHECK = " UNION ALL ".join(
    _header_check_sql(kind, keys) for kind, keys in _KEY_COLUMNS.items()
)


def _deduplicate_by_id_sql(path_pattern: str) -> str:
    rows = t.cleaned_names(_well_formed_sql("clients", path_pattern))
    return f"""(SELECT * FROM (SELECT * REPLACE ({t.client_id("client_id")} AS client_id) FROM {rows})
        WHERE client_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY row_pos) = 1)"""


CLIENT_CHANGE_FEED = f"""
SELECT client_id,
    CASE WHEN o.row_pos IS NULL THEN 'added' WHEN n.row_pos IS NULL THEN 'removed'
         WHEN o.full_name IS DISTINCT FROM n.full_name THEN 'renamed'
         WHEN {t.expand_template("o.<name> IS DISTINCT FROM n.<name>", t.DETAIL_FIELDS, " OR ")} THEN 'changed' END AS change,
    o.full_name AS old_name, n.full_name, {t.expand_template("n.<name>", t.DETAIL_FIELDS)}
FROM {_deduplicate_by_id_sql("clients/clients")} o FULL JOIN {_deduplicate_by_id_sql("clients/2025/Clients")} n USING (client_id)
WHERE change IS NOT NULL"""
