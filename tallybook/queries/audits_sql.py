"""DuckDB reference SQL for the queries in `audits`."""

from tallybook.queries import sql_terms as t
from tallybook.queries.loads_sql import LOADED_HISTORY_FILES

MALFORMED_EXPORT_RECORDS = f"""
SELECT record_pos, file_path, CAST(len(headers) AS INT) AS expected_fields, CAST(len(fields) AS INT) AS found_fields,
    record_text
FROM {t.RECORDS} WHERE len(headers) <> len(fields)"""


def _join_headers_sql(headers: str) -> str:
    return f"coalesce(array_to_string(list_sort(list_distinct({headers})), '|'), '')"


EXPORT_HEADER_AUDIT = f"""
WITH files AS (
    SELECT *, split_part(file_path, '/', 1) AS kind,
        CASE kind WHEN 'clients' THEN {t.CLIENT_HEADERS} WHEN 'estimates' THEN {t.ESTIMATE_HEADERS}
            ELSE {t.INVOICE_HEADERS} END AS expected,
        if(kind = 'estimates' AND 'Sales tax' IN headers, ['Tax', 'Sales tax'], []) AS stand_ins
    FROM {t.FILES} WHERE regexp_full_match(file_path, '(clients|estimates|invoices)/.*[.]csv'))
SELECT file_path, kind,
    {_join_headers_sql("[h FOR h IN expected IF NOT list_contains(headers || stand_ins, h)]")} AS missing_headers,
    {_join_headers_sql("[h FOR h IN headers IF NOT list_contains(expected || stand_ins, h)]")} AS unknown_headers, record_count
FROM files"""

EXPORT_MONTH_COVERAGE = f"""
WITH files AS (
    SELECT part.kind, make_date(CAST(part.y AS INT), CAST(part.m AS INT), 1) AS first_day, record_count
    FROM (SELECT *, regexp_extract(file_path,
              '^(estimates|invoices)/(?:.*/)?([0-9]{{4}})-([1-9]|10|11|12)(?: [(][0-9]+[)])?[.]csv$',
              ['kind', 'y', 'm']) AS part FROM {t.FILES})
    WHERE part.kind <> ''),
calendar AS (
    SELECT kind, unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM files GROUP BY kind)
SELECT kind, {t.month("first_day")} AS month, count(record_count) AS file_count,
    CAST(coalesce(sum(record_count), 0) AS BIGINT) AS record_count,
    CASE WHEN file_count = 0 THEN 'missing' WHEN file_count > 1 THEN 'repeated'
         WHEN sum(record_count) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM calendar LEFT JOIN files USING (kind, first_day) GROUP BY 1, 2"""

OVERLAPPING_EXPORT_FILES = f"""
SELECT kind, file_path, first_seen_in, count(*) AS repeated_records, record_count
FROM (SELECT *, split_part(file_path, '/', 1) AS kind,
          first(file_path) OVER (PARTITION BY kind, record_text ORDER BY len(file_path), file_path) AS first_seen_in
      FROM export_records JOIN {t.FILES} USING (file_id) WHERE file_path IN ({LOADED_HISTORY_FILES}))
WHERE file_path <> first_seen_in GROUP BY ALL"""


def _unreadable_values_sql(kind: str, amount_columns: list[str]) -> str:
    parse_exprs = {name: t.parse_amount(name) for name in amount_columns}
    parse_exprs |= {name: t.day(name) for name in ("date_issued", "date_created")}
    return " UNION ALL ".join(
        f"""SELECT '{kind}s' AS kind, row_pos, '{name}' AS column_name, {name} AS raw_value
            FROM {kind}_export WHERE trim({name}, ' ') <> '' AND {expr} IS NULL"""
        for name, expr in parse_exprs.items()
    )


UNREADABLE_DOCUMENT_VALUES = f"""
{_unreadable_values_sql("estimate", ["subtotal", "sales_tax", "tax", "total"])}
UNION ALL {_unreadable_values_sql("invoice", ["subtotal", "tax", "total", t.PAYMENT_COLUMN])}"""

BLANK_NAME_DOCUMENTS = f"""
SELECT *, if(raw_name IS NULL, 'null', 'blank') AS reason
FROM (SELECT 'estimates', row_pos, estimate_number, full_name, total FROM estimate_export
      UNION ALL SELECT 'invoices', row_pos, invoice_number, full_name, total FROM invoice_export
     ) documents (kind, row_pos, document_number, raw_name, raw_total)
WHERE coalesce({t.clean("raw_name")}, '') = ''"""

_COLUMN_PROFILE = f"""
SELECT '<name>' AS column_name, count(*) - count(raw) AS null_count,
    count(*) FILTER (raw <> {t.scrub("raw")}) AS scrub_changed, count(*) FILTER (raw <> cleaned) AS clean_changed,
    count(*) FILTER (cleaned = '') AS empty_after, count(DISTINCT raw) AS distinct_before,
    count(DISTINCT cleaned) AS distinct_after
FROM (SELECT <name> AS raw, {t.clean("<name>")} AS cleaned FROM client_export)"""

CLIENT_CLEANING_PROFILE = t.expand_template(
    _COLUMN_PROFILE, ["full_name", *t.DETAIL_FIELDS], " UNION ALL "
)

MONTHLY_LOAD_AUDIT = f"""
WITH estimates AS {t.NEW_ESTIMATES}, snapshot AS {t.SNAPSHOT},
named AS (
    SELECT *, {t.name_in("snapshot")} AS in_snapshot, NOT {t.name_in("stored_clients")} AS is_new
    FROM estimates WHERE {t.IS_NAMED})
SELECT 'estimates_read' AS metric, count(*) AS n FROM estimates
UNION ALL SELECT 'invoices_read', count(*) FROM invoice_export WHERE {t.IN_NEW_MONTH}
UNION ALL SELECT 'snapshot_read', count(*) FROM snapshot
UNION ALL SELECT 'stored_read', count(*) FROM stored_clients
UNION ALL SELECT 'snapshot_unique', count(*) FROM (SELECT DISTINCT full_name FROM snapshot)
UNION ALL SELECT 'join_dates_found', count(DISTINCT full_name) FROM named WHERE in_snapshot AND date_created IS NOT NULL
UNION ALL SELECT 'new_names', count(DISTINCT full_name) FROM named WHERE is_new
UNION ALL SELECT 'inserted_clients', count(DISTINCT full_name) FROM named WHERE is_new AND in_snapshot
UNION ALL SELECT 'orphan_names', count(DISTINCT full_name) FROM named WHERE is_new AND NOT in_snapshot
UNION ALL SELECT 'orphan_estimates', count(*) FROM named WHERE is_new AND NOT in_snapshot"""

FOREIGN_KEY_VIOLATIONS = f"""
SELECT kind, full_name, count(*) AS documents, {t.cast_money("sum(total)")} AS total_sum FROM {t.STORED_DOCUMENTS}
WHERE full_name IS NOT NULL AND NOT {t.name_in("stored_clients")} GROUP BY ALL"""

REPEATED_DOCUMENT_NUMBERS = f"""
SELECT kind, document_number, count(*) AS row_count,
    count(DISTINCT (full_name, subtotal, tax, total, {t.PAYMENT_COLUMN}, date_issued, date_created)) AS versions,
    count(DISTINCT full_name) AS name_count
FROM {t.STORED_DOCUMENTS} WHERE document_number IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

DOCUMENT_AMOUNT_MISMATCHES = f"""
SELECT kind, document_number, full_name, subtotal, tax, total,
    {t.cast_money(f"{t.cast_money('total')} - subtotal - coalesce(tax, 0)")} AS difference
FROM {t.STORED_DOCUMENTS} WHERE difference <> 0"""

INVOICE_NUMBER_GAPS = """
SELECT lag(n) OVER (ORDER BY n) + 1 AS first_missing, n - 1 AS last_missing, n - first_missing AS missing_count
FROM (SELECT CAST(invoice_number AS BIGINT) AS n FROM stored_invoices
      WHERE regexp_full_match(invoice_number, '[0-9]{1,18}'))
QUALIFY missing_count > 0"""

_EXPORTED_DOCUMENTS = """(SELECT 'estimates' AS kind, * FROM estimate_export
    UNION ALL BY NAME SELECT 'invoices' AS kind, * FROM invoice_export)"""

LATE_DOCUMENT_PROFILE = f"""
SELECT kind, CAST(date_diff('month', date_issued, make_date(file_year, file_month, 1)) AS INT) AS months_late,
    count(*) AS documents, {t.sum_or_zero("total")} AS value,
    sum(documents) OVER (PARTITION BY kind ORDER BY months_late) / sum(documents) OVER (PARTITION BY kind)
        AS share_arrived
FROM {t.cast_documents(_EXPORTED_DOCUMENTS, ["total"], ["date_issued"])} WHERE date_issued IS NOT NULL GROUP BY 1, 2"""

_CHANGED_FIELD = """
SELECT invoice_number, '<name>' AS column_name, CAST(s.<name> AS TEXT) AS stored_value,
    CAST(n.<name> AS TEXT) AS exported_value
FROM stored_invoices s JOIN newest n USING (invoice_number) WHERE s.<name> IS DISTINCT FROM n.<name>"""

REEXPORTED_INVOICE_CHANGES = f"""
WITH newest AS {t.LATEST_INVOICES} {t.expand_template(_CHANGED_FIELD, t.INVOICE_FIELDS.split(", ")[1:], " UNION ")}"""

STALE_JOIN_DATES = """
SELECT CAST(ingested_time AS DATE) AS load_date, count(*) AS clients,
    count(due) FILTER (join_date IS NULL) AS to_fill, count(*) FILTER (join_date <> due) AS to_move,
    count(join_date) FILTER (due IS NULL) AS to_clear
FROM stored_clients
LEFT JOIN (SELECT full_name, min(date_issued) AS due FROM stored_estimates GROUP BY 1) USING (full_name)
WHERE ingested_time IS NOT NULL GROUP BY 1"""

_RECONCILED = f"""(
WITH checked AS (SELECT * FROM <name>_export WHERE (file_year, file_month) <= (2025, 6)),
exported AS (SELECT <name>_number AS document_number, count(*) AS n, sum({t.parse_amount("total")}) AS value
    FROM checked GROUP BY 1),
kept AS (SELECT <name>_number AS document_number, count(*) AS n, sum(total) AS value,
    bool_or(100 * year(date_created) + month(date_created) IN (SELECT 100 * file_year + file_month FROM checked)) AS due
    FROM stored_<name>s GROUP BY 1)
SELECT '<name>s' AS kind, document_number, coalesce(e.n, 0) AS exported_rows, coalesce(s.n, 0) AS stored_rows,
    {t.cast_money("coalesce(e.value, 0)")} AS exported_total, {t.cast_money("coalesce(s.value, 0)")} AS stored_total,
    CASE WHEN s.n IS NULL THEN 'not_stored' WHEN e.n IS NULL THEN 'not_exported' WHEN s.n <> e.n THEN 'count_differs'
         WHEN exported_total <> stored_total THEN 'total_differs' ELSE 'matched' END AS status
FROM exported e FULL JOIN kept s USING (document_number) WHERE document_number IS NOT NULL AND (e.n > 0 OR due))"""

RECONCILE_LOADED_MONTHS = t.expand_template(
    _RECONCILED, ["estimate", "invoice"], " UNION ALL "
)
