"""DuckDB reference queries for the functions in `maintenance`."""

from tallybook.queries import sql_terms as t
from tallybook.queries.loads_sql import OUTSTANDING_MONTHS

BACKFILL_JOIN_DATE = """
SELECT c.* REPLACE (if(CAST(ingested_time AS DATE) = DATE '2025-07-11', first_estimate, join_date) AS join_date)
FROM stored_clients c
LEFT JOIN (SELECT full_name, min(date_issued) AS first_estimate FROM stored_estimates GROUP BY 1) USING (full_name)"""

_UPDATED = [*t.DETAIL_FIELDS, "client_id"]

UPSERT_CLIENTS_FROM_SNAPSHOT = f"""
WITH newest AS {t.CURRENT_CLIENTS}
SELECT s.full_name, {t.expand_template("if(n.full_name IS NULL, s.<name>, n.<name>) AS <name>", _UPDATED)}, join_date,
    if(n.full_name IS NOT NULL AND ({t.expand_template("s.<name> IS DISTINCT FROM n.<name>", _UPDATED, " OR ")}),
       'updated', 'unchanged') AS change
FROM stored_clients s LEFT JOIN newest n ON n.full_name = s.full_name
UNION ALL SELECT {t.TEXT_FIELDS}, client_id, NULL, 'inserted' FROM newest WHERE NOT {t.name_in("stored_clients")}"""

MERGE_REEXPORTED_INVOICES = f"""
WITH winners AS {t.LATEST_INVOICES}
SELECT {t.INVOICE_FIELDS},
    if(invoice_number IN (SELECT invoice_number FROM stored_invoices), 'replaced', 'inserted') AS change
FROM winners
UNION ALL SELECT {t.INVOICE_FIELDS}, 'kept' FROM stored_invoices ANTI JOIN winners USING (invoice_number)"""

CONSOLIDATE_NAME_VARIANTS = f"""
SELECT old_name, surviving_name,
    (SELECT count(*) FROM stored_estimates WHERE full_name = old_name) AS estimates_moved,
    (SELECT count(*) FROM stored_invoices WHERE full_name = old_name) AS invoices_moved
FROM (SELECT DISTINCT full_name AS old_name, {t.normalize_name("full_name")} AS form,
          first(full_name) OVER (PARTITION BY form ORDER BY client_id DESC NULLS LAST, full_name) AS surviving_name
      FROM stored_clients)
WHERE form <> '' AND old_name <> surviving_name"""

REMOVE_DOUBLE_LOADS = f"""
SELECT kind, {t.month("date_issued")} AS month, count(*) AS rows_removed, {t.sum_or_zero("total")} AS value_removed
FROM (SELECT * FROM {t.STORED_DOCUMENTS} WHERE document_number IS NOT NULL
      QUALIFY 1 < row_number() OVER (
          PARTITION BY kind, document_number, full_name, subtotal, tax, total, {t.PAYMENT_COLUMN}, date_issued, date_created))
GROUP BY 1, 2"""

REFRESH_MONTHLY_TOTALS = f"""
SELECT {t.month("date_issued")} AS month, count(*) FILTER (NOT is_new) AS count_before,
    {t.sum_or_zero("total", "NOT is_new")} AS value_before, count(*) AS count_after,
    {t.sum_or_zero("total")} AS value_after, bool_or(is_new) AS touched
FROM (SELECT date_issued, total, false AS is_new FROM stored_invoices
      UNION ALL SELECT date_issued, total, true FROM {t.READABLE_INVOICES} WHERE {t.IN_NEW_MONTH})
GROUP BY 1"""

RELEASE_QUARANTINED_INVOICES = f"""
WITH {OUTSTANDING_MONTHS}
SELECT row_pos, file_year, file_month, {t.INVOICE_FIELDS} FROM checked
WHERE kind = 'invoices' AND NOT unreadable AND added_in > period"""

DATABASE_APPEND_AND_READ = (
    f"SELECT {t.INVOICE_FIELDS}, ingested_date FROM stored_invoices"
)

UNDO_LOAD = f"""
WITH everything AS (
    SELECT *, coalesce(CAST(ingested_time AS DATE), ingested_date) IS NOT DISTINCT FROM DATE '2025-07-22' AS undone
    FROM (SELECT 'clients' AS kind, * FROM stored_clients UNION ALL BY NAME SELECT * FROM {t.STORED_DOCUMENTS})),
other_clients AS (SELECT full_name FROM everything WHERE NOT undone AND kind = 'clients'),
other_documents AS (SELECT full_name FROM everything WHERE NOT undone AND kind <> 'clients')
SELECT kind AS target,
    if(kind = 'clients' AND {t.name_in("other_documents")} AND NOT {t.name_in("other_clients")}, 'kept', 'removed')
        AS action,
    full_name, client_id, document_number, total, date_issued
FROM everything WHERE undone"""
