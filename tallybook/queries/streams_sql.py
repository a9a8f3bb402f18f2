"""DuckDB reference queries for the results of the functions in `streams` after all input is processed."""

from tallybook.queries import sql_terms as t

STREAM_LOAD_ESTIMATES = f"""
SELECT row_pos, file_year, file_month, {t.ESTIMATE_FIELDS} FROM {t.typed_estimates()}
WHERE NOT unreadable AND (full_name IS NULL OR {t.name_in("stored_clients")})"""

STREAM_MONTHLY_INVOICE_VALUE = f"""
SELECT {t.month("date_issued")} AS month, count(*) AS invoices_count, {t.cast_money("sum(total)")} AS total_invoices
FROM {t.READABLE_INVOICES} GROUP BY 1"""

STREAM_LATEST_CLIENT_VERSIONS = (
    f"SELECT {t.TEXT_FIELDS}, client_id, row_pos FROM {t.CURRENT_CLIENTS}"
)

STREAM_DISTINCT_INVOICES = f"SELECT DISTINCT invoice_number, full_name, date_issued, total FROM {t.READABLE_INVOICES}"

STREAM_CLIENT_STATUS = f"""
SELECT full_name, if(bool_or(is_invoice), 'customer', 'lead') AS status,
    count(*) FILTER (NOT is_invoice) AS estimates_count, count(*) FILTER (is_invoice) AS invoices_count,
    min(date_issued) FILTER (NOT is_invoice) AS first_estimate, min(date_issued) FILTER (is_invoice) AS first_invoice
FROM (SELECT full_name, date_issued, false AS is_invoice FROM {t.typed_estimates()}
      UNION ALL SELECT full_name, date_issued, true FROM {t.typed_invoices()})
WHERE {t.IS_NAMED} GROUP BY 1"""
