"""DuckDB reference queries for the functions in `sales`, excluding the approximate ones."""

from tallybook.queries import sql_terms as t

CLIENT_OVERVIEW = f"""
SELECT full_name, CASE max(kind) WHEN 'invoices' THEN 'customer' WHEN 'estimates' THEN 'lead'
                  ELSE 'inactive' END AS segment,
    count(*) FILTER (kind = 'estimates') AS estimates_count, count(*) FILTER (kind = 'invoices') AS invoices_count,
    {t.sum_or_zero("total", "kind = 'estimates'")} AS estimated,
    {t.sum_or_zero("total", "kind = 'invoices'")} AS invoiced,
    {t.sum_or_zero(t.PAYMENT_COLUMN)} AS paid, max(date_issued) AS last_activity
FROM (SELECT DISTINCT full_name FROM stored_clients WHERE full_name IS NOT NULL)
LEFT JOIN {t.STORED_DOCUMENTS} USING (full_name) GROUP BY 1"""

# One row per name with a dated estimate: its first estimate date and the days from then until its next invoice.
LEADS = """(
    SELECT full_name, start_date,
        (SELECT min(date_issued) FROM stored_invoices i
         WHERE i.full_name = s.full_name AND date_issued >= start_date) - start_date AS days
    FROM (SELECT full_name, min(date_issued) AS start_date FROM stored_estimates GROUP BY 1) s
    WHERE full_name IS NOT NULL AND start_date IS NOT NULL)"""

LEAD_CONVERSION_BY_COHORT = f"""
SELECT {t.month("start_date")} AS cohort, count(*) AS leads, count(days) AS converted,
    count(*) FILTER (days <= 90) AS converted_90d, count(days) / count(*) AS conversion_rate,
    CAST(median(days) AS DOUBLE) AS median_days
FROM {LEADS} GROUP BY 1"""

INVOICE_TO_ESTIMATE_MATCH = """
WITH quotes AS (
    SELECT * FROM stored_estimates WHERE date_issued IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY full_name, date_issued
        ORDER BY date_created DESC NULLS LAST, estimate_number DESC NULLS LAST, total DESC NULLS LAST))
SELECT invoice_number, i.full_name, i.date_issued AS invoice_date, i.total AS invoice_total, estimate_number,
    q.date_issued AS estimate_date, q.total AS estimate_total,
    CAST(i.date_issued - q.date_issued AS INT) AS days_between
FROM stored_invoices i ASOF LEFT JOIN quotes q ON i.full_name = q.full_name AND i.date_issued >= q.date_issued"""

ESTIMATE_REVISION_RUNS = """
WITH paused AS (
    SELECT *, date_created - lag(date_created) OVER (PARTITION BY full_name ORDER BY date_created) AS pause
    FROM stored_estimates WHERE full_name IS NOT NULL AND date_created IS NOT NULL),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 30) OVER (PARTITION BY full_name ORDER BY date_created) AS run_number
    FROM paused)
SELECT full_name, run_number, min(date_created) AS first_created, max(date_created) AS last_created,
    count(*) AS estimates_count, first(total ORDER BY date_created, total DESC NULLS LAST) AS first_total,
    first(total ORDER BY date_created DESC, total DESC NULLS LAST) AS last_total
FROM numbered GROUP BY 1, 2"""

OPEN_HOT_LEADS = f"""
WITH latest AS (
    SELECT full_name, date_issued AS last_estimate_date, total AS last_estimate_total FROM stored_estimates
    WHERE date_issued <= DATE '2025-06-30' AND {t.name_in("stored_clients")}
    QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY date_issued DESC, total DESC NULLS LAST) = 1),
invoices AS (SELECT * FROM stored_invoices WHERE date_issued <= DATE '2025-06-30')
SELECT full_name,
    (SELECT min(email_address) FROM stored_clients c
     WHERE c.full_name = l.full_name AND {t.VALID_EMAIL}) AS email_address,
    last_estimate_date, last_estimate_total, {t.name_in("invoices")} AS was_customer
FROM latest l
WHERE last_estimate_date >= DATE '2025-04-01'
    AND NOT EXISTS (FROM invoices i WHERE i.full_name = l.full_name AND date_issued >= last_estimate_date)"""

RECEIVABLES_AGING = f"""
SELECT full_name, count(*) AS open_invoices, {t.sum_or_zero("balance", "age <= 30")} AS due_0_30,
    {t.sum_or_zero("balance", "age BETWEEN 31 AND 60")} AS due_31_60,
    {t.sum_or_zero("balance", "age BETWEEN 61 AND 90")} AS due_61_90,
    {t.sum_or_zero("balance", "age > 90")} AS due_over_90, {t.sum_or_zero("balance", "age IS NULL")} AS due_undated,
    {t.sum_or_zero("balance")} AS due_total
FROM (SELECT *, {t.cast_money("total")} - coalesce({t.PAYMENT_COLUMN}, 0) AS balance, DATE '2025-06-30' - date_issued AS age
      FROM stored_invoices)
WHERE balance > 0 AND coalesce(age, 0) >= 0 GROUP BY 1"""

# Invoices with an issue date, enriched with the client's state.
INVOICES_WITH_STATE = f"""(
    SELECT *, coalesce((SELECT min(nullif(upper({t.strip("state_province")}), '')) FROM stored_clients c
                        WHERE c.full_name = i.full_name), 'UNKNOWN') AS state
    FROM stored_invoices i WHERE date_issued IS NOT NULL)"""

SALES_TAX_SUMMARY = f"""
SELECT CASE grouping(state, quarter) WHEN 0 THEN 'quarter' WHEN 1 THEN 'state' ELSE 'all' END AS level, state, quarter,
    count(*) AS invoices_count, {t.sum_or_zero("subtotal")} AS subtotal_sum, {t.sum_or_zero("tax")} AS tax_sum
FROM (SELECT *, strftime(date_issued, '%Y-Q') || quarter(date_issued) AS quarter FROM {INVOICES_WITH_STATE})
GROUP BY ROLLUP (state, quarter)"""

CUSTOMER_RETENTION = f"""
SELECT CAST(cohort AS INT) AS cohort, CAST(year(date_issued) - cohort AS INT) AS years_later,
    count(DISTINCT full_name) AS customers, {t.sum_or_zero("total")} AS invoiced,
    customers / first(customers) OVER (PARTITION BY cohort ORDER BY years_later) AS retention
FROM (SELECT *, year(min(date_issued) OVER (PARTITION BY full_name)) AS cohort
      FROM stored_invoices WHERE full_name IS NOT NULL AND date_issued IS NOT NULL)
GROUP BY cohort, years_later"""
