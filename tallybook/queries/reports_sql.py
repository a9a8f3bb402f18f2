"""DuckDB reference queries for the functions in `reports`."""

from tallybook.queries import sql_terms as t

_ISSUED = t.month("date_issued")

CLIENTS_PER_MONTH = f"""
SELECT {t.month("join_date")} AS month, count(*) AS clients_joined FROM stored_clients
GROUP BY 1 HAVING month IS NOT NULL"""

ESTIMATES_PER_MONTH = f"SELECT {_ISSUED} AS month, count(*) AS estimates_count FROM stored_estimates GROUP BY 1"

INVOICES_PER_MONTH = f"SELECT {_ISSUED} AS month, count(*) AS invoices_count FROM stored_invoices GROUP BY 1"

INVOICE_VALUE_PER_MONTH = f"""
SELECT {_ISSUED} AS month, {t.cast_money("sum(total)")} AS total_invoices FROM stored_invoices GROUP BY 1"""

RUN_SQL_REPORT = f"""
SELECT {_ISSUED} AS month, full_name, {t.cast_money("sum(total)")} AS total_value
FROM stored_invoices JOIN stored_clients USING (full_name) GROUP BY 1, 2"""


def _first_five_sql(window_spec: str, condition: str = "true") -> str:
    return f"""(SELECT CAST(row_number() OVER ({window_spec}, full_name) AS INT) AS position, *
        FROM ({RUN_SQL_REPORT}) WHERE {condition} QUALIFY position <= 5)"""


TOP_FIVE_CLIENT_MONTHS = f"SELECT * FROM {_first_five_sql('ORDER BY month NULLS LAST, total_value DESC NULLS FIRST')}"

BOTTOM_FIVE_CLIENT_MONTHS = f"SELECT * FROM {_first_five_sql('ORDER BY month NULLS LAST, total_value', 'total_value > 0')}"

TOP_CLIENTS_PER_MONTH = f"""
SELECT month, position, full_name, total_value
FROM {_first_five_sql("PARTITION BY month ORDER BY total_value DESC NULLS LAST")}"""

BOTTOM_CLIENTS_PER_MONTH = f"""
SELECT month, position, full_name, total_value
FROM {_first_five_sql("PARTITION BY month ORDER BY total_value", "total_value > 0")}"""


def _sum_by_month_sql(ranking_sql: str, alias: str = "value") -> str:
    return f"(SELECT month, {t.sum_or_zero('total_value')} AS {alias} FROM ({ranking_sql}) GROUP BY 1)"


RANKED_VALUE_PER_MONTH = f"""
SELECT month, top_value, {t.cast_money("coalesce(bottom_value, 0)")} AS bottom_value
FROM {_sum_by_month_sql(TOP_CLIENTS_PER_MONTH, "top_value")}
LEFT JOIN {_sum_by_month_sql(BOTTOM_CLIENTS_PER_MONTH, "bottom_value")} USING (month)
WHERE month IS NOT NULL"""

RUN_MONTHLY_REPORTS = f"""
WITH series (report, month, value) AS (
    SELECT 'clients', * FROM ({CLIENTS_PER_MONTH})
    UNION ALL SELECT 'estimates', * FROM ({ESTIMATES_PER_MONTH})
    UNION ALL SELECT 'invoices', * FROM ({INVOICES_PER_MONTH})
    UNION ALL SELECT 'sum_invoices', * FROM ({INVOICE_VALUE_PER_MONTH})
    UNION ALL SELECT 'top5_high', * FROM {_sum_by_month_sql(TOP_FIVE_CLIENT_MONTHS)}
    UNION ALL SELECT 'top5_low', * FROM {_sum_by_month_sql(BOTTOM_FIVE_CLIENT_MONTHS)}),
grid AS (
    SELECT report, year, CAST(unnest(range(1, 13)) AS INT) AS month_number
    FROM (SELECT DISTINCT report, CAST(month[:4] AS INT) AS year FROM series)
    WHERE year IN (2019, 2020, 2021, 2024, 2025))
SELECT g.report, year, month_number,
    {t.cast_money("CASE WHEN (year, month_number) > (2025, 6) THEN NULL WHEN month IS NULL THEN 0 ELSE value END")} AS value
FROM grid g LEFT JOIN series s ON s.report = g.report AND month = printf('%d-%02d', year, month_number)"""

CLIENTS_JOINED_TIMELINE = f"""
SELECT month, CAST(month[:4] AS INT) AS year, strftime(CAST(month || '-01' AS DATE), '%b') AS month_label,
    CAST(row_number() OVER (ORDER BY month) - 1 AS INT) AS position, clients_joined
FROM ({CLIENTS_PER_MONTH})"""

_MONTH_COLUMNS = ", ".join(
    f"{t.cast_money(f'if(bool_or(m = {number}), sum(total) FILTER (m = {number}), 0)')} AS value_{label}"
    for number, label in enumerate(
        "jan feb mar apr may jun jul aug sep oct nov dec".split(), start=1
    )
)

INVOICE_VALUE_YEAR_GRID = f"""
SELECT CAST(year(date_issued) AS INT) AS year, {_MONTH_COLUMNS}
FROM (SELECT *, month(date_issued) AS m FROM stored_invoices WHERE date_issued IS NOT NULL) GROUP BY 1"""

YEAR_OVER_YEAR_VALUE = f"""
WITH calendar AS (
    SELECT {t.month("unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))")} AS month
    FROM (SELECT date_trunc('month', date_issued) AS m FROM stored_invoices)),
series AS (
    SELECT month, {t.cast_money("coalesce(total_invoices, 0)")} AS value
    FROM calendar LEFT JOIN ({INVOICE_VALUE_PER_MONTH}) USING (month))
SELECT month, value, lag(value, 12) OVER (ORDER BY month) AS prior_year_value,
    CASE WHEN prior_year_value > 0 THEN (value - prior_year_value) / prior_year_value END AS growth,
    {t.cast_money("sum(value) OVER (PARTITION BY month[:4] ORDER BY month)")} AS year_to_date,
    {t.cast_money("sum(value) OVER (ORDER BY month ROWS 11 PRECEDING)")} AS trailing_12
FROM series"""

REVENUE_CONCENTRATION = f"""
SELECT full_name, row_number() OVER ranking AS position, invoiced,
    {t.cast_money("sum(invoiced) OVER ranking")} AS running_total, running_total / sum(invoiced) OVER () AS running_share
FROM (SELECT full_name, {t.cast_money("sum(total)")} AS invoiced FROM stored_invoices GROUP BY 1)
WHERE full_name IS NOT NULL AND invoiced > 0
WINDOW ranking AS (ORDER BY invoiced DESC, full_name)"""
