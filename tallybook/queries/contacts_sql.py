"""DuckDB reference SQL for the queries in `contacts`."""

from tallybook.queries import sql_terms as t

_IS_CUSTOMER = t.name_in("stored_invoices")
_IS_LEAD = f"{t.name_in('stored_estimates')} AND NOT {_IS_CUSTOMER}"


def _mailing_list_sql(condition: str) -> str:
    return f"""
SELECT min(full_name) AS full_name, email_address FROM stored_clients
WHERE {t.VALID_EMAIL} AND {condition} GROUP BY email_address"""


EXPORT_CUSTOMER_CONTACTS = _mailing_list_sql(_IS_CUSTOMER)

EXPORT_LEAD_CONTACTS = _mailing_list_sql(_IS_LEAD)

EXPORT_ALL_CONTACTS = _mailing_list_sql("true")

EXPORT_CLIENTS_WITHOUT_EMAIL = (
    "SELECT * FROM stored_clients WHERE email_address IS NULL"
)

EXPORT_EMAIL_ISSUES = "SELECT * FROM stored_clients WHERE NOT regexp_full_match(email_address, '[a-zA-Z0-9.@_-]*')"

_TIE_BREAKERS = [
    *t.DETAIL_FIELDS,
    "client_id",
    "join_date",
    "source",
    "ingested_time",
    "ingested_date",
]

EXPORT_MULTIPLE_EMAILS = f"""
SELECT * FROM stored_clients WHERE len(string_split(email_address, '@')) > 2
QUALIFY 1 = row_number() OVER (
    PARTITION BY email_address ORDER BY full_name NULLS LAST, {t.expand_template("<name> NULLS FIRST", _TIE_BREAKERS)})"""

RUN_CONTACT_EXPORTS = f"""
SELECT 'customers' AS list_name, full_name, email_address FROM ({EXPORT_CUSTOMER_CONTACTS})
UNION ALL SELECT 'leads', full_name, email_address FROM ({EXPORT_LEAD_CONTACTS})
UNION ALL SELECT 'all_clients', full_name, email_address FROM ({EXPORT_ALL_CONTACTS})
UNION ALL SELECT 'clients_without_email', full_name, email_address FROM ({EXPORT_CLIENTS_WITHOUT_EMAIL})
UNION ALL SELECT 'email_issues', full_name, email_address FROM ({EXPORT_EMAIL_ISSUES})
UNION ALL SELECT 'multiple_emails', full_name, email_address FROM ({EXPORT_MULTIPLE_EMAILS})"""

RECOVER_EMAIL_ADDRESSES = f"""
WITH fields AS (
    SELECT row_pos, full_name, regexp_split_to_array(email_address, '{t.WHITESPACE_PATTERN}|[,;/<>]') AS pieces
    FROM client_export WHERE NOT {t.VALID_EMAIL}),
pieces AS (SELECT row_pos, full_name, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM fields)
SELECT row_pos, lower(piece) AS email_address,
    CAST(row_number() OVER (PARTITION BY row_pos ORDER BY min(place)) AS INT) AS position, full_name
FROM pieces WHERE regexp_full_match(piece, '[a-zA-Z0-9._-]+@[a-zA-Z0-9._-]+[.][a-zA-Z0-9._-]+')
GROUP BY row_pos, lower(piece), full_name"""

SHARED_EMAIL_ADDRESSES = f"""
SELECT email_address, count(*) AS name_count, count(*) FILTER (is_customer) AS customer_count,
    count(*) FILTER (is_lead) AS lead_count, min(full_name) AS first_name_sorted
FROM (SELECT DISTINCT lower({t.strip("email_address")}) AS email_address, full_name,
          {_IS_CUSTOMER} AS is_customer, {_IS_LEAD} AS is_lead
      FROM stored_clients WHERE full_name IS NOT NULL AND contains(email_address, '@'))
GROUP BY 1 HAVING count(*) > 1"""

EMAILS_BROKEN_BY_CLEANING = f"""
WITH exported AS (SELECT full_name, {t.strip("email_address")} AS email_address FROM {t.SNAPSHOT})
SELECT s.full_name, s.email_address AS stored_address, min(e.email_address) AS exported_address
FROM ({EXPORT_EMAIL_ISSUES}) s
JOIN (SELECT * FROM exported WHERE {t.VALID_EMAIL} AND contains(email_address, '_')) e
    ON e.full_name = s.full_name AND {t.clean("e.email_address")} = {t.strip("s.email_address")}
GROUP BY ALL"""
