"""DuckDB reference SQL for the queries in `clients`. Fuzzy matching is tested against brute force instead."""

from tallybook.queries import sql_terms as t

LATEST_CLIENT_VERSIONS = f"SELECT {t.TEXT_FIELDS}, client_id, row_pos, versions FROM {t.versions()} WHERE age = 1"

_CHANGES = t.expand_template(
    "CASE WHEN <name> IS DISTINCT FROM lag(<name>) OVER history THEN '<name>' END",
    t.DETAIL_FIELDS,
)

CLIENT_VERSION_HISTORY = f"""
SELECT row_pos, full_name, versions - age + 1 AS version, client_id, age = 1 AS is_current,
    CASE WHEN age < versions THEN concat_ws(',', {_CHANGES}) END AS changed_fields
FROM {t.versions()} WHERE {t.IS_NAMED} AND versions > 1
WINDOW history AS (PARTITION BY full_name ORDER BY age DESC)"""

_LATEST_NON_NULL = "first(<name> ORDER BY age) FILTER (<name> IS NOT NULL) AS <name>"
_FROM_LATEST_ADDRESS = (
    "first(<name> ORDER BY age) FILTER (v.address IS NOT NULL) AS <name>"
)
_STRIPPED = t.expand_template(
    f"nullif({t.strip('<name>')}, '') AS <name>", t.DETAIL_FIELDS
)

MERGED_CLIENT_RECORD = f"""
SELECT full_name, {t.expand_template(_LATEST_NON_NULL, ["email_address", "phone_mobile", "phone_other"])},
    {t.expand_template(_FROM_LATEST_ADDRESS, ["address", "address_2", "city", "state_province", "zip_postal_code"])},
    {t.expand_template(_LATEST_NON_NULL, ["private_notes"])}, max(client_id) AS client_id
FROM (SELECT * REPLACE ({_STRIPPED}) FROM {t.versions()} WHERE {t.IS_NAMED}) v GROUP BY full_name"""

_FIELD_PAIRS = f"""
SELECT full_name, '<name>' AS column_name, nullif({t.clean("s.<name>")}, '') AS stored_value,
    nullif({t.clean("n.<name>")}, '') AS snapshot_value
FROM stored_clients s JOIN newest n USING (full_name)"""

SNAPSHOT_DRIFT = f"""
WITH newest AS (SELECT * FROM {t.versions()} WHERE age = 1 AND {t.IS_NAMED})
SELECT * FROM ({t.expand_template(_FIELD_PAIRS, t.DETAIL_FIELDS, " UNION ")}) WHERE stored_value IS DISTINCT FROM snapshot_value"""

_NAME_SETS = f"""batch AS {t.NEW_ESTIMATES}, snapshot AS {t.SNAPSHOT},
known AS (SELECT full_name FROM stored_clients UNION SELECT full_name FROM snapshot)"""

CLASSIFY_ESTIMATE_NAMES = f"""
WITH {_NAME_SETS},
names AS (
    SELECT full_name, {t.name_in("batch")} AS in_batch, {t.name_in("stored_clients")} AS in_store,
        {t.name_in("snapshot")} AS in_snapshot
    FROM (SELECT full_name FROM known UNION SELECT full_name FROM batch) WHERE {t.IS_NAMED})
SELECT *, CASE WHEN in_store THEN 'stored' WHEN in_batch AND in_snapshot THEN 'insertable'
               WHEN in_batch THEN 'orphan' ELSE 'unused' END AS status
FROM names"""

ORPHAN_ESTIMATES = f"""
WITH {_NAME_SETS}
SELECT row_pos, estimate_number, full_name FROM batch WHERE {t.IS_NAMED} AND NOT {t.name_in("known")}"""

NAME_CASE_MISMATCHES = f"""
WITH {_NAME_SETS}
SELECT n.full_name, bool_or(k.full_name = n.full_name) AS exact_match, count(*) AS known_spellings,
    min(k.full_name) FILTER (k.full_name <> n.full_name) AS other_spelling
FROM (SELECT DISTINCT full_name FROM batch WHERE {t.IS_NAMED} AND NOT {t.name_in("stored_clients")}) n
JOIN known k ON lower(k.full_name) = lower(n.full_name) GROUP BY 1"""

_PHONE_DIGITS = "regexp_replace(unnest([phone_mobile, phone_other]), '[^0-9]', '', 'g')"

CLIENT_IDENTITY_GROUPS = f"""
WITH RECURSIVE named AS (SELECT * FROM {t.SNAPSHOT} WHERE {t.IS_NAMED}),
held AS (
    SELECT full_name, lower({t.strip("email_address")}) AS contact FROM named
    WHERE len(string_split(email_address, '@')) = 2
    UNION SELECT * FROM (SELECT full_name, {_PHONE_DIGITS} AS digits FROM named) WHERE len(digits) >= 10),
telling AS (SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY contact) <= 20),
links AS (SELECT DISTINCT a.full_name AS a, b.full_name AS b FROM telling a JOIN telling b USING (contact)),
reached (full_name, other) AS (
    SELECT full_name, full_name FROM named UNION SELECT full_name, b FROM reached JOIN links ON a = other)
SELECT full_name, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY 1"""
