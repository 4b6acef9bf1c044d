"""Reference DuckDB SQL for the customer entry points, written for readability and checked by the tests."""

from tablewarden.functions.cleansing import EMAIL_PATTERN
from tablewarden.functions.text import ASCII_EQUIVALENTS, TURKISH_LETTERS
from tablewarden.plans.customers.quality import DATE_PATTERN
from tablewarden.plans.customers.rules import DUPLICATE, MISSING_ID, MISSING_NAME

_ATTRIBUTE_COLUMNS = (
    "full_name, email, phone, birth_date, registered_on, gender, status"
)
_BLANK_NAME = "coalesce(trim(full_name, ' '), '') = ''"
_PHONE_DIGITS = "coalesce(regexp_replace(phone, '[^0-9]', '', 'g'), '')"


def _is_valid_email(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '{EMAIL_PATTERN}'), false)"


def _transliterate(expr: str) -> str:
    return f"translate({expr}, '{TURKISH_LETTERS}', '{ASCII_EQUIVALENTS}')"


def _parse_integer(expr: str) -> str:
    return f"if(regexp_full_match(trim({expr}, ' '), '[+-]?[0-9]+'), try_cast(trim({expr}, ' ') AS BIGINT), NULL)"


def _parse_date(
    expr: str,
    formats: str = "'%Y-%m-%d', '%d.%m.%Y', '%Y/%m/%d', '%d-%m-%Y', '%m/%d/%Y'",
) -> str:
    matches_pattern = (
        f"regexp_full_match({expr}, '{DATE_PATTERN}') AND NOT contains({expr}, '0000')"
    )
    parse_attempts = ", ".join(
        f"if(strftime(try_strptime({expr}, {fmt}), {fmt}) = {expr}, try_strptime({expr}, {fmt}), NULL)"
        for fmt in formats.split(", ")
    )
    return f"if({matches_pattern}, coalesce({parse_attempts}), NULL)::DATE"


CUSTOMER_CLEAN_NAMES = r"""
SELECT ingest_seq,
       array_to_string(
           [if(regexp_matches(run, '^[\p{L}\p{Nd}]'), upper(run[1]) || lower(replace(run[2:], 'İ', 'i')), run)
            FOR run IN regexp_extract_all(spaced, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+')], '') AS clean_name
FROM (SELECT ingest_seq, regexp_replace(trim(full_name, ' '), '[\s\v]+', ' ', 'g') AS spaced FROM customer_staging)
"""

_EMAIL_LOCAL_PART = _transliterate(r"regexp_replace(full_name, '[\s\v]', '', 'g')")

CUSTOMER_CLEAN_EMAILS = f"""
SELECT ingest_seq,
       CASE WHEN {_is_valid_email("email")} THEN lower(email)
            WHEN NOT {_BLANK_NAME} THEN lower({_EMAIL_LOCAL_PART}) || '@kutuphane.com' END AS clean_email,
       NOT {_is_valid_email("email")} AS invented
FROM customer_staging
"""

_REPAIRED_EMAIL = _transliterate(r"regexp_replace(email, '^[\s\v]+|[\s\v]+$', '', 'g')")

CUSTOMER_REPAIR_EMAILS = f"""
SELECT ingest_seq, email, if({_is_valid_email(_REPAIRED_EMAIL)}, lower({_REPAIRED_EMAIL}), NULL) AS repaired_email
FROM customer_staging
WHERE email IS NOT NULL AND NOT {_is_valid_email("email")}
"""

CUSTOMER_CLEAN_PHONES = f"""
SELECT ingest_seq, '+90' || if(defaulted, repeat('0', 10), right(digits, 10)) AS clean_phone, defaulted
FROM (SELECT ingest_seq, {_PHONE_DIGITS} AS digits,
             length(digits) < 10 OR left(digits, -10) NOT IN ('', '0', '90') AS defaulted
      FROM customer_staging)
"""

CUSTOMER_PARSE_DATES = f"""
SELECT ingest_seq, coalesce(born, DATE '1900-01-01') AS birth_date,
       coalesce(registered, DATE '2026-01-01') AS registered_on,
       born IS NULL AS birth_defaulted, registered IS NULL AS registered_defaulted
FROM (SELECT ingest_seq, {_parse_date("birth_date")} AS born, {_parse_date("registered_on")} AS registered FROM customer_staging)
"""

CUSTOMER_MAP_CATEGORIES = """
SELECT ingest_seq, if(female, 'Kadın', 'Erkek') AS gender, if(inactive, 'Pasif', 'Aktif') AS status,
       NOT (male OR female) AS gender_defaulted, NOT (active OR inactive) AS status_defaulted
FROM (SELECT ingest_seq,
             lower(replace(coalesce(gender, ''), 'İ', 'i')) AS g, lower(replace(coalesce(status, ''), 'İ', 'i')) AS s,
             g IN ('e', 'erkek', 'male', 'm') AS male, g IN ('k', 'kadin', 'kadın', 'female', 'f') AS female,
             s IN ('aktif', 'aktif_uye') AS active, s = 'pasif' AS inactive
      FROM customer_staging)
"""

_VALIDATED_ROWS = f"""
SELECT *, {_parse_integer("customer_id")} AS id,
       CASE WHEN customer_id IS NULL THEN '{MISSING_ID}'
            WHEN {_BLANK_NAME} THEN '{MISSING_NAME}'
            WHEN id IS NULL THEN 'invalid_id' END AS discard_reason,
       2 * coalesce(contains(email, '@'), false)::INT + (length({_PHONE_DIGITS}) >= 10)::INT AS quality
FROM customer_staging
"""

CUSTOMER_QUARANTINE = f"""
SELECT ingest_seq, customer_id, {_ATTRIBUTE_COLUMNS}, discard_reason FROM ({_VALIDATED_ROWS}) WHERE discard_reason IS NOT NULL
"""

CUSTOMER_GOLDEN_RECORDS = f"""
SELECT id AS customer_id, ingest_seq, {_ATTRIBUTE_COLUMNS}, count(*) OVER (PARTITION BY id) AS candidates
FROM ({_VALIDATED_ROWS})
WHERE discard_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY quality DESC, ingest_seq DESC) = 1
"""

CUSTOMER_DUPLICATE_RECORDS = f"""
SELECT id AS customer_id, ingest_seq, {_ATTRIBUTE_COLUMNS}, first(ingest_seq) OVER best_first AS kept_ingest_seq,
       CASE WHEN quality // 2 < first(quality) OVER best_first // 2 THEN 'email'
            WHEN quality < first(quality) OVER best_first THEN 'phone'
            ELSE 'arrival' END AS lost_on
FROM ({_VALIDATED_ROWS})
WHERE discard_reason IS NULL
WINDOW best_first AS (PARTITION BY id ORDER BY quality DESC, ingest_seq DESC)
QUALIFY row_number() OVER best_first > 1
"""


def _golden_records_sql(partition_by: str) -> str:
    return f"""
SELECT id AS customer_id, clean_name AS full_name, clean_email AS email, clean_phone AS phone,
       d.birth_date, d.registered_on, c.gender, c.status, ingest_seq, batch_no
FROM ({_VALIDATED_ROWS})
JOIN ({CUSTOMER_CLEAN_NAMES}) USING (ingest_seq)
JOIN ({CUSTOMER_CLEAN_EMAILS}) USING (ingest_seq)
JOIN ({CUSTOMER_CLEAN_PHONES}) USING (ingest_seq)
JOIN ({CUSTOMER_PARSE_DATES}) d USING (ingest_seq)
JOIN ({CUSTOMER_MAP_CATEGORIES}) c USING (ingest_seq)
WHERE discard_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY quality DESC, ingest_seq DESC) = 1
"""


CUSTOMER_INITIAL_LOAD = f"""
SELECT customer_id, {_ATTRIBUTE_COLUMNS} FROM ({_golden_records_sql("id")}) QUALIFY customer_id = min(customer_id) OVER (PARTITION BY email)
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(c.{name} = m.{name}, NULL, '{name}')"
    for name in _ATTRIBUTE_COLUMNS.split(", ")
)

CUSTOMER_MERGE_PREVIEW = f"""
WITH chosen AS (
    SELECT *, email IN (SELECT email FROM customer_master)
              OR customer_id > min(customer_id) OVER (PARTITION BY email) AS taken
    FROM ({_golden_records_sql("id")}))
SELECT c.customer_id, ingest_seq,
       CASE WHEN taken AND c.email IS DISTINCT FROM m.email THEN 'email_conflict'
            WHEN m.customer_id IS NULL THEN 'insert'
            WHEN concat_ws(',', {_CHANGED_COLUMNS}) = '' THEN 'unchanged'
            ELSE 'update' END AS outcome,
       if(outcome = 'update', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns
FROM chosen c LEFT JOIN customer_master m ON c.customer_id = m.customer_id
"""

# The "versions" CTE holds a full snapshot of the customer table after each step; step 0 is the master
# table. A sentinel row of nulls keeps the recursion from terminating while the table is empty.
_INCREMENTAL_LOAD_CTES = f"""
WITH RECURSIVE
steps AS (SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS step FROM customer_staging GROUP BY batch_no),
chosen AS MATERIALIZED (
    SELECT *, min(customer_id) OVER (PARTITION BY step, email) AS claimant
    FROM ({_golden_records_sql("batch_no, id")}) JOIN steps USING (batch_no)),
versions AS (
    SELECT 0::BIGINT AS step, customer_id, {_ATTRIBUTE_COLUMNS}, NULL::BIGINT AS ingest_seq
    FROM (FROM customer_master UNION ALL BY NAME SELECT NULL::BIGINT AS customer_id)
    UNION ALL (
        WITH earlier AS (SELECT * FROM versions),
        turn AS (SELECT max(step) + 1 AS step FROM earlier HAVING max(step) < (SELECT max(step) FROM steps)),
        loaded AS (
            SELECT customer_id, {_ATTRIBUTE_COLUMNS}, ingest_seq FROM chosen c JOIN turn USING (step)
            WHERE EXISTS (FROM earlier e WHERE e.email = c.email AND e.customer_id = c.customer_id)
               OR customer_id = claimant AND NOT EXISTS (FROM earlier e WHERE e.email = c.email))
        SELECT turn.step, merged.*
        FROM turn, (FROM loaded
                    UNION ALL SELECT * EXCLUDE (step) FROM earlier ANTI JOIN loaded USING (customer_id)) merged)),
fates AS (
    SELECT s.*, step,
           CASE WHEN s.discard_reason IS NOT NULL THEN 'rejected'
                WHEN s.ingest_seq NOT IN (SELECT ingest_seq FROM chosen) THEN 'duplicate'
                WHEN NOT EXISTS (FROM versions v WHERE v.ingest_seq = s.ingest_seq) THEN 'email_conflict'
                WHEN EXISTS (FROM versions v WHERE v.step = steps.step - 1 AND v.customer_id = s.id) THEN 'updated'
                ELSE 'inserted' END AS fate
    FROM ({_VALIDATED_ROWS}) s JOIN steps USING (batch_no))
"""

CUSTOMER_INCREMENTAL_LOAD = f"""{_INCREMENTAL_LOAD_CTES}
SELECT customer_id, {_ATTRIBUTE_COLUMNS} FROM versions WHERE step = (SELECT count(*) FROM steps) AND customer_id IS NOT NULL
"""

CUSTOMER_DISCARD_LOG = f"""{_INCREMENTAL_LOAD_CTES}
SELECT row_number() OVER (ORDER BY batch_no, fate <> 'rejected', fate <> 'duplicate', ingest_seq) AS discard_id,
       ingest_seq, batch_no, customer_id, {_ATTRIBUTE_COLUMNS},
       coalesce(discard_reason, if(fate = 'duplicate', '{DUPLICATE}', fate)) AS discard_reason,
       TIMESTAMP '2026-06-08' AS discard_time
FROM fates
WHERE fate NOT IN ('inserted', 'updated')
"""

CUSTOMER_LOAD_RUN = f"""{_INCREMENTAL_LOAD_CTES}
SELECT batch_no, count(*) AS staged,
       count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'duplicate') AS duplicates,
       count(*) FILTER (fate = 'email_conflict') AS email_conflicts,
       count(*) FILTER (fate = 'inserted') AS inserted, count(*) FILTER (fate = 'updated') AS updated,
       (SELECT count(customer_id) FROM versions v WHERE v.step = fates.step) AS customers_after
FROM fates
GROUP BY batch_no, step
"""

CUSTOMER_PENDING_LISTING = """
SELECT row_number() OVER (ORDER BY customer_id NULLS LAST, ingest_seq) AS list_position,
       ingest_seq, customer_id, full_name, email, phone, status
FROM customer_staging
"""

CUSTOMER_DUPLICATE_KEYS = """
SELECT customer_id, count(*) AS occurrences, count(*) - 1 AS surplus, count(DISTINCT batch_no) AS batches
FROM customer_staging
GROUP BY customer_id
HAVING count(customer_id) > 1
"""

CUSTOMER_CONSTRAINT_VIOLATIONS = f"""
WITH cells AS (
    SELECT ingest_seq, column_name, bad_value, count(bad_value) OVER (PARTITION BY column_name, bad_value) AS sharers
    FROM customer_staging UNPIVOT INCLUDE NULLS (bad_value FOR column_name IN (customer_id, {_ATTRIBUTE_COLUMNS}))),
broken AS (
    SELECT *, 'not_null' AS rule_name FROM cells WHERE bad_value IS NULL
    UNION ALL SELECT *, 'unique' FROM cells WHERE column_name IN ('customer_id', 'email') AND sharers > 1
    UNION ALL SELECT *, 'max_length' FROM cells
    WHERE length(bad_value)
          > MAP {{'full_name': 150, 'email': 150, 'phone': 15, 'gender': 10, 'status': 20}}[column_name]
    UNION ALL SELECT *, 'allowed_values' FROM cells
    WHERE column_name = 'gender' AND bad_value NOT IN ('Erkek', 'Kadın')
       OR column_name = 'status' AND bad_value NOT IN ('Aktif', 'Pasif')
    UNION ALL SELECT *, 'type' FROM cells
    WHERE bad_value IS NOT NULL
      AND (column_name = 'customer_id' AND {_parse_integer("bad_value")} IS NULL
           OR column_name IN ('birth_date', 'registered_on') AND {_parse_date("bad_value", "'%Y-%m-%d'")} IS NULL))
SELECT ingest_seq, column_name, rule_name, bad_value FROM broken
"""

_CONTACT_COUNTS = f"""count(*) AS total_rows, count(*) FILTER ({_BLANK_NAME}) AS missing_names,
       count(*) FILTER (NOT {_is_valid_email("email")}) AS bad_emails"""

_STAGING_COUNTS = f"""{_CONTACT_COUNTS},
       count(*) FILTER (length({_PHONE_DIGITS}) < 10) AS bad_phones,
       count(*) - count(*) FILTER (regexp_full_match(birth_date, '{DATE_PATTERN}')) AS bad_birth_dates,
       count(*) - count(*) FILTER (regexp_full_match(registered_on, '{DATE_PATTERN}') AND registered_on <> '2026.99.99')
           AS bad_registration_dates,
       count(customer_id) - count(DISTINCT customer_id) AS duplicate_surplus"""

STAGING_QUALITY_PROFILE = f"SELECT {_STAGING_COUNTS} FROM customer_staging"

STAGING_QUALITY_BY_BATCH = (
    f"SELECT batch_no, {_STAGING_COUNTS} FROM customer_staging GROUP BY batch_no"
)

_CURATED_COUNTS = f"""{_CONTACT_COUNTS},
       count(*) - count(*) FILTER (regexp_full_match(phone, '[+]90[0-9]{{10}}')) AS bad_phones,
       count(*) - count(birth_date) AS bad_birth_dates, count(*) - count(registered_on) AS bad_registration_dates,
       count(*) - count(DISTINCT customer_id) AS duplicate_surplus"""

MASTER_QUALITY_PROFILE = f"""
SELECT {_CURATED_COUNTS},
       count(*) FILTER (phone = '+900000000000') AS imputed_phones,
       count(*) FILTER (birth_date = DATE '1900-01-01') AS imputed_birth_dates,
       count(*) FILTER (registered_on = DATE '2026-01-01') AS imputed_registration_dates
FROM customer_master
"""

CUSTOMER_QUALITY_BEFORE_AFTER = f"""
SELECT metric, before_load, after_load
FROM (UNPIVOT ({STAGING_QUALITY_PROFILE}) ON COLUMNS(*) INTO NAME metric VALUE before_load)
JOIN (UNPIVOT (SELECT {_CURATED_COUNTS} FROM ({CUSTOMER_INITIAL_LOAD})) ON COLUMNS(*) INTO NAME metric VALUE after_load)
USING (metric)
"""
