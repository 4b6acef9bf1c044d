"""DuckDB reference SQL for the server entry points, written for readability and verified by the tests."""

from tablewarden.plans.backups.sql import rounded_ratio_sql
from tablewarden.plans.server.injection import (
    COMMENT_PATTERN,
    INTERPOLATED_INPUT_PATTERN,
    INJECTION_PATTERNS,
    WHITESPACE_PATTERN,
)

_PRIVILEGES = "['SELECT', 'INSERT', 'UPDATE', 'DELETE', 'TRUNCATE']"

# DuckDB regexes do not support lookbehind, so tokenize the text and replace numbers only at the start of a token.
STATEMENT_STATISTICS = r"""
WITH tokenised AS (
    SELECT *, regexp_extract_all(regexp_replace(statement_text, '(''[^'']*'')+', '?', 'g'),
                                 '[0-9]+\.[0-9][\w$]*|[\w$]+|[^\w$]+') AS tokens
    FROM statement_log
    WHERE statement_text IS NOT NULL)
SELECT trim(regexp_replace(array_to_string([regexp_replace(token, '^[0-9]+(\.[0-9]+)?', '?') FOR token IN tokens], ''),
                           '[\s\v]+', ' ', 'g'), ' ') AS query_shape,
       count(*) AS calls, (coalesce(sum(duration_us), 0)::DECIMAL(25, 0) * 0.001)::DECIMAL(28, 3) AS total_exec_ms,
       coalesce(sum(rows_touched), 0)::BIGINT AS total_rows
FROM tokenised
GROUP BY ALL
"""

TOP_STATEMENTS = f"""
SELECT (row_number() OVER (ORDER BY total_exec_ms DESC, query_shape))::INT AS cost_rank, *
FROM ({STATEMENT_STATISTICS})
QUALIFY cost_rank <= 5
"""

UNUSED_INDEXES = """
SELECT object_name AS index_name, parent_name AS table_name, size_bytes
FROM db_objects ANTI JOIN (SELECT unnest(indexes_used) AS object_name FROM statement_log) USING (object_name)
WHERE object_kind = 'index' AND NOT contains(object_name, 'pk')
"""

INDEX_USAGE = """
SELECT object_name AS index_name, parent_name AS table_name, size_bytes,
       count(logged_at) AS scans, max(logged_at) AS last_scanned
FROM db_objects LEFT JOIN (SELECT unnest(indexes_used) AS object_name, logged_at FROM statement_log) USING (object_name)
WHERE object_kind = 'index'
GROUP BY ALL
"""


def _mean_ms_sql(condition: str) -> str:
    mean = rounded_ratio_sql(
        f"sum(duration_us) FILTER ({condition})",
        f"1000 * count(duration_us) FILTER ({condition})",
        3,
    )
    return f"{mean}::DECIMAL(20, 3)"


TABLE_SCAN_PROFILE = f"""
SELECT object_name AS table_name,
       count(*) FILTER (scans = 0) AS sequential_reads, {_mean_ms_sql("scans = 0")} AS avg_sequential_ms,
       count(*) FILTER (scans > 0) AS index_reads, {_mean_ms_sql("scans > 0")} AS avg_index_ms
FROM (SELECT *, coalesce(list_count(indexes_used), 0) AS scans FROM statement_log) JOIN db_objects USING (object_name)
WHERE command_tag = 'SELECT' AND object_kind = 'table'
GROUP BY object_name
"""


def _size_in_units_sql(power: int) -> str:
    return f"sign(total_bytes) * ((abs(total_bytes::HUGEINT) + {1024**power // 2}) // {1024**power})"


_SIZE_CASES = " ".join(
    f"WHEN abs({_size_in_units_sql(power)}) < 10240 THEN {_size_in_units_sql(power)} || ' {unit}'"
    for power, unit in enumerate(["bytes", "kB", "MB", "GB", "TB"])
)

TABLE_STORAGE_REPORT = f"""
SELECT *, CASE {_SIZE_CASES} ELSE {_size_in_units_sql(5)} || ' PB' END AS size_text
FROM (SELECT t.object_name AS table_name, coalesce(t.size_bytes, 0) AS table_bytes, count(i.object_name) AS index_count,
             coalesce(sum(i.size_bytes), 0)::BIGINT AS index_bytes, table_bytes + index_bytes AS total_bytes
      FROM db_objects t LEFT JOIN db_objects i ON i.object_kind = 'index' AND i.parent_name = t.object_name
      WHERE t.object_kind = 'table'
      GROUP BY t.object_name, t.size_bytes)
"""

DROP_CASCADE_IMPACT = """
WITH RECURSIVE
links AS (SELECT DISTINCT unnest([parent_name] || coalesce(depends_on, [])) AS source, object_name FROM db_objects),
reached (table_name, dependent_name, distance) USING KEY (table_name, dependent_name) AS (
    SELECT object_name, object_name, 0 FROM db_objects WHERE object_kind = 'table'
    UNION ALL
    SELECT DISTINCT r.table_name, l.object_name, r.distance + 1
    FROM reached r JOIN links l ON l.source = r.dependent_name
    ANTI JOIN recurring.reached k ON k.table_name = r.table_name AND k.dependent_name = l.object_name)
SELECT table_name, dependent_name, object_kind AS dependent_kind, distance
FROM reached JOIN db_objects ON object_name = dependent_name
WHERE distance > 0
"""

EFFECTIVE_PRIVILEGES = f"""
SELECT object_name, role_name, privilege_name
FROM (SELECT *, unnest({_PRIVILEGES}) AS privilege_name
      FROM (SELECT *, unnest(list_distinct([e.role_name FOR e IN acl_history])) AS role_name FROM db_objects))
WHERE [e.verb FOR e IN acl_history
       IF e.verb IN ('GRANT', 'REVOKE') AND e.role_name = role_name AND e.privilege_name IN (privilege_name, 'ALL')][-1]
      = 'GRANT'
"""

ACCESS_AUDIT = f"""
SELECT statement_id, role_name, object_name, command_tag, reason IN ('superuser', 'granted') AS allowed, reason
FROM (SELECT *, CASE WHEN role_name = 'db_admin' THEN 'superuser'
                     WHEN NOT EXISTS (FROM db_objects o WHERE o.object_name = s.object_name) THEN 'unknown_object'
                     WHEN EXISTS (FROM ({EFFECTIVE_PRIVILEGES}) p
                                  WHERE p.object_name = s.object_name AND p.role_name = s.role_name
                                    AND p.privilege_name = s.command_tag) THEN 'granted'
                     ELSE 'not_granted' END AS reason
      FROM statement_log s
      WHERE command_tag IN {_PRIVILEGES})
"""

UNUSED_PRIVILEGES = f"""
SELECT object_name, role_name, privilege_name, count(statement_id) AS other_statements
FROM ({EFFECTIVE_PRIVILEGES}) LEFT JOIN statement_log USING (object_name, role_name)
GROUP BY ALL
HAVING count(*) FILTER (command_tag = privilege_name) = 0
"""

SCHEMA_PRIVILEGE_RESET = f"""
WITH before AS ({EFFECTIVE_PRIVILEGES}),
granted AS (
    SELECT object_name, unnest(['data_analyst', 'data_entry', 'data_entry']) AS role_name,
           unnest(['SELECT', 'SELECT', 'INSERT']) AS privilege_name
    FROM db_objects
    WHERE object_name = 'public.taxi_trips'),
compared AS (
    SELECT object_name, role_name, privilege_name, b.role_name IS NOT NULL AS held_before,
           role_name IN ('data_analyst', 'data_entry') AS is_reset,
           object_name LIKE 'public.%' OR object_name NOT LIKE '%.%' AS is_public,
           g.role_name IS NOT NULL OR NOT (is_reset AND is_public AND object_kind IN ('table', 'view')) AS held_after
    FROM before b FULL JOIN granted g USING (object_name, role_name, privilege_name) JOIN db_objects USING (object_name))
SELECT object_name, role_name, privilege_name, held_before, held_after,
       held_after AND (is_public OR NOT is_reset) AS usable,
       if(usable, 0, (SELECT count(*) FROM statement_log s
                      WHERE s.object_name = c.object_name AND s.role_name = c.role_name
                        AND s.command_tag = c.privilege_name)) AS refused_statements
FROM compared c
"""

_TECHNIQUE_CASES = " ".join(
    f"WHEN regexp_matches(plain, $re${pattern}$re$) THEN '{name}'"
    for name, pattern in INJECTION_PATTERNS.items()
)

INJECTION_ATTEMPTS = f"""
WITH typed AS (
    SELECT *, if(bound_value IS NULL, regexp_extract(statement_text, $re${INTERPOLATED_INPUT_PATTERN}$re$, 1), '') AS pasted,
           chr(39) AS quote, contains(replace(pasted, quote || quote, '')[:-2], quote) AS got_through,
           if(ends_with(pasted, quote), pasted[:-2], pasted) AS unquoted,
           coalesce(bound_value, if(got_through, unquoted, replace(unquoted, quote || quote, quote))) AS typed_text,
           lower(regexp_replace(regexp_replace(typed_text, '{COMMENT_PATTERN}', ' ', 'g'), '{WHITESPACE_PATTERN}', ' ', 'g')) AS plain
    FROM (SELECT 'statement_log' AS log_name, * FROM statement_log
          UNION ALL BY NAME
          SELECT 'search_log' AS log_name, * FROM search_log))
SELECT log_name, statement_id, logged_at, role_name, session_customer, typed_text,
       CASE {_TECHNIQUE_CASES} END AS technique, got_through
FROM typed
WHERE technique IS NOT NULL
"""
