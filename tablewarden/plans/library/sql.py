"""DuckDB reference queries for the library entry points, written for clarity and checked by the tests."""

VALUES = "full_name, department, title, author, student_id, book_id, borrowed_on"
TABLE_NAMES = "SELECT unnest(['students', 'books', 'loans']) AS table_name"


def _union_tables_sql(
    students: str, books: str, loans: str, extra_columns: str = ""
) -> str:
    return f"""
SELECT 'students' AS table_name, student_id AS row_id, full_name, department {extra_columns} FROM {students}
UNION ALL BY NAME SELECT 'books' AS table_name, book_id AS row_id, title, author {extra_columns} FROM {books}
UNION ALL BY NAME SELECT 'loans' AS table_name, loan_id AS row_id, student_id, book_id, borrowed_on {extra_columns} FROM {loans}
"""


def _table_changes_sql(table: str) -> str:
    return f"(SELECT DISTINCT * FROM library_changes WHERE table_name = '{table}')"


BASE_STATE = _union_tables_sql("students", "books", "loans")

_CHANGE_LOG = _union_tables_sql(
    _table_changes_sql("students"),
    _table_changes_sql("books"),
    _table_changes_sql("loans"),
    ", op, commit_ts, change_seq",
)

# Treat the base rows as inserts at -infinity so they sort before all row-level changes.
_EVENTS = f"""
SELECT *, 'INSERT' AS op, TIMESTAMP '-infinity' AS commit_ts, 0 AS change_seq FROM ({BASE_STATE})
UNION ALL BY NAME FROM ({_CHANGE_LOG}) WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND row_id IS NOT NULL
"""

_LATER_DROPS = """library_changes d
WHERE d.op = 'DROP' AND d.table_name = e.table_name AND (d.commit_ts, d.change_seq) > (e.commit_ts, e.change_seq)"""


def state_as_of_sql(timestamp: str) -> str:
    """Build a query for the rows of all library tables as of ``timestamp``."""
    return f"""
SELECT table_name, row_id, {VALUES}
FROM ({_EVENTS}) e
WHERE commit_ts <= TIMESTAMP '{timestamp}' AND NOT EXISTS (FROM {_LATER_DROPS} AND d.commit_ts <= TIMESTAMP '{timestamp}')
QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY commit_ts DESC, change_seq DESC) = 1
    AND op <> 'DELETE'
"""


def _encode_columns(*columns: str) -> str:
    return " || ".join(
        f"coalesce(length({name}::VARCHAR) || ':' || {name}::VARCHAR, 'N')"
        for name in columns
    )


_ROW_TEXT = f"""CASE table_name
WHEN 'students' THEN {_encode_columns("row_id", "full_name", "department")}
WHEN 'books' THEN {_encode_columns("row_id", "title", "author")}
ELSE {_encode_columns("row_id", "student_id", "book_id", "borrowed_on")} END"""

_DIGEST = "coalesce(sum(('0x' || md5(row_text)[:15])::BIGINT), 0)::DECIMAL(38, 0)"


def fingerprints_sql(state_sql: str) -> str:
    """Build a query for the ``row_count``, ``max_id`` and ``digest`` of each table in ``state_sql``."""
    return f"""
SELECT table_name, count(row_id) AS row_count, max(row_id) AS max_id, {_DIGEST} AS digest
FROM ({TABLE_NAMES})
LEFT JOIN (SELECT table_name, row_id, {_ROW_TEXT} AS row_text FROM ({state_sql})) USING (table_name)
GROUP BY table_name
"""


DIFFERENTIAL_STATE = state_as_of_sql("2026-06-04 18:00:00")
RECOVERED_STATE = state_as_of_sql("2026-06-04 18:53:15.526386")
FINAL_STATE = state_as_of_sql("infinity")
ADDED_ROWS = (
    f"FROM ({DIFFERENTIAL_STATE}) ANTI JOIN ({BASE_STATE}) USING (table_name, row_id)"
)

LIBRARY_POINT_IN_TIME_RECOVERY = RECOVERED_STATE

LIBRARY_LOG_PRUNING = f"""
SELECT table_name, count(DISTINCT change_seq) FILTER (commit_ts <= TIMESTAMP '2026-06-03') AS pruned_changes,
       count(DISTINCT change_seq) FILTER (commit_ts > TIMESTAMP '2026-06-03') AS kept_changes,
       b.row_count AS base_rows, b.digest AS base_digest, r.row_count AS recovered_rows, r.digest AS recovered_digest
FROM ({fingerprints_sql(state_as_of_sql("2026-06-03"))}) b
JOIN ({fingerprints_sql(state_as_of_sql("2026-06-06"))}) r USING (table_name)
LEFT JOIN library_changes USING (table_name)
GROUP BY ALL
"""

LIBRARY_DATABASE_LOAD = """
WITH s AS (SELECT *, greatest(length(full_name), length(department)) <= 100 AS ok FROM students),
b AS (SELECT *, greatest(length(title), length(author)) <= 100 AS ok FROM books),
l AS (SELECT (student_id IS NULL OR student_id IN (SELECT student_id FROM s WHERE ok))
             AND (book_id IS NULL OR book_id IN (SELECT book_id FROM b WHERE ok)) AS ok
      FROM loans)
SELECT 'students' AS table_name, count(*) AS offered_rows,
       count(*) FILTER (ok) AS loaded_rows, count(*) FILTER (NOT ok) AS rejected_rows FROM s
UNION ALL SELECT 'books', count(*), count(*) FILTER (ok), count(*) FILTER (NOT ok) FROM b
UNION ALL SELECT 'loans', count(*), count(*) FILTER (ok), count(*) FILTER (NOT ok) FROM l
"""

LOAN_ORPHANS = """
SELECT loan_id, 'students' AS parent_table, student_id AS missing_id
FROM loans ANTI JOIN students USING (student_id) WHERE student_id IS NOT NULL
UNION ALL SELECT loan_id, 'books', book_id FROM loans ANTI JOIN books USING (book_id) WHERE book_id IS NOT NULL
"""

LIBRARY_CASCADE_DELETE = """
WITH s AS (SELECT student_id FROM students WHERE department = 'Fener Bilimi'),
b AS (SELECT book_id FROM books WHERE author = 'Anonim')
SELECT 'students' AS table_name, student_id AS row_id, 'direct' AS cause FROM s
UNION ALL SELECT 'books', book_id, 'direct' FROM b
UNION ALL
SELECT 'loans', loan_id,
       CASE WHEN b.book_id IS NULL THEN 'student' WHEN s.student_id IS NULL THEN 'book' ELSE 'both' END
FROM loans l LEFT JOIN s ON l.student_id = s.student_id LEFT JOIN b ON l.book_id = b.book_id
WHERE s.student_id IS NOT NULL OR b.book_id IS NOT NULL
"""

LIBRARY_FULL_BACKUP = f"""
SELECT table_name, row_count, max_id, TIMESTAMP '2026-05-29 02:00:00' AS taken_at, digest FROM ({fingerprints_sql(BASE_STATE)})
"""

LIBRARY_DIFFERENTIAL_BACKUP = f"""
WITH base AS ({BASE_STATE}), state AS ({DIFFERENTIAL_STATE})
SELECT table_name, row_id,
       if(EXISTS (FROM base b WHERE b.table_name = c.table_name AND b.row_id = c.row_id), 'update', 'insert')
           AS change_kind,
       {VALUES}
FROM (FROM state EXCEPT FROM base) c
UNION ALL BY NAME
SELECT table_name, row_id, 'delete' AS change_kind FROM base ANTI JOIN state USING (table_name, row_id)
"""


def _insert(
    table: str,
    key: str,
    numeric_columns: tuple[str, ...],
    text_columns: tuple[str, ...],
) -> str:
    literals = [f"{name}::VARCHAR" for name in ("row_id", *numeric_columns)] + [
        rf"if(contains({name}::VARCHAR, '\'), 'E''', '''')"
        rf" || replace(replace({name}::VARCHAR, '\', '\\'), '''', '''''') || ''''"
        for name in text_columns
    ]
    values = ", ".join(f"coalesce({literal}, 'NULL')" for literal in literals)
    columns = ", ".join([key, *numeric_columns, *text_columns])
    template = (
        f"INSERT INTO {table} ({columns}) VALUES (%s) ON CONFLICT ({key}) DO NOTHING;"
    )
    return f"WHEN '{table}' THEN printf('{template}', concat_ws(', ', {values}))"


LIBRARY_DIFFERENTIAL_SCRIPT = f"""
SELECT table_name, row_id,
       CASE table_name {_insert("students", "student_id", (), ("full_name", "department"))}
                       {_insert("books", "book_id", (), ("title", "author"))}
                       {_insert("loans", "loan_id", ("student_id", "book_id"), ("borrowed_on",))} END AS statement_text
{ADDED_ROWS}
"""

LIBRARY_HIGH_WATER_EXTRACT = f"""
SELECT s.*
FROM ({DIFFERENTIAL_STATE}) s JOIN ({fingerprints_sql(BASE_STATE)}) USING (table_name)
WHERE max_id IS NULL OR row_id > max_id
"""

LIBRARY_ROW_HISTORY = f"""
SELECT table_name, row_id, nullif(commit_ts, TIMESTAMP '-infinity') AS valid_from, valid_to, {VALUES}
FROM (SELECT *, least(lead(commit_ts) OVER (PARTITION BY table_name, row_id ORDER BY commit_ts, change_seq),
                      (SELECT min(d.commit_ts) FROM {_LATER_DROPS})) AS valid_to
      FROM ({_EVENTS}) e)
WHERE op <> 'DELETE' AND commit_ts IS DISTINCT FROM valid_to
"""

LIBRARY_DROP_DAMAGE = f"""
WITH final AS ({FINAL_STATE})
SELECT l.book_id, count(*) AS stranded_loans, count(DISTINCT l.student_id) AS borrowers,
       r.row_id IS NOT NULL AS recoverable, r.title
FROM final l LEFT JOIN ({RECOVERED_STATE}) r ON r.table_name = 'books' AND r.row_id = l.book_id
WHERE l.book_id IS NOT NULL AND l.book_id NOT IN (SELECT row_id FROM final WHERE table_name = 'books')
GROUP BY ALL
"""

LIBRARY_RECOVERY_LOSS = f"""
WITH final AS ({FINAL_STATE}), recovered AS ({RECOVERED_STATE}),
effects AS (
    SELECT table_name, 'lost' AS effect FROM final ANTI JOIN recovered USING (table_name, row_id)
    UNION ALL SELECT table_name, 'revived' FROM recovered ANTI JOIN final USING (table_name, row_id)
    UNION ALL SELECT table_name, 'reverted'
              FROM (FROM recovered EXCEPT FROM final) SEMI JOIN final USING (table_name, row_id)
    UNION ALL SELECT table_name, 'same' FROM (FROM recovered INTERSECT FROM final))
SELECT table_name, count(*) FILTER (effect = 'lost') AS rows_lost, count(*) FILTER (effect = 'revived') AS rows_revived,
       count(*) FILTER (effect = 'reverted') AS rows_reverted, count(*) FILTER (effect = 'same') AS rows_same
FROM ({TABLE_NAMES}) LEFT JOIN effects USING (table_name)
GROUP BY table_name
"""

LIBRARY_ROW_COUNTS = f"""
SELECT table_name, count(row_id) AS row_count
FROM ({TABLE_NAMES}) LEFT JOIN ({FINAL_STATE}) USING (table_name)
GROUP BY table_name
"""

LIBRARY_ARCHIVE_BACKLOG = """
WITH changes AS (
    SELECT DISTINCT change_seq, table_name, date_trunc('hour', commit_ts) AS committed_in,
           date_trunc('hour', greatest(archived_at, commit_ts)) AS archived_in,
           greatest(epoch_us(archived_at) - epoch_us(commit_ts), 0) // 1000000 AS wait_s
    FROM library_changes),
hours AS (
    SELECT DISTINCT table_name, unnest(generate_series(committed_in, archived_in, INTERVAL 1 HOUR)) AS hour FROM changes)
SELECT table_name, hour, count(*) FILTER (committed_in = hour) AS committed,
       count(*) FILTER (archived_in = hour) AS archived, max(wait_s) FILTER (committed_in = hour) AS longest_wait_s,
       count(*) FILTER (committed_in <= hour AND archived_in > hour) AS at_risk
FROM hours JOIN changes USING (table_name)
GROUP BY table_name, hour
"""

LIBRARY_DEAD_ROWS = f"""
WITH versions AS (FROM ({_EVENTS}) e WHERE op <> 'DELETE' AND NOT EXISTS (FROM {_LATER_DROPS}))
SELECT table_name, row_count AS live_rows, count(row_id) - row_count AS dead_rows,
       dead_rows > 50 + 0.2 * row_count AS vacuum_due
FROM ({LIBRARY_ROW_COUNTS}) LEFT JOIN versions USING (table_name)
GROUP BY table_name, row_count
"""

STORED_BACKUP_REHEARSAL = f"""
WITH bases AS (
    SELECT d.backup_id, f.backup_id AS full_id
    FROM stored_backups d JOIN stored_backups f ON f.backup_id = d.base_backup_id AND f.branch_name = d.branch_name
    WHERE d.backup_type <> 'FULL' AND f.backup_type = 'FULL' AND f.finished_at IS NOT NULL
), restored AS (
    FROM stored_backup_rows
    UNION ALL
    SELECT r.* REPLACE (b.backup_id AS backup_id) FROM bases b JOIN stored_backup_rows r ON r.backup_id = b.full_id
    WHERE NOT EXISTS (FROM stored_backup_rows c
                      WHERE c.backup_id = b.backup_id AND c.table_name = r.table_name AND c.row_id = r.row_id)
), expected AS (
    SELECT *, [entry FOR entry IN manifest IF entry.table_name = t.table_name][1] AS listed
    FROM stored_backups LEFT JOIN bases USING (backup_id), ({TABLE_NAMES}) t
), compared AS (
    SELECT backup_id, branch_name, backup_type, taken_at, finished_at, full_id, table_name, listed,
           count(row_text) AS restored_rows, {_DIGEST} AS digest
    FROM expected
    LEFT JOIN (SELECT backup_id, table_name, {_ROW_TEXT} AS row_text
               FROM restored WHERE change_kind IS DISTINCT FROM 'delete') USING (backup_id, table_name)
    GROUP BY ALL
), judged AS (
    SELECT backup_id, branch_name, backup_type, taken_at, table_name, listed.row_count AS expected_rows, restored_rows,
           CASE WHEN finished_at IS NULL THEN 'unfinished'
                WHEN backup_type <> 'FULL' AND full_id IS NULL THEN 'no_base'
                WHEN listed.row_count <> restored_rows OR listed.digest <> digest THEN 'altered'
                WHEN listed.row_count IS NULL OR listed.digest IS NULL THEN 'unverifiable'
                ELSE 'sound' END AS verdict
    FROM compared
)
SELECT *, bool_and(verdict = 'sound') OVER (PARTITION BY backup_id) AS restorable FROM judged
"""
