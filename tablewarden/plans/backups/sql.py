"""DuckDB reference queries for the backup audit entry points, written for clarity and checked by the tests."""

from tablewarden.plans.backups.history import (
    ALERT_BODY,
    ALERT_SUBJECT,
    UNKNOWN_ERROR,
    UNKNOWN_PATH,
    UNKNOWN_TYPE,
)


def rounded_ratio_sql(numerator: str, count: str, scale: int) -> str:
    """Build SQL for an exact quotient rounded to ``scale`` decimal places, with ties rounded away from zero."""
    unscaled_value = (
        f"(2 * {10**scale} * abs({numerator}) + {count}) // nullif(2 * {count}, 0)"
    )
    return f"((sign({numerator}) * ({unscaled_value}))::DECIMAL(30, 0) * {10**-scale:.{scale}f})"


_ERROR_MESSAGE = """rtrim(replace(array_to_string(string_split(coalesce(console_output, ''), chr(10))[:2], chr(10)), '''', '"'),
             chr(10))"""

HISTORY = f"""
SELECT run_id AS backup_id, database_name, backup_type, started_at AS backup_date,
       if(exit_code = 0, target_path, NULL) AS file_path,
       if(exit_code = 0, coalesce(file_size_kb, 0), NULL) AS file_size_kb,
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000 AS duration_ms,
       if(exit_code = 0, 'SUCCESS', 'FAILED') AS status,
       if(exit_code = 0, NULL, {_ERROR_MESSAGE}) AS error_message
FROM backup_runs
"""

ALERTS = f"""
SELECT run_id, coalesce(ended_at, started_at) AS failed_at, strftime(failed_at, 'alert_%Y%m%d_%H%M%S') AS alert_name,
       database_name, if(backup_type = '', '{UNKNOWN_TYPE}', backup_type) AS shown_type,
       printf('{ALERT_SUBJECT}', database_name, shown_type) AS subject,
       if(target_path <> '', target_path, '{UNKNOWN_PATH}') AS target_path,
       coalesce(nullif({_ERROR_MESSAGE}, ''), '{UNKNOWN_ERROR}') AS error_message
FROM backup_runs
WHERE exit_code IS DISTINCT FROM 0
"""

_BACKUPS = """
SELECT *, row_number() OVER (PARTITION BY database_name ORDER BY started_at, run_id) AS place
FROM backup_runs WHERE exit_code = 0
"""

BACKUP_RUN_HISTORY = HISTORY

BACKUP_FAILURE_ALERTS = f"""
SELECT * EXCLUDE (database_name, shown_type),
       printf('{ALERT_BODY}', database_name, strftime(failed_at, '%Y-%m-%d %H:%M:%S'), shown_type, target_path,
              error_message) AS body
FROM ({ALERTS})
"""

BACKUP_COMPLIANCE_REPORT = f"""
SELECT database_name, total_runs, succeeded, total_runs - succeeded AS failed,
       {rounded_ratio_sql("100 * succeeded", "total_runs", 2)}::DECIMAL(5, 2) AS success_pct,
       {rounded_ratio_sql("timed_ms", "timed", 1)}::DECIMAL(20, 1) AS avg_success_ms, total_kb
FROM (SELECT database_name, count(*) AS total_runs, count(*) FILTER (status = 'SUCCESS') AS succeeded,
             count(duration_ms) FILTER (status = 'SUCCESS') AS timed,
             sum(duration_ms) FILTER (status = 'SUCCESS') AS timed_ms,
             coalesce(sum(file_size_kb), 0)::BIGINT AS total_kb
      FROM ({HISTORY})
      GROUP BY ROLLUP (database_name))
"""

BACKUP_AUDIT_TRAIL = f"""
SELECT database_name, backup_id AS run_id, backup_type, strftime(backup_date, '%Y-%m-%d %H:%M:%S') AS run_time,
       if(status = 'FAILED', '-', file_size_kb::VARCHAR) AS size_text, duration_ms || ' ms' AS duration_text, status,
       if(status = 'FAILED', error_message[:40] || '...', 'Yok') AS error_text
FROM ({HISTORY})
QUALIFY row_number() OVER (PARTITION BY database_name ORDER BY backup_id DESC) <= 10
"""

BACKUP_FAILED_RUNS = f"""
SELECT database_name, backup_id AS run_id, backup_type, backup_date, error_message
FROM ({HISTORY})
WHERE status = 'FAILED'
QUALIFY row_number() OVER (PARTITION BY database_name ORDER BY backup_id DESC) <= 3
"""

BACKUP_RETENTION_LOG = f"""
WITH backups AS (
    SELECT *, count(*) FILTER (backup_type = 'FULL') OVER (PARTITION BY database_name ORDER BY place) AS fulls
    FROM ({_BACKUPS}))
SELECT b.run_id, b.database_name, b.target_path AS deleted_file_path, coalesce(b.file_size_kb, 0) AS file_size_kb,
       arg_min(p.run_id, p.place) AS purged_by, min(p.started_at) AS deleted_date, 'SUCCESS' AS status
FROM backups b JOIN backups p
  ON p.database_name = b.database_name AND p.started_at > b.started_at + INTERVAL 72 HOUR
 AND (b.backup_type <> 'FULL' OR p.fulls > b.fulls)
GROUP BY b.run_id, b.database_name, b.target_path, b.file_size_kb
"""

BACKUP_RETENTION_REPORT = f"""
SELECT database_name,
       (row_number() OVER (PARTITION BY database_name ORDER BY deleted_date DESC, run_id DESC))::INT AS recency,
       run_id, deleted_file_path, strftime(deleted_date, '%Y-%m-%d %H:%M:%S') AS deleted_time,
       file_size_kb || ' KB' AS freed_text, status,
       (sum(file_size_kb) OVER (PARTITION BY database_name))::BIGINT AS total_freed_kb
FROM ({BACKUP_RETENTION_LOG})
QUALIFY recency <= 5
"""

BACKUP_RESTORE_CHAINS = f"""
WITH backups AS ({_BACKUPS}),
wanted AS (
    SELECT DISTINCT database_name,
           unnest(['2026-05-25', '2026-06-04 18:53:15.526386', '2026-06-08']::TIMESTAMP[]) AS target_time
    FROM backup_runs),
places AS (
    SELECT w.database_name, target_time,
           max(place) FILTER (backup_type = 'FULL') AS full_place,
           max(place) FILTER (backup_type = 'DIFF') AS diff_place
    FROM wanted w LEFT JOIN backups b ON b.database_name = w.database_name AND started_at <= target_time
    GROUP BY ALL)
SELECT p.database_name, target_time, f.run_id AS full_run_id, d.run_id AS diff_run_id,
       coalesce(d.started_at, f.started_at) AS replay_from, f.run_id IS NOT NULL AS restorable
FROM places p
LEFT JOIN backups f ON f.database_name = p.database_name AND f.place = full_place
LEFT JOIN backups d ON d.database_name = p.database_name AND d.place = diff_place AND diff_place > full_place
"""

BACKUP_RETENTION_PLAN = f"""
SELECT run_id, database_name, backup_type, started_at, target_path, coalesce(file_size_kb, 0) AS file_size_kb,
       if(run_id IN (full_run_id, diff_run_id), 'keep', 'purge') AS decision
FROM ({_BACKUPS}) JOIN ({BACKUP_RESTORE_CHAINS}) USING (database_name)
WHERE target_time = TIMESTAMP '2026-06-08' AND started_at < target_time - INTERVAL 72 HOUR
"""

BACKUP_OUTAGES = """
WITH watch AS (SELECT max(started_at)::DATE AS last_watched FROM backup_runs),
watched AS (
    SELECT database_name, last_watched,
           unnest(generate_series(min(started_at)::DATE, last_watched, INTERVAL 1 DAY))::DATE AS day
    FROM backup_runs, watch
    GROUP BY database_name, last_watched),
uncovered AS (
    SELECT w.database_name, day, day = last_watched AS is_last, count(run_id) AS runs
    FROM watched w LEFT JOIN backup_runs r ON r.database_name = w.database_name AND r.started_at::DATE = day
    GROUP BY ALL
    HAVING count(*) FILTER (exit_code = 0) = 0)
SELECT database_name, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count,
       sum(runs)::BIGINT AS failed_runs, bool_or(is_last) AS ongoing
FROM (SELECT *, day - (row_number() OVER (PARTITION BY database_name ORDER BY day))::INT AS spell FROM uncovered)
GROUP BY database_name, spell
HAVING count(*) >= 2
"""

BACKUP_RECOVERY_GAPS = """
WITH runs AS (
    SELECT *, bool_or(exit_code = 0 AND backup_type = 'FULL')
              OVER (PARTITION BY database_name ORDER BY started_at, run_id) AS has_full
    FROM backup_runs
    WHERE started_at <= TIMESTAMP '2026-06-08'),
points AS (
    SELECT database_name, started_at AS start, started_at AS backup
    FROM runs
    WHERE exit_code = 0 AND backup_type IN ('FULL', 'DIFF') AND has_full
    UNION ALL
    SELECT database_name, min(started_at), NULL FROM runs GROUP BY database_name),
gaps AS (
    SELECT *, epoch_us(lead(start, 1, TIMESTAMP '2026-06-08') OVER (PARTITION BY database_name ORDER BY start))
              - epoch_us(start) AS gap_us
    FROM points)
SELECT database_name, count(backup) AS backups, max(backup) AS last_backup,
       max(gap_us) // 60000000 AS longest_gap_minutes, count(*) FILTER (gap_us > 26 * 3600000000) AS breaches,
       backups > 0 AND breaches = 0 AS meets_objective
FROM (SELECT DISTINCT database_name FROM backup_runs) LEFT JOIN gaps USING (database_name)
GROUP BY database_name
"""

BACKUP_ERROR_CAUSES = r"""
SELECT regexp_replace([line FOR line IN stripped IF line <> ''][-1], '[0-9]+', '#', 'g') AS cause,
       count(*) AS failures, count(DISTINCT database_name) AS database_count,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM (SELECT *, [regexp_replace(line, '^[\s\v]+|[\s\v]+$', '', 'g')
                 FOR line IN string_split(console_output, chr(10))] AS stripped
      FROM backup_runs
      WHERE exit_code IS DISTINCT FROM 0)
GROUP BY ALL
"""

BACKUP_GROWTH_FORECAST = """
SELECT database_name, count(*) AS observations,
       if(count(DISTINCT started_at) > 1, regr_slope(file_size_kb, days), NULL) AS kb_per_day,
       avg(file_size_kb) - kb_per_day * avg(days) AS forecast_kb
FROM (SELECT *, (epoch_us(started_at) - epoch_us(TIMESTAMP '2026-07-08')) / 86400e6 AS days FROM backup_runs)
WHERE exit_code = 0 AND backup_type = 'FULL' AND file_size_kb IS NOT NULL
GROUP BY database_name
"""
