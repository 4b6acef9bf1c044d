"""DuckDB reference queries for each stream's expected output after processing the full input tables."""

from tablewarden.plans.backups.sql import ALERTS, HISTORY, rounded_ratio_sql
from tablewarden.plans.customers.sql import CUSTOMER_INCREMENTAL_LOAD
from tablewarden.plans.library.sql import FINAL_STATE
from tablewarden.plans.retail.sql import DELETE_REQUESTS, INVOICE_LINES, SECURITY_ENTRY
from tablewarden.plans.server.sql import STATEMENT_STATISTICS

STREAM_CUSTOMER_LOAD = CUSTOMER_INCREMENTAL_LOAD

STREAM_LIBRARY_REPLICA = FINAL_STATE

STREAM_LOAN_SUBSCRIPTION = f"""
SELECT row_id AS loan_id, student_id, book_id, borrowed_on
FROM ({FINAL_STATE})
WHERE table_name = 'loans' AND borrowed_on >= DATE '2026-05-01'
"""

STREAM_FAILURE_ALERTS = f"SELECT * EXCLUDE (database_name, shown_type) FROM ({ALERTS})"

STREAM_BACKUP_KPIS = f"""
SELECT backup_date::DATE AS run_day, backup_type, count(*) AS total_runs,
       count(*) FILTER (status = 'SUCCESS') AS succeeded, total_runs - succeeded AS failed,
       {rounded_ratio_sql("100 * succeeded", "total_runs", 2)}::DECIMAL(5, 2) AS success_pct,
       coalesce(sum(file_size_kb), 0)::BIGINT AS total_kb
FROM ({HISTORY})
GROUP BY run_day, backup_type
"""

STREAM_DELETE_AUDIT = f"""
SELECT {SECURITY_ENTRY}
FROM ({DELETE_REQUESTS})
WHERE role_name <> 'app_admin' AND bound_value IN (SELECT invoice_no FROM ({INVOICE_LINES}))
"""

STREAM_STATEMENT_STATISTICS = STATEMENT_STATISTICS

STREAM_TAXI_INGEST = """
SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, upload_mode,
       count(*) AS trips, sum(trip_duration)::BIGINT AS total_duration
FROM taxi_trips
GROUP BY ALL
"""
