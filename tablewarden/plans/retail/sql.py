"""DuckDB reference queries for the retail entry points, written for clarity and checked by the tests."""

from tablewarden.plans.retail.deletes import DENIED_DELETE_ACTION, DENIED_DELETE_MESSAGE
from tablewarden.plans.server.sql import INJECTION_ATTEMPTS

INVOICE_LINES = """
SELECT invoice_no, stock_code, quantity, round(unit_price, 2)::DECIMAL(10, 2) AS unit_price, customer_id
FROM retail_raw
WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C')
"""

DELETE_REQUESTS = "FROM statement_log WHERE command_tag = 'DELETE' AND object_name = 'public.invoices'"

SECURITY_ENTRY = f"""statement_id, role_name AS principal, logged_at, '{DENIED_DELETE_ACTION}' AS action_type,
       '{DENIED_DELETE_MESSAGE}' || bound_value AS message"""

RETAIL_RESTRICTED_DELETE = """
SELECT customer_id, max(invoiced_at) AS last_seen, count(*) FILTER (NOT starts_with(invoice_no, 'C')) AS blocking_lines,
       if(blocking_lines > 0, 'blocked', 'deleted') AS outcome
FROM retail_raw
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING last_seen < TIMESTAMP '2026-01-01'
"""

INVOICE_SECURE_PUBLISH = f"""
WITH lines AS ({INVOICE_LINES})
SELECT 'admin' AS context_name, invoice_no, quantity FROM lines
UNION ALL
SELECT 'customer', invoice_no, quantity FROM lines
WHERE customer_id = (SELECT customer_id FROM lines GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1)
"""

INVOICE_BOUND_LOOKUPS = f"""
WITH lookups AS (FROM statement_log WHERE command_tag = 'SELECT' AND object_name = 'public.invoices'),
matches AS (
    SELECT statement_id, invoice_no, stock_code, quantity
    FROM lookups JOIN ({INVOICE_LINES}) ON invoice_no = bound_value
    WHERE role_name = 'app_admin' OR role_name = 'app_user' AND customer_id::VARCHAR = session_customer)
SELECT statement_id, invoice_no IS NOT NULL AS found, invoice_no, stock_code, quantity
FROM lookups LEFT JOIN matches USING (statement_id)
"""

INVOICE_VISIBILITY_BY_CONTEXT = f"""
WITH scopes AS (
    SELECT if(grouping(customer_id) = 1, 'all', 'customer ' || customer_id) AS scope, count(*) AS line_count,
           count(DISTINCT invoice_no) AS invoice_count, count(DISTINCT customer_id) AS customer_count
    FROM ({INVOICE_LINES})
    GROUP BY ROLLUP (customer_id)),
contexts AS (
    SELECT DISTINCT role_name, session_customer,
           CASE role_name WHEN 'app_admin' THEN 'all' WHEN 'app_user' THEN 'customer ' || session_customer END AS scope
    FROM statement_log
    WHERE object_name = 'public.invoices')
SELECT role_name, session_customer, coalesce(line_count, 0) AS visible_lines,
       coalesce(invoice_count, 0) AS visible_invoices, coalesce(customer_count, 0) AS visible_customers
FROM contexts LEFT JOIN scopes USING (scope)
"""

INVOICE_GUARDED_DELETE = f"""
SELECT * FROM ({INVOICE_LINES}) WHERE NOT EXISTS ({DELETE_REQUESTS} AND role_name = 'app_admin' AND bound_value = invoice_no)
"""

INVOICE_DELETE_AUDIT = f"""
WITH requests AS ({DELETE_REQUESTS})
SELECT row_number() OVER (ORDER BY logged_at, statement_id) AS log_id, {SECURITY_ENTRY}
FROM requests r
WHERE role_name <> 'app_admin' AND bound_value IN (SELECT invoice_no FROM ({INVOICE_LINES}))
  AND NOT EXISTS (FROM requests a
                  WHERE a.role_name = 'app_admin' AND a.bound_value = r.bound_value
                    AND (a.logged_at, a.statement_id) < (r.logged_at, r.statement_id))
"""

INVOICE_CUSTOMER_CLUSTERING = f"""
SELECT customer_id, count(*) AS line_count, count(DISTINCT invoice_no) AS invoice_count,
       sum(quantity)::BIGINT AS total_quantity
FROM ({INVOICE_LINES})
GROUP BY customer_id
"""

CARD_MASKING = "SELECT account_seq, customer_id, card_number[:4] || '****' AS masked_card FROM retail_accounts"

PASSWORD_POLICY_CHECK = r"""
SELECT account_seq, length(secret) < 8 AS too_short, NOT regexp_matches(secret, '\p{Lu}') AS lacks_upper,
       NOT regexp_matches(secret, '\p{Ll}') AS lacks_lower,
       regexp_full_match(secret, '[\p{L}\p{Nd}]*') AS lacks_special,
       NOT (too_short OR lacks_upper OR lacks_lower OR lacks_special) AS compliant
FROM (SELECT account_seq, coalesce(plain_password, '') AS secret FROM retail_accounts)
"""

INJECTION_EXPOSURE = f"""
SELECT customer_id, exposed_lines, exposed_invoices, count(*) FILTER (role_name = 'app_user') AS own_breaches,
       count(*) FILTER (role_name = 'app_admin') AS admin_breaches, min(logged_at) AS first_exposed_at
FROM (SELECT customer_id, count(*) AS exposed_lines, count(DISTINCT invoice_no) AS exposed_invoices
      FROM ({INVOICE_LINES})
      GROUP BY customer_id)
JOIN (FROM ({INJECTION_ATTEMPTS}) WHERE got_through)
  ON role_name = 'app_admin' OR (role_name = 'app_user' AND session_customer = customer_id::VARCHAR)
GROUP BY ALL
"""
