"""DuckDB reference queries for the ``orders`` plans, using the default run settings."""

from __future__ import annotations

from pledgeline.plans.common_sql import ORDER_STATUS_LABEL, month_start_sql

CLIENT_ORDERS = """
SELECT * FROM crm_orders
WHERE client_project_id IN (SELECT id FROM client_projects WHERE client_id = 11)
"""


def _orders_since_sql(start_date: str) -> str:
    return f"""
    SELECT * FROM ({CLIENT_ORDERS})
    WHERE CAST(ordered_at AS DATE) >= DATE '{start_date}' AND 11 IN (SELECT id FROM crm_clients)
    """


def status_lookup_sql(start_date: str) -> str:
    """Build the status lookup query for orders placed on or after ``start_date``."""
    return f"""
    SELECT external_id AS result_id, {ORDER_STATUS_LABEL} AS crm_status
    FROM ({_orders_since_sql(start_date)})
    WHERE order_status_id IN (SELECT id FROM order_statuses)
    """


def branch_lookup_sql(start_date: str) -> str:
    """Build the branch lookup query for orders placed on or after ``start_date``."""
    return f"""
    SELECT external_id AS result_id, name AS branch
    FROM ({_orders_since_sql(start_date)}) JOIN branches ON id = branch_id
    """


CRM_STATUS_LOOKUP = status_lookup_sql("2024-12-23")

CRM_BRANCH_LOOKUP = branch_lookup_sql("2024-12-23")


def _orders_by_status_sql(days_back: int) -> str:
    return f"""
    SELECT {days_back} AS days_back, order_status_id, count(*) AS order_count,
           count(DISTINCT external_id) AS id_count, min(ordered_at) AS first_ordered_at
    FROM ({CLIENT_ORDERS})
    WHERE CAST(ordered_at AS DATE) >= DATE '2025-01-20' - {days_back}
    GROUP BY order_status_id
    """


ORDERS_BY_STATUS = _orders_by_status_sql(28)

PARAMETERIZED_ORDER_QUERY = " UNION ALL ".join(
    _orders_by_status_sql(days) for days in (7, 28, 90)
)

CRM_CLIENT_STATUS_MIX = f"""
WITH mix AS (
    SELECT p.client_id, o.branch_id, {month_start_sql("ordered_at")} AS order_month,
           count(*) AS order_count,
           count(*) FILTER (order_status_id = 1) AS pending_count,
           count(*) FILTER (order_status_id = 2) AS dropped_count,
           count(*) FILTER (order_status_id = 3) AS lapsed_count,
           count(*) FILTER (order_status_id = 4) AS approved_count,
           count(*) - count(*) FILTER (order_status_id BETWEEN 1 AND 4) AS other_count,
           approved_count / order_count AS approval_rate
    FROM crm_orders o
    JOIN client_projects p ON p.id = o.client_project_id
    WHERE ordered_at IS NOT NULL AND p.client_id IN (SELECT id FROM crm_clients)
    GROUP BY 1, 2, 3
)
SELECT this.*, earlier.approval_rate AS previous_rate
FROM mix this
LEFT JOIN mix earlier
       ON earlier.client_id = this.client_id
      AND earlier.branch_id IS NOT DISTINCT FROM this.branch_id
      AND earlier.order_month = this.order_month - INTERVAL 1 MONTH
"""
