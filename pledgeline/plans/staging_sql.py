"""DuckDB SQL equivalent of the ``staging`` plan, using the default run settings."""

from __future__ import annotations

from pledgeline.plans.quality_sql import LEAD_SCREENING

WINDOW_EXTRACT = f"""
SELECT 'lead' AS row_kind, result_id, imported_at AS source_time, lead_pk,
       greatest((SELECT count(*) FROM calls WHERE calls.lead_pk = leads.lead_pk), 1) AS call_count,
       NULL AS branch_id, NULL AS order_status_id
FROM leads
WHERE lead_pk IN (SELECT lead_pk FROM ({LEAD_SCREENING}) WHERE verdict = 'eligible')
UNION ALL
SELECT 'order', external_id, ordered_at, NULL, NULL, branch_id, order_status_id
FROM crm_orders
WHERE ordered_at >= DATE '2024-12-23'
  AND client_project_id IN (
      SELECT p.id FROM client_projects p JOIN crm_clients c ON c.id = p.client_id WHERE c.id = 11)
"""
