-- Documents that came before their order, and the monthly load that settled each one.
WITH orders AS (
  SELECT 'sage' AS source_system, OrderID AS order_number, min(landed_at) AS landed_at FROM sage_orders GROUP BY ALL
  UNION ALL SELECT 'sap', VBELN, min(landed_at) FROM sap_orders GROUP BY ALL),
documents AS (
  SELECT 'order_lines' AS source_table, source_system, order_id AS order_number, NULL AS document_number, line_number, landed_at
  FROM (SELECT DISTINCT * FROM order_lines)
  UNION ALL SELECT 'sage_invoices', 'sage', OrderID, InvoiceID, NULL, landed_at
  FROM (SELECT DISTINCT * FROM sage_invoices WHERE InvoiceID IS NOT NULL)
  UNION ALL SELECT 'sap_invoices', 'sap', VBELN, INVNUM, NULL, landed_at FROM (SELECT DISTINCT * FROM sap_invoices)
  UNION ALL SELECT 'shipments', source_system, order_id, shipment_number, line_number, landed_at
  FROM (SELECT DISTINCT * FROM shipments)),
last_load AS (
  SELECT date_trunc('month', max(landed_at)) + INTERVAL 1 MONTH AS run_at
  FROM (SELECT landed_at FROM documents UNION ALL SELECT landed_at FROM sage_orders UNION ALL SELECT landed_at FROM sap_orders
        UNION ALL SELECT landed_at FROM sage_invoices)),
parked AS (
  SELECT d.* EXCLUDE (landed_at), date_trunc('month', d.landed_at) + INTERVAL 1 MONTH AS created_at, o.landed_at AS order_landed_at
  FROM documents d LEFT JOIN orders o ON o.source_system = d.source_system AND o.order_number = d.order_number
  WHERE d.order_number IS NOT NULL),
tries AS (
  SELECT p.*, list_filter([1, 2, 3], lambda n: created_at + to_months(CAST(n AS INTEGER)) <= run_at) AS made
  FROM parked p, last_load WHERE order_landed_at IS NULL OR order_landed_at >= created_at),
settled AS (
  SELECT *, list_filter(made, lambda n: order_landed_at < created_at + to_months(CAST(n AS INTEGER)))[1] AS found FROM tries)
SELECT source_table, source_system, order_number, document_number, line_number, created_at,
       CAST(coalesce(found, len(made)) AS INTEGER) AS retry_count,
       CASE WHEN found IS NOT NULL THEN created_at + to_months(CAST(found AS INTEGER))
            WHEN len(made) = 3 THEN created_at + INTERVAL 3 MONTH END AS resolved_at,
       CASE WHEN found IS NOT NULL THEN 'loaded' WHEN len(made) = 3 THEN 'given_up' ELSE 'open' END AS state
FROM settled
