-- Documents whose newest rows were not all above the cursor of the monthly load that saw them.
WITH landed AS (
  SELECT 'sage_orders' AS source_table, OrderID AS document_key, LastModified AS changed_at, landed_at,
         hash(*COLUMNS(* EXCLUDE (landed_at))) AS content FROM sage_orders
  UNION ALL
  SELECT 'sap_orders' AS source_table, VBELN AS document_key, MODIFIED_TS AS changed_at, landed_at,
         hash(*COLUMNS(* EXCLUDE (landed_at))) AS content FROM sap_orders
  UNION ALL
  SELECT 'order_lines' AS source_table, source_system || '/' || order_id || '/' || line_number AS document_key, modified_at AS changed_at, landed_at,
         hash(*COLUMNS(* EXCLUDE (landed_at))) AS content FROM order_lines
  UNION ALL
  SELECT 'sage_invoices' AS source_table, InvoiceID AS document_key, LastModified AS changed_at, landed_at,
         hash(*COLUMNS(* EXCLUDE (landed_at))) AS content FROM sage_invoices
  UNION ALL
  SELECT 'sap_invoices' AS source_table, INVNUM AS document_key, MODIFIED_TS AS changed_at, landed_at,
         hash(*COLUMNS(* EXCLUDE (landed_at))) AS content FROM sap_invoices
  UNION ALL
  SELECT 'shipments' AS source_table, shipment_number || '/' || line_number AS document_key, modified_at AS changed_at, landed_at,
         hash(*COLUMNS(* EXCLUDE (landed_at))) AS content FROM shipments
  UNION ALL
  SELECT 'po_lines' AS source_table, po_number || '/' || po_line AS document_key, modified_at AS changed_at, landed_at,
         hash(*COLUMNS(* EXCLUDE (landed_at))) AS content FROM po_lines),
months AS (SELECT source_table, date_trunc('month', landed_at) AS month, max(changed_at) AS newest FROM landed GROUP BY ALL),
cursors AS (
  SELECT source_table, month, (SELECT max(newest) FROM months e WHERE e.source_table = m.source_table AND e.month < m.month) AS seen
  FROM months m),
contents AS (
  SELECT l.source_table, document_key, changed_at, content, bool_or(c.seen IS NULL OR changed_at > c.seen) AS fetched
  FROM landed l JOIN cursors c ON c.source_table = l.source_table AND c.month = date_trunc('month', l.landed_at)
  WHERE document_key IS NOT NULL GROUP BY ALL),
newest AS (SELECT *, max(changed_at) OVER (PARTITION BY source_table, document_key) AS source_changed_at FROM contents)
SELECT source_table, document_key, CASE WHEN bool_or(fetched) THEN 'outdated' ELSE 'missing' END AS finding, source_changed_at,
       max(changed_at) FILTER (fetched) AS stored_changed_at
FROM newest GROUP BY source_table, document_key, source_changed_at
HAVING bool_or(changed_at = source_changed_at AND NOT fetched)
