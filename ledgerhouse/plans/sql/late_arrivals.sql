-- Rows that landed after a row with a later cursor had landed, per feed.
WITH f AS (
  SELECT 'sage_orders' AS t, LastModified AS c, landed_at AS l FROM sage_orders
  UNION ALL SELECT 'sap_orders', MODIFIED_TS, landed_at FROM sap_orders
  UNION ALL SELECT 'order_lines', modified_at, landed_at FROM order_lines
  UNION ALL SELECT 'sage_invoices', LastModified, landed_at FROM sage_invoices
  UNION ALL SELECT 'sap_invoices', MODIFIED_TS, landed_at FROM sap_invoices
  UNION ALL SELECT 'shipments', modified_at, landed_at FROM shipments
  UNION ALL SELECT 'po_lines', modified_at, landed_at FROM po_lines
  UNION ALL SELECT 'stock_readings', updated_at, landed_at FROM stock_readings),
m AS (
  SELECT *, max(c) OVER (PARTITION BY t ORDER BY l RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prior
  FROM f)
SELECT t AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE c IS NOT NULL AND prior > c) AS late_rows,
       coalesce(max(date_sub('hour', c, l)) FILTER (WHERE c IS NOT NULL AND prior > c), 0) AS max_delay_hours
FROM m GROUP BY t
