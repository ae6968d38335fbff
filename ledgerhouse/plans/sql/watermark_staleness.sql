WITH marks AS (
  SELECT 'sage' AS source_system, 'sales_orders' AS source_table, 'LastModified' AS watermark_column,
         max(LastModified) AS last_watermark_value, max(landed_at) AS updated_at FROM sage_orders
  UNION ALL SELECT 'sage', 'invoices', 'LastModified', max(LastModified), max(landed_at) FROM sage_invoices
  UNION ALL SELECT 'sap', 'sales_orders', 'MODIFIED_TS', max(MODIFIED_TS), max(landed_at) FROM sap_orders
  UNION ALL SELECT 'sap', 'invoices', 'MODIFIED_TS', max(MODIFIED_TS), max(landed_at) FROM sap_invoices
  UNION ALL SELECT 'custom', 'inventory', 'updated_at', max(updated_at), max(landed_at) FROM stock_readings),
aged AS (
  SELECT *, date_diff('hour', updated_at, (SELECT max(updated_at) FROM marks)) AS hours_since_update FROM marks)
SELECT *, CASE WHEN hours_since_update > 24 THEN 'STALE' ELSE 'OK' END AS status FROM aged
