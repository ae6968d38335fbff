-- Gaps in the calendar built over the feeds' business years.
WITH years AS (
  SELECT min(y) AS lo, max(y) AS hi FROM (
    SELECT year(OrderDate) AS y FROM sage_orders UNION ALL SELECT year(AUDAT) FROM sap_orders
    UNION ALL SELECT year(InvoiceDate) FROM sage_invoices UNION ALL SELECT year(FKDAT) FROM sap_invoices
    UNION ALL SELECT year(ship_date) FROM shipments UNION ALL SELECT year(po_date) FROM po_lines
    UNION ALL SELECT year(last_updated) FROM stock_readings)),
calendar AS (
  SELECT CAST(d AS DATE) AS FullDate FROM years,
         generate_series(make_date(lo, 1, 1), make_date(hi, 12, 31), INTERVAL 1 DAY) AS g(d))
SELECT count(*) AS gap_count FROM calendar c
WHERE c.FullDate < (SELECT max(FullDate) FROM calendar)
  AND NOT EXISTS (SELECT 1 FROM calendar n WHERE n.FullDate = c.FullDate + INTERVAL 1 DAY)
