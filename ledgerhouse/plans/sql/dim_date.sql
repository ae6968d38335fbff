-- Calendar over the business years of the feeds: US weeks, July fiscal year.
WITH years AS (
  SELECT min(y) AS lo, max(y) AS hi FROM (
    SELECT year(OrderDate) AS y FROM sage_orders UNION ALL SELECT year(AUDAT) FROM sap_orders
    UNION ALL SELECT year(InvoiceDate) FROM sage_invoices UNION ALL SELECT year(FKDAT) FROM sap_invoices
    UNION ALL SELECT year(ship_date) FROM shipments UNION ALL SELECT year(po_date) FROM po_lines
    UNION ALL SELECT year(last_updated) FROM stock_readings)),
calendar AS (
  SELECT CAST(d AS DATE) AS FullDate FROM years,
         generate_series(make_date(lo, 1, 1), make_date(hi, 12, 31), INTERVAL 1 DAY) AS g(d))
SELECT CAST(year(FullDate) * 10000 + month(FullDate) * 100 + day(FullDate) AS INTEGER) AS DateKey,
       FullDate, CAST(dayofweek(FullDate) + 1 AS INTEGER) AS DayOfWeek, dayname(FullDate) AS DayName,
       CAST(month(FullDate) AS INTEGER) AS Month, monthname(FullDate) AS MonthName,
       CAST(quarter(FullDate) AS INTEGER) AS Quarter, CAST(year(FullDate) AS INTEGER) AS Year,
       CAST(floor((dayofyear(FullDate) + dayofweek(date_trunc('year', FullDate)) + 1 - 2) / 7) + 1 AS INTEGER) AS WeekOfYear,
       CAST(year(FullDate) + CASE WHEN month(FullDate) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS FiscalYear,
       CAST(CASE WHEN month(FullDate) >= 7 THEN (month(FullDate) - 7) // 3 + 1
                 ELSE (month(FullDate) + 5) // 3 + 1 END AS INTEGER) AS FiscalQuarter
FROM calendar
