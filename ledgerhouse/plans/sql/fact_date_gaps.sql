-- Per fact, rows whose date key is not in the calendar.
WITH orders_s AS (WITH sage AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY LastModified DESC NULLS LAST,
      landed_at DESC NULLS LAST, CustomerID DESC NULLS LAST, OrderDate DESC NULLS LAST,
      TotalAmount DESC NULLS LAST, Status DESC NULLS LAST, ShipDate DESC NULLS LAST,
      WarehouseCode DESC NULLS LAST, IsDeleted DESC NULLS LAST) AS rn
    FROM sage_orders WHERE OrderID IS NOT NULL) WHERE rn = 1),
sap AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY VBELN ORDER BY MODIFIED_TS DESC NULLS LAST,
      landed_at DESC NULLS LAST, KUNNR DESC NULLS LAST, AUDAT DESC NULLS LAST, NETWR DESC NULLS LAST,
      WKURS DESC NULLS LAST, WAERS DESC NULLS LAST, BSTNK DESC NULLS LAST, STATU DESC NULLS LAST,
      LOEKZ DESC NULLS LAST) AS rn
    FROM sap_orders WHERE VBELN IS NOT NULL) WHERE rn = 1),
unioned AS (
  SELECT 'sage' AS source_system, OrderID AS order_number, CustomerID AS customer_natural_key,
         CAST(OrderDate AS DATE) AS order_date, CAST(ShipDate AS DATE) AS ship_date,
         TotalAmount AS total_amount, Status AS order_status, Status AS source_status,
         WarehouseCode AS warehouse_code, CAST(NULL AS VARCHAR) AS currency_code, 0 AS prio
  FROM sage
  UNION ALL
  SELECT 'sap', VBELN, KUNNR, CAST(AUDAT AS DATE), CAST(NULL AS DATE), NETWR, STATU, STATU,
         CAST(NULL AS VARCHAR), WAERS, 1
  FROM sap),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY prio) AS rn
                 FROM unioned) WHERE rn = 1)
SELECT order_number AS natural_key, source_system, order_number AS source_id, order_number,
       customer_natural_key, order_date, ship_date, total_amount, order_status, source_status,
       warehouse_code, currency_code,
       CAST(CASE WHEN customer_natural_key IS NULL THEN 50 ELSE 100 END AS DECIMAL(5,2))
         AS data_quality_score
FROM best
),
lines_s AS (WITH d AS (SELECT DISTINCT * FROM order_lines),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_system, order_id, line_number
      ORDER BY modified_at DESC NULLS LAST, product_sku DESC NULLS LAST, quantity DESC NULLS LAST,
      unit_price DESC NULLS LAST, discount_amount DESC NULLS LAST, tax_amount DESC NULLS LAST,
      landed_at DESC NULLS LAST) AS rn
    FROM d) WHERE rn = 1),
orders AS (
  SELECT source_system, order_number FROM (
    SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY prio) AS rn FROM (
      SELECT 'sage' AS source_system, OrderID AS order_number, 0 AS prio
      FROM sage_orders WHERE OrderID IS NOT NULL
      UNION ALL
      SELECT 'sap', VBELN, 1 FROM sap_orders WHERE VBELN IS NOT NULL)) WHERE rn = 1)
SELECT n.source_system, n.order_id,
       CAST(row_number() OVER (PARTITION BY n.source_system, n.order_id ORDER BY n.line_number) AS INTEGER)
         AS line_number,
       n.line_number AS source_line_number, n.product_sku, n.quantity, n.unit_price,
       n.discount_amount,
       CAST(n.quantity * n.unit_price - coalesce(n.discount_amount, 0) AS DECIMAL(18,4)) AS line_net
FROM newest n
WHERE EXISTS (SELECT 1 FROM orders o WHERE o.source_system = n.source_system
                                       AND o.order_number = n.order_id)
),
years AS (
  SELECT min(y) AS lo, max(y) AS hi FROM (
    SELECT year(OrderDate) AS y FROM sage_orders UNION ALL SELECT year(AUDAT) FROM sap_orders
    UNION ALL SELECT year(InvoiceDate) FROM sage_invoices UNION ALL SELECT year(FKDAT) FROM sap_invoices
    UNION ALL SELECT year(ship_date) FROM shipments UNION ALL SELECT year(po_date) FROM po_lines
    UNION ALL SELECT year(last_updated) FROM stock_readings)),
calendar AS (
  SELECT CAST(d AS DATE) AS FullDate FROM years,
         generate_series(make_date(lo, 1, 1), make_date(hi, 12, 31), INTERVAL 1 DAY) AS g(d)),
rows_all AS (
  SELECT o.order_number AS OrderNumber, l.line_number AS OrderLineNumber, o.order_date AS OrderDate,
         o.customer_natural_key AS CustomerNaturalKey, l.product_sku AS ProductSKU,
         l.quantity AS QuantityOrdered, l.unit_price AS UnitPrice, l.line_net AS TotalAmount,
         l.discount_amount AS DiscountAmount, o.order_status AS Loading,
         coalesce(o.currency_code, 'USD') AS CurrencyCode, o.warehouse_code AS WarehouseCode
  FROM orders_s o JOIN lines_s l ON o.source_system = l.source_system AND o.order_number = l.order_id
  UNION ALL
  SELECT o.order_number, 1, o.order_date, o.customer_natural_key, CAST(NULL AS VARCHAR),
         CAST(1 AS DECIMAL(18,4)), o.total_amount, o.total_amount, CAST(0 AS DECIMAL(18,4)),
         o.order_status, coalesce(o.currency_code, 'USD'), o.warehouse_code
  FROM orders_s o
  WHERE NOT EXISTS (SELECT 1 FROM lines_s l WHERE l.source_system = o.source_system
                                             AND l.order_id = o.order_number)),
fact AS (
  SELECT *, CAST(year(OrderDate) * 10000 + month(OrderDate) * 100 + day(OrderDate) AS INTEGER) AS DateKey
  FROM rows_all, years WHERE year(OrderDate) BETWEEN years.lo AND years.hi),
inv_s AS (SELECT product_sku || '_' || warehouse_code AS natural_key, product_sku, warehouse_code,
       snapshot_date, inventory_id, quantity_on_hand, quantity_reserved, quantity_available, unit_cost
FROM (
  SELECT *, CAST(last_updated AS DATE) AS snapshot_date,
         row_number() OVER (PARTITION BY product_sku, warehouse_code, CAST(last_updated AS DATE)
           ORDER BY last_updated DESC, updated_at DESC, inventory_id DESC) AS rn
  FROM stock_readings
  WHERE product_sku IS NOT NULL AND warehouse_code IS NOT NULL)
WHERE rn = 1
),
po_s AS (WITH d AS (SELECT DISTINCT * FROM po_lines),
n AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY po_number, po_line
      ORDER BY modified_at DESC NULLS LAST, status DESC NULLS LAST, vendor_id DESC NULLS LAST,
      product_sku DESC NULLS LAST, po_date DESC NULLS LAST, quantity_ordered DESC NULLS LAST,
      quantity_received DESC NULLS LAST, unit_cost DESC NULLS LAST,
      currency_code DESC NULLS LAST, landed_at DESC NULLS LAST) AS rn
    FROM d) WHERE rn = 1)
SELECT po_number, po_line, vendor_id, product_sku, CAST(po_date AS DATE) AS po_date,
       quantity_ordered, quantity_received, unit_cost, currency_code, status,
       CAST(CASE WHEN vendor_id IS NULL THEN 50 ELSE 100 END AS DECIMAL(5,2)) AS data_quality_score
FROM n
),
ship_s AS (WITH d AS (SELECT DISTINCT * FROM shipments WHERE order_id IS NOT NULL),
n AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_number, line_number
      ORDER BY modified_at DESC NULLS LAST, source_system DESC NULLS LAST, order_id DESC NULLS LAST,
      product_sku DESC NULLS LAST, warehouse_code DESC NULLS LAST, ship_date DESC NULLS LAST,
      quantity_shipped DESC NULLS LAST, carrier DESC NULLS LAST, tracking_number DESC NULLS LAST,
      ship_to_name DESC NULLS LAST, ship_to_address DESC NULLS LAST, ship_to_city DESC NULLS LAST,
      ship_to_postal_code DESC NULLS LAST, ship_to_country DESC NULLS LAST,
      landed_at DESC NULLS LAST) AS rn
    FROM d) WHERE rn = 1)
SELECT shipment_number, line_number, source_system, order_id AS order_natural_key, product_sku,
       warehouse_code, CAST(ship_date AS DATE) AS ship_date, quantity_shipped, carrier,
       tracking_number, ship_to_city, ship_to_country
FROM n
),
keys AS (SELECT CAST(year(FullDate) * 10000 + month(FullDate) * 100 + day(FullDate) AS INTEGER) AS k FROM calendar)
SELECT 'FactSalesOrder' AS table_name, 'missing_date_key' AS gap_type,
       count(*) FILTER (WHERE DateKey NOT IN (SELECT k FROM keys)) AS gap_count FROM fact
UNION ALL SELECT 'FactInventory', 'missing_date_key',
       count(*) FILTER (WHERE CAST(year(snapshot_date) * 10000 + month(snapshot_date) * 100 + day(snapshot_date) AS INTEGER) NOT IN (SELECT k FROM keys)) FROM inv_s
UNION ALL SELECT 'FactProcurement', 'missing_date_key',
       count(*) FILTER (WHERE CAST(year(po_date) * 10000 + month(po_date) * 100 + day(po_date) AS INTEGER) NOT IN (SELECT k FROM keys)) FROM po_s
UNION ALL SELECT 'FactShipment', 'missing_date_key',
       count(*) FILTER (WHERE CAST(year(ship_date) * 10000 + month(ship_date) * 100 + day(ship_date) AS INTEGER) NOT IN (SELECT k FROM keys)) FROM ship_s
