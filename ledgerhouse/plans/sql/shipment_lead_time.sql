-- Per carrier: shipment lines, orders, average days from order to shipment, early shipments.
WITH ship_s AS (WITH d AS (SELECT DISTINCT * FROM shipments WHERE order_id IS NOT NULL),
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
orders_s AS (WITH sage AS (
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
)
SELECT regexp_replace(lower(trim(s.carrier)), '\s+', ' ', 'g') AS carrier,
       count(*) AS shipment_lines, count(DISTINCT s.source_system || s.order_natural_key) AS orders,
       avg(date_diff('day', o.order_date, s.ship_date))::DOUBLE AS avg_days_to_ship,
       count(*) FILTER (WHERE date_diff('day', o.order_date, s.ship_date) < 0) AS early_shipments
FROM ship_s s LEFT JOIN orders_s o ON o.source_system = s.source_system AND o.order_number = s.order_natural_key
GROUP BY 1
