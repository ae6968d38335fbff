-- Customer orders view: fact rows with current customer region and segment and product.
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
cust_rows AS (SELECT source_system, partner_id, partner_name, region, segment, address, city, postal_code, country, modified_at, is_deleted FROM partner_feed WHERE partner_role = 'customer'),
scv_m AS (
  SELECT *, coalesce(is_deleted, false) AS _del, lag(coalesce(is_deleted, false)) OVER w AS _prev_del, ((lag(address) OVER w IS DISTINCT FROM address) OR (lag(city) OVER w IS DISTINCT FROM city) OR (lag(postal_code) OVER w IS DISTINCT FROM postal_code) OR (lag(region) OVER w IS DISTINCT FROM region)) AS _chg
  FROM cust_rows WINDOW w AS (PARTITION BY source_system, partner_id ORDER BY modified_at ASC NULLS FIRST, partner_name ASC NULLS FIRST, region ASC NULLS FIRST, segment ASC NULLS FIRST, address ASC NULLS FIRST, city ASC NULLS FIRST, postal_code ASC NULLS FIRST, country ASC NULLS FIRST, is_deleted ASC NULLS FIRST)),
scv_f AS (
  SELECT *, (NOT _del AND (_prev_del IS NULL OR _prev_del OR _chg)) AS _opens,
            (_del AND _prev_del IS NOT NULL AND NOT _prev_del) AS _closes
  FROM scv_m),
scv_b AS (
  SELECT *, lead(modified_at) OVER w AS _nxt,
         sum(CASE WHEN _opens THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _vn
  FROM scv_f WHERE _opens OR _closes WINDOW w AS (PARTITION BY source_system, partner_id ORDER BY modified_at ASC NULLS FIRST, partner_name ASC NULLS FIRST, region ASC NULLS FIRST, segment ASC NULLS FIRST, address ASC NULLS FIRST, city ASC NULLS FIRST, postal_code ASC NULLS FIRST, country ASC NULLS FIRST, is_deleted ASC NULLS FIRST)),
scv AS (
  SELECT *, CAST(_vn AS INTEGER) AS version_number,
         CASE WHEN _vn = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE CAST(modified_at AS TIMESTAMP) END AS valid_from,
         coalesce(CAST(_nxt AS TIMESTAMP), TIMESTAMP '9999-12-31 23:59:59.999999') AS valid_to, _nxt IS NULL AS is_current
  FROM scv_b WHERE _opens),
silver_customers AS (
  SELECT source_system, partner_id AS natural_key, version_number, partner_name AS customer_name,
         region, segment, address AS customer_address, city AS customer_city,
         postal_code AS customer_postal_code, country AS customer_country,
         valid_from, valid_to, is_current FROM scv),
dim_customer_in AS (
  SELECT natural_key AS NaturalKey, valid_from AS _from, version_number AS _sv,
         (CASE source_system WHEN 'sage' THEN 0 WHEN 'sap' THEN 1 ELSE 2 END) AS _o1, customer_name AS CustomerName, region AS Region, segment AS Segment, customer_address AS CustomerAddress, customer_city AS CustomerCity, customer_postal_code AS CustomerPostalCode FROM silver_customers),
dim_customer_v_m AS (
  SELECT *, false AS _del, lag(false) OVER w AS _prev_del, ((lag(CustomerAddress) OVER w IS DISTINCT FROM CustomerAddress) OR (lag(CustomerCity) OVER w IS DISTINCT FROM CustomerCity) OR (lag(CustomerPostalCode) OVER w IS DISTINCT FROM CustomerPostalCode) OR (lag(Region) OVER w IS DISTINCT FROM Region)) AS _chg
  FROM dim_customer_in WINDOW w AS (PARTITION BY NaturalKey ORDER BY _from ASC NULLS FIRST, _o1 ASC NULLS FIRST, _sv ASC NULLS FIRST)),
dim_customer_v_f AS (
  SELECT *, (NOT _del AND (_prev_del IS NULL OR _prev_del OR _chg)) AS _opens,
            (_del AND _prev_del IS NOT NULL AND NOT _prev_del) AS _closes
  FROM dim_customer_v_m),
dim_customer_v_b AS (
  SELECT *, lead(_from) OVER w AS _nxt,
         sum(CASE WHEN _opens THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _vn
  FROM dim_customer_v_f WHERE _opens OR _closes WINDOW w AS (PARTITION BY NaturalKey ORDER BY _from ASC NULLS FIRST, _o1 ASC NULLS FIRST, _sv ASC NULLS FIRST)),
dim_customer_v AS (
  SELECT *, CAST(_vn AS INTEGER) AS version_number,
         CASE WHEN _vn = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE CAST(_from AS TIMESTAMP) END AS valid_from,
         coalesce(CAST(_nxt AS TIMESTAMP), TIMESTAMP '9999-12-31 23:59:59.999999') AS valid_to, _nxt IS NULL AS is_current
  FROM dim_customer_v_b WHERE _opens),
dim_customer AS (
  SELECT NaturalKey, version_number AS VersionNumber, CustomerName, Region, Segment, CustomerAddress, CustomerCity, CustomerPostalCode,
         is_current AS IsCurrent, valid_from AS ValidFrom, valid_to AS ValidTo FROM dim_customer_v
  UNION ALL
  SELECT '-1', 1, 'Unknown' AS CustomerName, 'Unknown' AS Region, 'Unknown' AS Segment, CAST(NULL AS VARCHAR) AS CustomerAddress, CAST(NULL AS VARCHAR) AS CustomerCity, CAST(NULL AS VARCHAR) AS CustomerPostalCode, true, TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '9999-12-31 23:59:59.999999'),
prod_rows AS (SELECT source_system, product_code, product_name, category, subcategory, unit_of_measure, standard_cost, list_price, supplier_id, reorder_point, modified_at, is_deleted, (CASE source_system WHEN 'sage' THEN 0 WHEN 'sap' THEN 1 ELSE 2 END) AS _prio FROM product_feed),
spv_m AS (
  SELECT *, coalesce(is_deleted, false) AS _del, lag(coalesce(is_deleted, false)) OVER w AS _prev_del, ((lag(standard_cost) OVER w IS DISTINCT FROM standard_cost) OR (lag(list_price) OVER w IS DISTINCT FROM list_price)) AS _chg
  FROM prod_rows WINDOW w AS (PARTITION BY product_code ORDER BY modified_at ASC NULLS FIRST, _prio ASC NULLS FIRST, source_system ASC NULLS FIRST, product_name ASC NULLS FIRST, category ASC NULLS FIRST, subcategory ASC NULLS FIRST, unit_of_measure ASC NULLS FIRST, standard_cost ASC NULLS FIRST, list_price ASC NULLS FIRST, supplier_id ASC NULLS FIRST, reorder_point ASC NULLS FIRST, is_deleted ASC NULLS FIRST)),
spv_f AS (
  SELECT *, (NOT _del AND (_prev_del IS NULL OR _prev_del OR _chg)) AS _opens,
            (_del AND _prev_del IS NOT NULL AND NOT _prev_del) AS _closes
  FROM spv_m),
spv_b AS (
  SELECT *, lead(modified_at) OVER w AS _nxt,
         sum(CASE WHEN _opens THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _vn
  FROM spv_f WHERE _opens OR _closes WINDOW w AS (PARTITION BY product_code ORDER BY modified_at ASC NULLS FIRST, _prio ASC NULLS FIRST, source_system ASC NULLS FIRST, product_name ASC NULLS FIRST, category ASC NULLS FIRST, subcategory ASC NULLS FIRST, unit_of_measure ASC NULLS FIRST, standard_cost ASC NULLS FIRST, list_price ASC NULLS FIRST, supplier_id ASC NULLS FIRST, reorder_point ASC NULLS FIRST, is_deleted ASC NULLS FIRST)),
spv AS (
  SELECT *, CAST(_vn AS INTEGER) AS version_number,
         CASE WHEN _vn = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE CAST(modified_at AS TIMESTAMP) END AS valid_from,
         coalesce(CAST(_nxt AS TIMESTAMP), TIMESTAMP '9999-12-31 23:59:59.999999') AS valid_to, _nxt IS NULL AS is_current
  FROM spv_b WHERE _opens),
silver_products AS (
  SELECT product_code AS natural_key, version_number, source_system, product_name, category,
         subcategory, unit_of_measure, standard_cost, list_price, supplier_id, reorder_point,
         valid_from, valid_to, is_current FROM spv),
dim_product_in AS (
  SELECT natural_key AS NaturalKey, valid_from AS _from, version_number AS _sv,
         0 AS _o1, product_name AS Name, category AS Category, subcategory AS Subcategory, unit_of_measure AS UnitOfMeasure, standard_cost AS StandardCost, supplier_id AS SupplierID FROM silver_products),
dim_product_v_m AS (
  SELECT *, false AS _del, lag(false) OVER w AS _prev_del, ((lag(Name) OVER w IS DISTINCT FROM Name) OR (lag(StandardCost) OVER w IS DISTINCT FROM StandardCost) OR (lag(Category) OVER w IS DISTINCT FROM Category)) AS _chg
  FROM dim_product_in WINDOW w AS (PARTITION BY NaturalKey ORDER BY _from ASC NULLS FIRST, _sv ASC NULLS FIRST)),
dim_product_v_f AS (
  SELECT *, (NOT _del AND (_prev_del IS NULL OR _prev_del OR _chg)) AS _opens,
            (_del AND _prev_del IS NOT NULL AND NOT _prev_del) AS _closes
  FROM dim_product_v_m),
dim_product_v_b AS (
  SELECT *, lead(_from) OVER w AS _nxt,
         sum(CASE WHEN _opens THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _vn
  FROM dim_product_v_f WHERE _opens OR _closes WINDOW w AS (PARTITION BY NaturalKey ORDER BY _from ASC NULLS FIRST, _sv ASC NULLS FIRST)),
dim_product_v AS (
  SELECT *, CAST(_vn AS INTEGER) AS version_number,
         CASE WHEN _vn = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE CAST(_from AS TIMESTAMP) END AS valid_from,
         coalesce(CAST(_nxt AS TIMESTAMP), TIMESTAMP '9999-12-31 23:59:59.999999') AS valid_to, _nxt IS NULL AS is_current
  FROM dim_product_v_b WHERE _opens),
dim_product AS (
  SELECT NaturalKey, version_number AS VersionNumber, Name, Category, Subcategory, UnitOfMeasure, StandardCost, SupplierID,
         is_current AS IsCurrent, valid_from AS ValidFrom, valid_to AS ValidTo FROM dim_product_v
  UNION ALL
  SELECT '-1', 1, 'Unknown' AS Name, 'Unknown' AS Category, CAST(NULL AS VARCHAR) AS Subcategory, CAST(NULL AS VARCHAR) AS UnitOfMeasure, CAST(NULL AS DECIMAL(18,4)) AS StandardCost, CAST(NULL AS VARCHAR) AS SupplierID, true, TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '9999-12-31 23:59:59.999999')
SELECT f.OrderNumber, f.OrderLineNumber,
       CASE WHEN c.NaturalKey IS NULL THEN 'Unknown' ELSE c.CustomerName END AS CustomerName,
       CASE WHEN c.NaturalKey IS NULL THEN 'Unknown' ELSE c.Region END AS Region,
       CASE WHEN c.NaturalKey IS NULL THEN 'Unknown' ELSE c.Segment END AS Segment,
       CASE WHEN p.NaturalKey IS NULL THEN 'Unknown' ELSE p.Name END AS ProductName,
       f.OrderDate, f.TotalAmount
FROM fact f
LEFT JOIN (SELECT * FROM dim_customer WHERE IsCurrent AND NaturalKey <> '-1') c
       ON f.CustomerNaturalKey = c.NaturalKey
LEFT JOIN (SELECT * FROM dim_product WHERE IsCurrent AND NaturalKey <> '-1') p
       ON f.ProductSKU = p.NaturalKey
