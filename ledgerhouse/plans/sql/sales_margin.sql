-- Monthly margin per category at the cost and exchange rate of each order's date.
WITH orders AS (
  WITH sage AS (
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
  FROM best),
lines AS (
  WITH d AS (SELECT DISTINCT * FROM order_lines),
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
                                         AND o.order_number = n.order_id)),
products AS (
  WITH prod_rows AS (SELECT source_system, product_code, product_name, category, subcategory, unit_of_measure, standard_cost, list_price, supplier_id, reorder_point, modified_at, is_deleted, (CASE source_system WHEN 'sage' THEN 0 WHEN 'sap' THEN 1 ELSE 2 END) AS _prio FROM product_feed),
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
           valid_from, valid_to, is_current FROM spv)
  SELECT * FROM silver_products),
rates AS (
  SELECT upper(WAERS) AS code, try_cast(replace(trim(WKURS), ',', '.') AS DECIMAL(18,8)) AS rate, AUDAT, MODIFIED_TS
  FROM sap_orders WHERE trim(WAERS) <> '' AND trim(WKURS) <> ''),
priced AS (
  SELECT o.*, CASE WHEN coalesce(upper(currency_code), 'USD') = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE (
    SELECT r.rate FROM rates r WHERE r.rate IS NOT NULL AND r.code = upper(o.currency_code) AND CAST(r.AUDAT AS DATE) <= o.order_date
    ORDER BY r.AUDAT DESC, r.MODIFIED_TS DESC NULLS LAST, r.rate DESC LIMIT 1) END AS usd_rate
  FROM orders o),
sold AS (
  SELECT date_trunc('month', p.order_date) AS order_month, v.category, round(CAST(l.line_net AS DECIMAL(24,4)) * CAST(p.usd_rate AS DECIMAL(14,8)), 4) AS revenue,
         round(CAST(l.quantity AS DECIMAL(19,4)) * CAST(v.standard_cost AS DECIMAL(19,4)), 4) AS cost
  FROM lines l JOIN priced p ON l.source_system = p.source_system AND l.order_id = p.order_number
  LEFT JOIN products v ON v.natural_key = l.product_sku AND v.valid_from <= p.order_date AND p.order_date < v.valid_to
  WHERE p.order_date IS NOT NULL)
SELECT CAST(order_month AS DATE) AS order_month, category, count(*) AS line_count,
       count(*) FILTER (revenue IS NULL OR cost IS NULL) AS uncosted_count,
       coalesce(sum(revenue) FILTER (cost IS NOT NULL), 0) AS revenue_usd,
       coalesce(sum(cost) FILTER (revenue IS NOT NULL), 0) AS cost_usd,
       coalesce(sum(revenue - cost), 0) AS margin_usd
FROM sold GROUP BY ALL
