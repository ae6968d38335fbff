-- Latest stock per SKU and warehouse below the current product reorder point.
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
         valid_from, valid_to, is_current FROM spv),
snap AS (
  SELECT * FROM (
    SELECT *, CAST(last_updated AS DATE) AS snapshot_date,
           row_number() OVER (PARTITION BY product_sku, warehouse_code, CAST(last_updated AS DATE)
             ORDER BY last_updated DESC, updated_at DESC, inventory_id DESC) AS rn
    FROM stock_readings WHERE product_sku IS NOT NULL AND warehouse_code IS NOT NULL) WHERE rn = 1),
latest AS (
  SELECT * FROM snap s WHERE snapshot_date = (SELECT max(snapshot_date) FROM snap t
    WHERE t.product_sku = s.product_sku AND t.warehouse_code = s.warehouse_code))
SELECT l.product_sku, l.warehouse_code, l.snapshot_date, l.quantity_available, p.reorder_point
FROM latest l JOIN silver_products p ON p.natural_key = l.product_sku AND p.is_current
WHERE l.quantity_available < p.reorder_point
