-- Stock value per warehouse on each SKU's latest snapshot date.
WITH snap AS (
  SELECT * FROM (
    SELECT *, CAST(last_updated AS DATE) AS snapshot_date,
           row_number() OVER (PARTITION BY product_sku, warehouse_code, CAST(last_updated AS DATE)
             ORDER BY last_updated DESC, updated_at DESC, inventory_id DESC) AS rn
    FROM stock_readings WHERE product_sku IS NOT NULL AND warehouse_code IS NOT NULL) WHERE rn = 1),
latest AS (
  SELECT * FROM snap s WHERE snapshot_date = (SELECT max(snapshot_date) FROM snap t
    WHERE t.product_sku = s.product_sku AND t.warehouse_code = s.warehouse_code))
SELECT warehouse_code, count(*) AS sku_count, CAST(sum(quantity_on_hand) AS DECIMAL(38,4)) AS on_hand,
       CAST(sum(quantity_on_hand * unit_cost) AS DECIMAL(38,4)) AS value
FROM latest GROUP BY warehouse_code
