-- Daily stock snapshot: the latest reading per SKU, warehouse and day.
SELECT product_sku || '_' || warehouse_code AS natural_key, product_sku, warehouse_code,
       snapshot_date, inventory_id, quantity_on_hand, quantity_reserved, quantity_available, unit_cost
FROM (
  SELECT *, CAST(last_updated AS DATE) AS snapshot_date,
         row_number() OVER (PARTITION BY product_sku, warehouse_code, CAST(last_updated AS DATE)
           ORDER BY last_updated DESC, updated_at DESC, inventory_id DESC) AS rn
  FROM stock_readings
  WHERE product_sku IS NOT NULL AND warehouse_code IS NOT NULL)
WHERE rn = 1
