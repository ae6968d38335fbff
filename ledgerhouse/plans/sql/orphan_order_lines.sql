-- Conformed order lines whose order is not a silver order of the same source.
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
WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.source_system = n.source_system
                                       AND o.order_number = n.order_id)
