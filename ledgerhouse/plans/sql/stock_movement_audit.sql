-- Stock of each product at both ends of a month, looked up in the readings before them.
WITH readings AS (
  SELECT upper(trim(product_sku)) AS sku, upper(trim(warehouse_code)) AS site, * FROM stock_readings
  WHERE product_sku IS NOT NULL AND warehouse_code IS NOT NULL),
shipped AS (
  SELECT upper(trim(product_sku)) AS sku, date_trunc('month', ship_date) AS month, sum(quantity_shipped) AS q FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_number, line_number ORDER BY modified_at DESC) AS nth FROM shipments)
  WHERE nth = 1 AND product_sku IS NOT NULL GROUP BY ALL),
line_skus AS (
  SELECT po_number, po_line, upper(trim(product_sku)) AS sku FROM (
    SELECT *, row_number() OVER (PARTITION BY po_number, po_line ORDER BY modified_at DESC, status DESC NULLS LAST,
      vendor_id DESC NULLS LAST, product_sku DESC NULLS LAST) AS nth FROM po_lines) WHERE nth = 1),
line_months AS (SELECT DISTINCT po_number, po_line, date_trunc('month', modified_at) AS month FROM po_lines),
growth AS (
  SELECT m.*, coalesce((SELECT max_by(quantity_received, (modified_at, quantity_received)) FROM po_lines p
      WHERE p.po_number = m.po_number AND p.po_line = m.po_line AND quantity_received IS NOT NULL
        AND modified_at < m.month + INTERVAL 1 MONTH), 0)
    - coalesce((SELECT max_by(quantity_received, (modified_at, quantity_received)) FROM po_lines p
      WHERE p.po_number = m.po_number AND p.po_line = m.po_line AND quantity_received IS NOT NULL
        AND modified_at < m.month), 0) AS q
  FROM line_months m),
received AS (
  SELECT sku, month, sum(q) AS q FROM growth JOIN line_skus USING (po_number, po_line) WHERE sku IS NOT NULL GROUP BY ALL),
months AS (
  SELECT sku, date_trunc('month', last_updated) AS month FROM readings UNION SELECT sku, month FROM shipped
  UNION SELECT sku, month FROM received WHERE q <> 0),
ends AS (SELECT sku, month AS moment FROM months UNION SELECT sku, month + INTERVAL 1 MONTH FROM months),
stock AS (
  SELECT sku, moment, sum(coalesce(quantity_on_hand, 0)) AS q FROM (
    SELECT e.sku, e.moment, r.quantity_on_hand, row_number() OVER (PARTITION BY e.sku, e.moment, r.site
      ORDER BY r.last_updated DESC, r.updated_at DESC, r.inventory_id DESC, r.quantity_on_hand DESC NULLS LAST) AS nth
    FROM ends e JOIN readings r ON r.sku = e.sku AND r.last_updated < e.moment) WHERE nth = 1 GROUP BY ALL)
SELECT m.sku AS product_sku, CAST(m.month AS DATE) AS month, coalesce(o.q, 0) AS opening_quantity,
       coalesce(r.q, 0) AS received_quantity, coalesce(s.q, 0) AS shipped_quantity, coalesce(c.q, 0) AS closing_quantity,
       coalesce(c.q, 0) - coalesce(o.q, 0) - coalesce(r.q, 0) + coalesce(s.q, 0) AS unexplained_quantity
FROM months m LEFT JOIN stock o ON o.sku = m.sku AND o.moment = m.month
LEFT JOIN stock c ON c.sku = m.sku AND c.moment = m.month + INTERVAL 1 MONTH
LEFT JOIN received r ON r.sku = m.sku AND r.month = m.month LEFT JOIN shipped s ON s.sku = m.sku AND s.month = m.month
