-- Ordered versus received quantity per vendor over the newest state of each PO line.
WITH d AS (SELECT DISTINCT * FROM po_lines),
n AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY po_number, po_line
      ORDER BY modified_at DESC NULLS LAST, status DESC NULLS LAST, vendor_id DESC NULLS LAST,
      product_sku DESC NULLS LAST, po_date DESC NULLS LAST, quantity_ordered DESC NULLS LAST,
      quantity_received DESC NULLS LAST, unit_cost DESC NULLS LAST,
      currency_code DESC NULLS LAST, landed_at DESC NULLS LAST) AS rn
    FROM d) WHERE rn = 1)
SELECT vendor_id, count(*) AS po_lines, CAST(sum(quantity_ordered) AS DECIMAL(38,4)) AS ordered,
       CAST(sum(quantity_received) AS DECIMAL(38,4)) AS received,
       CASE WHEN sum(quantity_ordered) <> 0
            THEN CAST(sum(quantity_received) AS DOUBLE) / CAST(sum(quantity_ordered) AS DOUBLE) END
         AS receipt_rate
FROM n WHERE vendor_id IS NOT NULL GROUP BY vendor_id
