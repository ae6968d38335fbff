-- Child rows whose non-null reference matches no parent (exact text).
WITH orders AS (SELECT 'sage' AS src, OrderID AS ono FROM sage_orders
                UNION SELECT 'sap', VBELN FROM sap_orders)
SELECT 'order_lines.order_id' AS relation, order_id AS child_key FROM order_lines l
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.src = l.source_system AND o.ono = l.order_id)
UNION ALL
SELECT 'sage_invoices.OrderID', OrderID FROM sage_invoices i
WHERE OrderID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sage_orders o WHERE o.OrderID = i.OrderID)
UNION ALL
SELECT 'shipments.order_id', order_id FROM shipments s
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.src = s.source_system AND o.ono = s.order_id)
UNION ALL
SELECT 'shipments.warehouse_code', warehouse_code FROM shipments s
WHERE warehouse_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sites t WHERE t.warehouse_code = s.warehouse_code)
