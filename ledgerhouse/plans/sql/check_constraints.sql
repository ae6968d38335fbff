-- Rule tags per row; a rule whose test is null passes.
SELECT 'sage_orders' AS table_name, OrderID AS row_key, LastModified AS row_cursor,
       list_sort(list_filter([CASE WHEN NOT (TotalAmount >= 0) THEN 'nonneg_total' END,
                              CASE WHEN NOT (Status IN ('Draft', 'Submitted', 'Confirmed', 'Shipped',
                                                        'Invoiced', 'Closed', 'Active'))
                                   THEN 'status_known' END], lambda x: x IS NOT NULL)) AS failed_rules
FROM sage_orders
UNION ALL
SELECT 'stock_readings', inventory_id, updated_at,
       list_filter([CASE WHEN NOT (quantity_on_hand >= 0 AND quantity_reserved >= 0
                                   AND quantity_available >= 0) THEN 'nonneg_qty' END],
                   lambda x: x IS NOT NULL)
FROM stock_readings
UNION ALL
SELECT 'po_lines', po_number, modified_at,
       list_filter([CASE WHEN NOT (quantity_received <= quantity_ordered) THEN 'over_receipt' END],
                   lambda x: x IS NOT NULL)
FROM po_lines
