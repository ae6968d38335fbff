-- Orders per status at every month's end, each month rebuilt from all changes before it.
WITH changes AS (
  SELECT 0 AS prio, 'sage' AS source_system, OrderID AS order_number, LastModified AS changed_at, landed_at,
         CustomerID AS customer, CAST(OrderDate AS DATE) AS order_date, CAST(ShipDate AS DATE) AS ship_date,
         TotalAmount AS amount, Status AS status FROM sage_orders
  UNION ALL
  SELECT 1, 'sap', VBELN, MODIFIED_TS, landed_at, KUNNR, CAST(AUDAT AS DATE), NULL, NETWR, STATU FROM sap_orders),
months AS (SELECT DISTINCT date_trunc('month', changed_at) AS month FROM changes),
states AS (
  SELECT m.month, c.*, row_number() OVER (PARTITION BY m.month, order_number ORDER BY prio, changed_at DESC, landed_at DESC,
    customer DESC NULLS LAST, order_date DESC NULLS LAST, ship_date DESC NULLS LAST, amount DESC NULLS LAST,
    status DESC NULLS LAST) AS nth
  FROM months m JOIN changes c ON c.changed_at < m.month + INTERVAL 1 MONTH WHERE order_number IS NOT NULL)
SELECT CAST(month AS DATE) AS month, source_system, upper(trim(status)) AS order_status, count(*) AS order_count,
       coalesce(sum(amount), 0) AS total_amount
FROM states WHERE nth = 1 GROUP BY ALL
