-- Newest change per order among changes in the 30 days before the last change.
WITH w AS (
  SELECT * FROM sage_orders
  WHERE OrderID IS NOT NULL
    AND LastModified BETWEEN (SELECT max(LastModified) FROM sage_orders) - INTERVAL 30 DAY
                         AND (SELECT max(LastModified) FROM sage_orders))
SELECT OrderID, LastModified, Status, TotalAmount FROM (
  SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY LastModified DESC, CustomerID DESC NULLS LAST,
           OrderDate DESC NULLS LAST, TotalAmount DESC NULLS LAST, Status DESC NULLS LAST,
           ShipDate DESC NULLS LAST, WarehouseCode DESC NULLS LAST, IsDeleted DESC NULLS LAST,
           landed_at DESC NULLS LAST) AS rn
  FROM w) WHERE rn = 1
