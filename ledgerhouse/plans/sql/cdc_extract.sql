-- Sage order changes in the 2024 extract window (exclusive lower, inclusive upper bound).
SELECT OrderID, CustomerID, TotalAmount, Status, LastModified
FROM sage_orders
WHERE LastModified > TIMESTAMP '2024-01-01 00:00:00'
  AND LastModified <= TIMESTAMP '2024-12-31 23:59:59.999999'
