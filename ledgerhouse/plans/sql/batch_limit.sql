-- The oldest 10,000 Sage changes plus every row tied with the last cursor taken.
WITH ranked AS (
  SELECT OrderID, LastModified,
         row_number() OVER (ORDER BY LastModified, OrderID NULLS LAST) AS rn
  FROM sage_orders WHERE LastModified IS NOT NULL),
cutoff AS (SELECT max(LastModified) AS c FROM ranked WHERE rn <= 10000)
SELECT OrderID, LastModified FROM ranked, cutoff WHERE LastModified <= cutoff.c
