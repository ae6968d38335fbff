-- Unknown statuses and illegal steps in order and PO status histories.
WITH hist AS (
  SELECT DISTINCT 'order_to_cash' AS workflow, OrderID AS document_key, LastModified AS changed_at,
         Status AS to_status FROM sage_orders WHERE OrderID IS NOT NULL
  UNION
  SELECT DISTINCT 'procurement', po_number || ':' || CAST(po_line AS VARCHAR), modified_at, status
  FROM po_lines WHERE po_number IS NOT NULL AND po_line IS NOT NULL),
steps AS (
  SELECT *, lag(to_status) OVER w AS from_status, row_number() OVER w AS rn
  FROM hist WINDOW w AS (PARTITION BY workflow, document_key ORDER BY changed_at, to_status NULLS FIRST)),
edges AS (
  SELECT * FROM (VALUES
    ('order_to_cash', 'Draft', 'Submitted'), ('order_to_cash', 'Submitted', 'Confirmed'),
    ('order_to_cash', 'Confirmed', 'Shipped'), ('order_to_cash', 'Shipped', 'Invoiced'),
    ('order_to_cash', 'Invoiced', 'Closed'),
    ('procurement', 'Draft', 'Submitted'), ('procurement', 'Submitted', 'Approved'),
    ('procurement', 'Approved', 'Received'), ('procurement', 'Received', 'Closed')) t(wf, a, b)),
states AS (SELECT DISTINCT wf, a AS s FROM edges UNION SELECT DISTINCT wf, b FROM edges)
SELECT s.workflow, s.document_key, s.changed_at, s.from_status, s.to_status,
       CASE WHEN NOT EXISTS (SELECT 1 FROM states x WHERE x.wf = s.workflow AND x.s = s.to_status)
              OR NOT EXISTS (SELECT 1 FROM states x WHERE x.wf = s.workflow AND x.s = s.from_status)
            THEN 'unknown_status' ELSE 'illegal_step' END AS issue
FROM steps s
WHERE s.rn > 1 AND s.from_status IS DISTINCT FROM s.to_status
  AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.wf = s.workflow AND e.a = s.from_status AND e.b = s.to_status)
