-- Open Sage receivables per customer.
WITH invoices_s AS (WITH orders AS (
  SELECT order_number, customer_natural_key FROM (
    SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY prio) AS rn FROM (
      SELECT OrderID AS order_number, CustomerID AS customer_natural_key, 0 AS prio FROM (
        SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY LastModified DESC NULLS LAST,
          landed_at DESC NULLS LAST, CustomerID DESC NULLS LAST, OrderDate DESC NULLS LAST,
          TotalAmount DESC NULLS LAST, Status DESC NULLS LAST, ShipDate DESC NULLS LAST,
          WarehouseCode DESC NULLS LAST, IsDeleted DESC NULLS LAST) AS r
        FROM sage_orders WHERE OrderID IS NOT NULL) WHERE r = 1
      UNION ALL
      SELECT VBELN, KUNNR, 1 FROM (
        SELECT *, row_number() OVER (PARTITION BY VBELN ORDER BY MODIFIED_TS DESC NULLS LAST,
          landed_at DESC NULLS LAST, KUNNR DESC NULLS LAST, AUDAT DESC NULLS LAST,
          NETWR DESC NULLS LAST, WKURS DESC NULLS LAST, WAERS DESC NULLS LAST,
          BSTNK DESC NULLS LAST, STATU DESC NULLS LAST, LOEKZ DESC NULLS LAST) AS r
        FROM sap_orders WHERE VBELN IS NOT NULL) WHERE r = 1)) WHERE rn = 1),
sage AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY InvoiceID ORDER BY LastModified DESC NULLS LAST,
      landed_at DESC NULLS LAST, OrderID DESC NULLS LAST, InvoiceDate DESC NULLS LAST,
      InvoiceAmount DESC NULLS LAST, TaxAmount DESC NULLS LAST, PaidAmount DESC NULLS LAST,
      PaymentDate DESC NULLS LAST) AS rn
    FROM sage_invoices WHERE InvoiceID IS NOT NULL) WHERE rn = 1),
sap AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY INVNUM ORDER BY MODIFIED_TS DESC NULLS LAST,
      landed_at DESC NULLS LAST, VBELN DESC NULLS LAST, FKDAT DESC NULLS LAST,
      NETWR DESC NULLS LAST, MWSBK DESC NULLS LAST, KUNRG DESC NULLS LAST,
      WAERS DESC NULLS LAST) AS rn
    FROM sap_invoices WHERE INVNUM IS NOT NULL) WHERE rn = 1),
unioned AS (
  SELECT 'sage' AS source_system, InvoiceID AS invoice_number, OrderID AS order_natural_key,
         CAST(InvoiceDate AS DATE) AS invoice_date, InvoiceAmount AS invoice_amount,
         TaxAmount AS tax_amount, PaidAmount AS paid_amount, CAST(NULL AS VARCHAR) AS currency_code,
         0 AS prio FROM sage
  UNION ALL
  SELECT 'sap', INVNUM, VBELN, CAST(FKDAT AS DATE), NETWR, MWSBK, CAST(NULL AS DECIMAL(18,4)),
         WAERS, 1 FROM sap),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_number ORDER BY prio) AS rn
                 FROM unioned) WHERE rn = 1)
SELECT b.invoice_number, b.source_system, b.order_natural_key, b.invoice_date, b.invoice_amount,
       b.tax_amount, b.paid_amount,
       CASE WHEN b.source_system = 'sage'
            THEN CAST(b.invoice_amount - coalesce(b.paid_amount, 0) AS DECIMAL(18,4)) END
         AS outstanding_amount,
       CASE WHEN b.source_system = 'sage'
            THEN CASE WHEN b.paid_amount >= b.invoice_amount THEN 'Paid' ELSE 'Outstanding' END END
         AS payment_status,
       b.currency_code, o.customer_natural_key, CAST(100 AS DECIMAL(5,2)) AS data_quality_score
FROM best b LEFT JOIN orders o ON b.order_natural_key = o.order_number
)
SELECT customer_natural_key, count(*) AS open_invoices,
       CAST(sum(outstanding_amount) AS DECIMAL(38,4)) AS outstanding, min(invoice_date) AS oldest_invoice_date
FROM invoices_s WHERE source_system = 'sage' AND payment_status = 'Outstanding'
GROUP BY customer_natural_key
