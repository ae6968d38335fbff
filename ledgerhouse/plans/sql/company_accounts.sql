-- One account per company; customers with equal names are one company.
WITH orders AS (
  WITH sage AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY LastModified DESC NULLS LAST,
        landed_at DESC NULLS LAST, CustomerID DESC NULLS LAST, OrderDate DESC NULLS LAST,
        TotalAmount DESC NULLS LAST, Status DESC NULLS LAST, ShipDate DESC NULLS LAST,
        WarehouseCode DESC NULLS LAST, IsDeleted DESC NULLS LAST) AS rn
      FROM sage_orders WHERE OrderID IS NOT NULL) WHERE rn = 1),
  sap AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY VBELN ORDER BY MODIFIED_TS DESC NULLS LAST,
        landed_at DESC NULLS LAST, KUNNR DESC NULLS LAST, AUDAT DESC NULLS LAST, NETWR DESC NULLS LAST,
        WKURS DESC NULLS LAST, WAERS DESC NULLS LAST, BSTNK DESC NULLS LAST, STATU DESC NULLS LAST,
        LOEKZ DESC NULLS LAST) AS rn
      FROM sap_orders WHERE VBELN IS NOT NULL) WHERE rn = 1),
  unioned AS (
    SELECT 'sage' AS source_system, OrderID AS order_number, CustomerID AS customer_natural_key,
           CAST(OrderDate AS DATE) AS order_date, CAST(ShipDate AS DATE) AS ship_date,
           TotalAmount AS total_amount, Status AS order_status, Status AS source_status,
           WarehouseCode AS warehouse_code, CAST(NULL AS VARCHAR) AS currency_code, 0 AS prio
    FROM sage
    UNION ALL
    SELECT 'sap', VBELN, KUNNR, CAST(AUDAT AS DATE), CAST(NULL AS DATE), NETWR, STATU, STATU,
           CAST(NULL AS VARCHAR), WAERS, 1
    FROM sap),
  best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY prio) AS rn
                   FROM unioned) WHERE rn = 1)
  SELECT order_number AS natural_key, source_system, order_number AS source_id, order_number,
         customer_natural_key, order_date, ship_date, total_amount, order_status, source_status,
         warehouse_code, currency_code,
         CAST(CASE WHEN customer_natural_key IS NULL THEN 50 ELSE 100 END AS DECIMAL(5,2))
           AS data_quality_score
  FROM best),
invoices AS (
  WITH orders AS (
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
  FROM best b LEFT JOIN orders o ON b.order_natural_key = o.order_number),
rates AS (
  SELECT upper(WAERS) AS code, try_cast(replace(trim(WKURS), ',', '.') AS DECIMAL(18,8)) AS rate, AUDAT, MODIFIED_TS
  FROM sap_orders WHERE trim(WAERS) <> '' AND trim(WKURS) <> ''),
priced AS (
  SELECT o.*, CASE WHEN coalesce(upper(currency_code), 'USD') = 'USD' THEN CAST(1 AS DECIMAL(18,8)) ELSE (
    SELECT r.rate FROM rates r WHERE r.rate IS NOT NULL AND r.code = upper(o.currency_code) AND CAST(r.AUDAT AS DATE) <= o.order_date
    ORDER BY r.AUDAT DESC, r.MODIFIED_TS DESC NULLS LAST, r.rate DESC LIMIT 1) END AS usd_rate
  FROM orders o),
customers AS (
  SELECT source_system, id, min(partner_name) AS name FROM (
    SELECT *, trim(partner_id) AS id, rank() OVER (PARTITION BY source_system, trim(partner_id) ORDER BY modified_at DESC) AS nth
    FROM partner_feed WHERE partner_role = 'customer')
  WHERE nth = 1 GROUP BY source_system, id),
grouped AS (
  SELECT *, CASE WHEN trim(coalesce(name, '')) = '' THEN source_system || ':' || id
                 ELSE 'name ' || regexp_replace(lower(trim(name)), '\s+', ' ', 'g') END AS company
  FROM customers),
members AS (
  SELECT source_system, id, first_value(source_system || ':' || id) OVER (
    PARTITION BY company ORDER BY CASE source_system WHEN 'sage' THEN 0 WHEN 'sap' THEN 1 ELSE 2 END, id) AS company_id
  FROM grouped),
sold AS (
  SELECT m.company_id, p.order_number, p.order_date, round(CAST(p.total_amount AS DECIMAL(24,4)) * CAST(p.usd_rate AS DECIMAL(14,8)), 4) AS value
  FROM priced p LEFT JOIN members m ON m.source_system = p.source_system AND m.id = trim(p.customer_natural_key)),
due AS (
  SELECT s.company_id, i.outstanding_amount AS amount
  FROM invoices i LEFT JOIN sold s ON s.order_number = i.order_natural_key WHERE i.payment_status = 'Outstanding'),
ids AS (SELECT company_id FROM members UNION SELECT company_id FROM sold UNION SELECT company_id FROM due)
SELECT company_id, (SELECT count(*) FROM members m WHERE m.company_id = ids.company_id) AS partner_count,
       (SELECT count(*) FROM sold s WHERE s.company_id IS NOT DISTINCT FROM ids.company_id) AS order_count,
       (SELECT max(order_date) FROM sold s WHERE s.company_id IS NOT DISTINCT FROM ids.company_id) AS last_order_date,
       coalesce((SELECT sum(value) FROM sold s WHERE s.company_id IS NOT DISTINCT FROM ids.company_id), 0) AS order_value_usd,
       coalesce((SELECT sum(amount) FROM due d WHERE d.company_id IS NOT DISTINCT FROM ids.company_id), 0) AS outstanding
FROM ids
