-- Procurement screen: PO lines with current vendor and product names.
WITH po_s AS (WITH d AS (SELECT DISTINCT * FROM po_lines),
n AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY po_number, po_line
      ORDER BY modified_at DESC NULLS LAST, status DESC NULLS LAST, vendor_id DESC NULLS LAST,
      product_sku DESC NULLS LAST, po_date DESC NULLS LAST, quantity_ordered DESC NULLS LAST,
      quantity_received DESC NULLS LAST, unit_cost DESC NULLS LAST,
      currency_code DESC NULLS LAST, landed_at DESC NULLS LAST) AS rn
    FROM d) WHERE rn = 1)
SELECT po_number, po_line, vendor_id, product_sku, CAST(po_date AS DATE) AS po_date,
       quantity_ordered, quantity_received, unit_cost, currency_code, status,
       CAST(CASE WHEN vendor_id IS NULL THEN 50 ELSE 100 END AS DECIMAL(5,2)) AS data_quality_score
FROM n
),
vend_rows AS (SELECT source_system, partner_id, partner_name, partner_type, category, payment_terms, contact_name, phone, email, modified_at, is_deleted, (CASE source_system WHEN 'sage' THEN 0 WHEN 'sap' THEN 1 ELSE 2 END) AS _prio FROM partner_feed WHERE partner_role = 'vendor'),
svv_m AS (
  SELECT *, coalesce(is_deleted, false) AS _del, lag(coalesce(is_deleted, false)) OVER w AS _prev_del, ((lag(partner_name) OVER w IS DISTINCT FROM partner_name) OR (lag(payment_terms) OVER w IS DISTINCT FROM payment_terms)) AS _chg
  FROM vend_rows WINDOW w AS (PARTITION BY partner_id ORDER BY modified_at ASC NULLS FIRST, _prio ASC NULLS FIRST, source_system ASC NULLS FIRST, partner_name ASC NULLS FIRST, partner_type ASC NULLS FIRST, category ASC NULLS FIRST, payment_terms ASC NULLS FIRST, contact_name ASC NULLS FIRST, phone ASC NULLS FIRST, email ASC NULLS FIRST, is_deleted ASC NULLS FIRST)),
svv_f AS (
  SELECT *, (NOT _del AND (_prev_del IS NULL OR _prev_del OR _chg)) AS _opens,
            (_del AND _prev_del IS NOT NULL AND NOT _prev_del) AS _closes
  FROM svv_m),
svv_b AS (
  SELECT *, lead(modified_at) OVER w AS _nxt,
         sum(CASE WHEN _opens THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _vn
  FROM svv_f WHERE _opens OR _closes WINDOW w AS (PARTITION BY partner_id ORDER BY modified_at ASC NULLS FIRST, _prio ASC NULLS FIRST, source_system ASC NULLS FIRST, partner_name ASC NULLS FIRST, partner_type ASC NULLS FIRST, category ASC NULLS FIRST, payment_terms ASC NULLS FIRST, contact_name ASC NULLS FIRST, phone ASC NULLS FIRST, email ASC NULLS FIRST, is_deleted ASC NULLS FIRST)),
svv AS (
  SELECT *, CAST(_vn AS INTEGER) AS version_number,
         CASE WHEN _vn = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE CAST(modified_at AS TIMESTAMP) END AS valid_from,
         coalesce(CAST(_nxt AS TIMESTAMP), TIMESTAMP '9999-12-31 23:59:59.999999') AS valid_to, _nxt IS NULL AS is_current
  FROM svv_b WHERE _opens),
silver_vendors AS (
  SELECT partner_id AS natural_key, version_number, source_system, partner_name AS vendor_name,
         partner_type AS vendor_type, category, payment_terms, contact_name,
         phone AS contact_phone, email AS contact_email, valid_from, valid_to, is_current FROM svv),
dim_vendor_in AS (
  SELECT natural_key AS NaturalKey, valid_from AS _from, version_number AS _sv,
         0 AS _o1, vendor_name AS VendorName, category AS Category, payment_terms AS PaymentTerms FROM silver_vendors),
dim_vendor_v_m AS (
  SELECT *, false AS _del, lag(false) OVER w AS _prev_del, ((lag(VendorName) OVER w IS DISTINCT FROM VendorName) OR (lag(PaymentTerms) OVER w IS DISTINCT FROM PaymentTerms)) AS _chg
  FROM dim_vendor_in WINDOW w AS (PARTITION BY NaturalKey ORDER BY _from ASC NULLS FIRST, _sv ASC NULLS FIRST)),
dim_vendor_v_f AS (
  SELECT *, (NOT _del AND (_prev_del IS NULL OR _prev_del OR _chg)) AS _opens,
            (_del AND _prev_del IS NOT NULL AND NOT _prev_del) AS _closes
  FROM dim_vendor_v_m),
dim_vendor_v_b AS (
  SELECT *, lead(_from) OVER w AS _nxt,
         sum(CASE WHEN _opens THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _vn
  FROM dim_vendor_v_f WHERE _opens OR _closes WINDOW w AS (PARTITION BY NaturalKey ORDER BY _from ASC NULLS FIRST, _sv ASC NULLS FIRST)),
dim_vendor_v AS (
  SELECT *, CAST(_vn AS INTEGER) AS version_number,
         CASE WHEN _vn = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE CAST(_from AS TIMESTAMP) END AS valid_from,
         coalesce(CAST(_nxt AS TIMESTAMP), TIMESTAMP '9999-12-31 23:59:59.999999') AS valid_to, _nxt IS NULL AS is_current
  FROM dim_vendor_v_b WHERE _opens),
dim_vendor AS (
  SELECT NaturalKey, version_number AS VersionNumber, VendorName, Category, PaymentTerms,
         is_current AS IsCurrent, valid_from AS ValidFrom, valid_to AS ValidTo FROM dim_vendor_v
  UNION ALL
  SELECT '-1', 1, 'Unknown' AS VendorName, CAST(NULL AS VARCHAR) AS Category, CAST(NULL AS VARCHAR) AS PaymentTerms, true, TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '9999-12-31 23:59:59.999999'),
prod_rows AS (SELECT source_system, product_code, product_name, category, subcategory, unit_of_measure, standard_cost, list_price, supplier_id, reorder_point, modified_at, is_deleted, (CASE source_system WHEN 'sage' THEN 0 WHEN 'sap' THEN 1 ELSE 2 END) AS _prio FROM product_feed),
spv_m AS (
  SELECT *, coalesce(is_deleted, false) AS _del, lag(coalesce(is_deleted, false)) OVER w AS _prev_del, ((lag(standard_cost) OVER w IS DISTINCT FROM standard_cost) OR (lag(list_price) OVER w IS DISTINCT FROM list_price)) AS _chg
  FROM prod_rows WINDOW w AS (PARTITION BY product_code ORDER BY modified_at ASC NULLS FIRST, _prio ASC NULLS FIRST, source_system ASC NULLS FIRST, product_name ASC NULLS FIRST, category ASC NULLS FIRST, subcategory ASC NULLS FIRST, unit_of_measure ASC NULLS FIRST, standard_cost ASC NULLS FIRST, list_price ASC NULLS FIRST, supplier_id ASC NULLS FIRST, reorder_point ASC NULLS FIRST, is_deleted ASC NULLS FIRST)),
spv_f AS (
  SELECT *, (NOT _del AND (_prev_del IS NULL OR _prev_del OR _chg)) AS _opens,
            (_del AND _prev_del IS NOT NULL AND NOT _prev_del) AS _closes
  FROM spv_m),
spv_b AS (
  SELECT *, lead(modified_at) OVER w AS _nxt,
         sum(CASE WHEN _opens THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _vn
  FROM spv_f WHERE _opens OR _closes WINDOW w AS (PARTITION BY product_code ORDER BY modified_at ASC NULLS FIRST, _prio ASC NULLS FIRST, source_system ASC NULLS FIRST, product_name ASC NULLS FIRST, category ASC NULLS FIRST, subcategory ASC NULLS FIRST, unit_of_measure ASC NULLS FIRST, standard_cost ASC NULLS FIRST, list_price ASC NULLS FIRST, supplier_id ASC NULLS FIRST, reorder_point ASC NULLS FIRST, is_deleted ASC NULLS FIRST)),
spv AS (
  SELECT *, CAST(_vn AS INTEGER) AS version_number,
         CASE WHEN _vn = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE CAST(modified_at AS TIMESTAMP) END AS valid_from,
         coalesce(CAST(_nxt AS TIMESTAMP), TIMESTAMP '9999-12-31 23:59:59.999999') AS valid_to, _nxt IS NULL AS is_current
  FROM spv_b WHERE _opens),
silver_products AS (
  SELECT product_code AS natural_key, version_number, source_system, product_name, category,
         subcategory, unit_of_measure, standard_cost, list_price, supplier_id, reorder_point,
         valid_from, valid_to, is_current FROM spv),
dim_product_in AS (
  SELECT natural_key AS NaturalKey, valid_from AS _from, version_number AS _sv,
         0 AS _o1, product_name AS Name, category AS Category, subcategory AS Subcategory, unit_of_measure AS UnitOfMeasure, standard_cost AS StandardCost, supplier_id AS SupplierID FROM silver_products),
dim_product_v_m AS (
  SELECT *, false AS _del, lag(false) OVER w AS _prev_del, ((lag(Name) OVER w IS DISTINCT FROM Name) OR (lag(StandardCost) OVER w IS DISTINCT FROM StandardCost) OR (lag(Category) OVER w IS DISTINCT FROM Category)) AS _chg
  FROM dim_product_in WINDOW w AS (PARTITION BY NaturalKey ORDER BY _from ASC NULLS FIRST, _sv ASC NULLS FIRST)),
dim_product_v_f AS (
  SELECT *, (NOT _del AND (_prev_del IS NULL OR _prev_del OR _chg)) AS _opens,
            (_del AND _prev_del IS NOT NULL AND NOT _prev_del) AS _closes
  FROM dim_product_v_m),
dim_product_v_b AS (
  SELECT *, lead(_from) OVER w AS _nxt,
         sum(CASE WHEN _opens THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _vn
  FROM dim_product_v_f WHERE _opens OR _closes WINDOW w AS (PARTITION BY NaturalKey ORDER BY _from ASC NULLS FIRST, _sv ASC NULLS FIRST)),
dim_product_v AS (
  SELECT *, CAST(_vn AS INTEGER) AS version_number,
         CASE WHEN _vn = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE CAST(_from AS TIMESTAMP) END AS valid_from,
         coalesce(CAST(_nxt AS TIMESTAMP), TIMESTAMP '9999-12-31 23:59:59.999999') AS valid_to, _nxt IS NULL AS is_current
  FROM dim_product_v_b WHERE _opens),
dim_product AS (
  SELECT NaturalKey, version_number AS VersionNumber, Name, Category, Subcategory, UnitOfMeasure, StandardCost, SupplierID,
         is_current AS IsCurrent, valid_from AS ValidFrom, valid_to AS ValidTo FROM dim_product_v
  UNION ALL
  SELECT '-1', 1, 'Unknown' AS Name, 'Unknown' AS Category, CAST(NULL AS VARCHAR) AS Subcategory, CAST(NULL AS VARCHAR) AS UnitOfMeasure, CAST(NULL AS DECIMAL(18,4)) AS StandardCost, CAST(NULL AS VARCHAR) AS SupplierID, true, TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '9999-12-31 23:59:59.999999')
SELECT p.po_number AS PONumber, p.po_line AS POLineNumber, p.po_date AS PODate,
       CASE WHEN v.NaturalKey IS NULL THEN 'Unknown' ELSE v.VendorName END AS VendorName,
       CASE WHEN d.NaturalKey IS NULL THEN 'Unknown' ELSE d.Name END AS ProductName,
       p.quantity_received AS QuantityReceived,
       CAST(p.quantity_ordered * p.unit_cost AS DECIMAL(18,4)) AS TotalAmount, p.status AS Status
FROM po_s p
LEFT JOIN (SELECT * FROM dim_vendor WHERE IsCurrent AND NaturalKey <> '-1') v ON v.NaturalKey = p.vendor_id
LEFT JOIN (SELECT * FROM dim_product WHERE IsCurrent AND NaturalKey <> '-1') d ON d.NaturalKey = p.product_sku
