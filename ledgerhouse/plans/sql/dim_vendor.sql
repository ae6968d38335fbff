-- Type 2 vendors from silver versions; the -1 Unknown member is current.
WITH vend_rows AS (SELECT source_system, partner_id, partner_name, partner_type, category, payment_terms, contact_name, phone, email, modified_at, is_deleted, (CASE source_system WHEN 'sage' THEN 0 WHEN 'sap' THEN 1 ELSE 2 END) AS _prio FROM partner_feed WHERE partner_role = 'vendor'),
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
  SELECT '-1', 1, 'Unknown' AS VendorName, CAST(NULL AS VARCHAR) AS Category, CAST(NULL AS VARCHAR) AS PaymentTerms, true, TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '9999-12-31 23:59:59.999999')
SELECT * FROM dim_vendor
