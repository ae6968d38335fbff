-- Type 2 customers from silver versions; the -1 Unknown member is current.
WITH cust_rows AS (SELECT source_system, partner_id, partner_name, region, segment, address, city, postal_code, country, modified_at, is_deleted FROM partner_feed WHERE partner_role = 'customer'),
scv_m AS (
  SELECT *, coalesce(is_deleted, false) AS _del, lag(coalesce(is_deleted, false)) OVER w AS _prev_del, ((lag(address) OVER w IS DISTINCT FROM address) OR (lag(city) OVER w IS DISTINCT FROM city) OR (lag(postal_code) OVER w IS DISTINCT FROM postal_code) OR (lag(region) OVER w IS DISTINCT FROM region)) AS _chg
  FROM cust_rows WINDOW w AS (PARTITION BY source_system, partner_id ORDER BY modified_at ASC NULLS FIRST, partner_name ASC NULLS FIRST, region ASC NULLS FIRST, segment ASC NULLS FIRST, address ASC NULLS FIRST, city ASC NULLS FIRST, postal_code ASC NULLS FIRST, country ASC NULLS FIRST, is_deleted ASC NULLS FIRST)),
scv_f AS (
  SELECT *, (NOT _del AND (_prev_del IS NULL OR _prev_del OR _chg)) AS _opens,
            (_del AND _prev_del IS NOT NULL AND NOT _prev_del) AS _closes
  FROM scv_m),
scv_b AS (
  SELECT *, lead(modified_at) OVER w AS _nxt,
         sum(CASE WHEN _opens THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _vn
  FROM scv_f WHERE _opens OR _closes WINDOW w AS (PARTITION BY source_system, partner_id ORDER BY modified_at ASC NULLS FIRST, partner_name ASC NULLS FIRST, region ASC NULLS FIRST, segment ASC NULLS FIRST, address ASC NULLS FIRST, city ASC NULLS FIRST, postal_code ASC NULLS FIRST, country ASC NULLS FIRST, is_deleted ASC NULLS FIRST)),
scv AS (
  SELECT *, CAST(_vn AS INTEGER) AS version_number,
         CASE WHEN _vn = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE CAST(modified_at AS TIMESTAMP) END AS valid_from,
         coalesce(CAST(_nxt AS TIMESTAMP), TIMESTAMP '9999-12-31 23:59:59.999999') AS valid_to, _nxt IS NULL AS is_current
  FROM scv_b WHERE _opens),
silver_customers AS (
  SELECT source_system, partner_id AS natural_key, version_number, partner_name AS customer_name,
         region, segment, address AS customer_address, city AS customer_city,
         postal_code AS customer_postal_code, country AS customer_country,
         valid_from, valid_to, is_current FROM scv),
dim_customer_in AS (
  SELECT natural_key AS NaturalKey, valid_from AS _from, version_number AS _sv,
         (CASE source_system WHEN 'sage' THEN 0 WHEN 'sap' THEN 1 ELSE 2 END) AS _o1, customer_name AS CustomerName, region AS Region, segment AS Segment, customer_address AS CustomerAddress, customer_city AS CustomerCity, customer_postal_code AS CustomerPostalCode FROM silver_customers),
dim_customer_v_m AS (
  SELECT *, false AS _del, lag(false) OVER w AS _prev_del, ((lag(CustomerAddress) OVER w IS DISTINCT FROM CustomerAddress) OR (lag(CustomerCity) OVER w IS DISTINCT FROM CustomerCity) OR (lag(CustomerPostalCode) OVER w IS DISTINCT FROM CustomerPostalCode) OR (lag(Region) OVER w IS DISTINCT FROM Region)) AS _chg
  FROM dim_customer_in WINDOW w AS (PARTITION BY NaturalKey ORDER BY _from ASC NULLS FIRST, _o1 ASC NULLS FIRST, _sv ASC NULLS FIRST)),
dim_customer_v_f AS (
  SELECT *, (NOT _del AND (_prev_del IS NULL OR _prev_del OR _chg)) AS _opens,
            (_del AND _prev_del IS NOT NULL AND NOT _prev_del) AS _closes
  FROM dim_customer_v_m),
dim_customer_v_b AS (
  SELECT *, lead(_from) OVER w AS _nxt,
         sum(CASE WHEN _opens THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _vn
  FROM dim_customer_v_f WHERE _opens OR _closes WINDOW w AS (PARTITION BY NaturalKey ORDER BY _from ASC NULLS FIRST, _o1 ASC NULLS FIRST, _sv ASC NULLS FIRST)),
dim_customer_v AS (
  SELECT *, CAST(_vn AS INTEGER) AS version_number,
         CASE WHEN _vn = 1 THEN TIMESTAMP '1900-01-01 00:00:00' ELSE CAST(_from AS TIMESTAMP) END AS valid_from,
         coalesce(CAST(_nxt AS TIMESTAMP), TIMESTAMP '9999-12-31 23:59:59.999999') AS valid_to, _nxt IS NULL AS is_current
  FROM dim_customer_v_b WHERE _opens),
dim_customer AS (
  SELECT NaturalKey, version_number AS VersionNumber, CustomerName, Region, Segment, CustomerAddress, CustomerCity, CustomerPostalCode,
         is_current AS IsCurrent, valid_from AS ValidFrom, valid_to AS ValidTo FROM dim_customer_v
  UNION ALL
  SELECT '-1', 1, 'Unknown' AS CustomerName, 'Unknown' AS Region, 'Unknown' AS Segment, CAST(NULL AS VARCHAR) AS CustomerAddress, CAST(NULL AS VARCHAR) AS CustomerCity, CAST(NULL AS VARCHAR) AS CustomerPostalCode, true, TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '9999-12-31 23:59:59.999999')
SELECT * FROM dim_customer
