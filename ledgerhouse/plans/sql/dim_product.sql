-- Type 2 products from silver versions; the -1 Unknown member is current.
WITH prod_rows AS (SELECT source_system, product_code, product_name, category, subcategory, unit_of_measure, standard_cost, list_price, supplier_id, reorder_point, modified_at, is_deleted, (CASE source_system WHEN 'sage' THEN 0 WHEN 'sap' THEN 1 ELSE 2 END) AS _prio FROM product_feed),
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
SELECT * FROM dim_product
