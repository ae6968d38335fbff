-- Locations: one current version per warehouse code.
SELECT warehouse_code AS natural_key, warehouse_code AS warehouse_id,
       warehouse_name AS location_name, location_type, city, country, region,
       1 AS version_number, true AS is_current
FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_code ORDER BY modified_at DESC) AS rn
      FROM sites WHERE warehouse_code IS NOT NULL)
WHERE rn = 1
