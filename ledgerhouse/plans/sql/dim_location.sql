-- Locations: one first-seen version per warehouse plus the Unknown member.
SELECT warehouse_code AS NaturalKey, warehouse_code AS WarehouseID,
       warehouse_name AS WarehouseName, region AS Region, country AS Country,
       1 AS VersionNumber, true AS IsCurrent
FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_code ORDER BY modified_at DESC) AS rn
      FROM sites WHERE warehouse_code IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT '-1', 'Unknown', 'Unknown', 'Unknown', 'Unknown', 1, true
