-- Type 1 currencies upserted from the SAP order rates onto the seeded USD row, and the Unknown member.
WITH rates AS (
  SELECT CurrencyCode, ExchangeRate, RateDate FROM (
    SELECT *, row_number() OVER (PARTITION BY CurrencyCode
             ORDER BY AUDAT DESC NULLS LAST, MODIFIED_TS DESC NULLS LAST, ExchangeRate DESC) AS rn
    FROM (SELECT upper(WAERS) AS CurrencyCode,
                 TRY_CAST(replace(trim(WKURS), ',', '.') AS DECIMAL(18,8)) AS ExchangeRate,
                 CAST(AUDAT AS DATE) AS RateDate, AUDAT, MODIFIED_TS
          FROM sap_orders WHERE trim(WAERS) <> '' AND trim(WKURS) <> '')
    WHERE ExchangeRate IS NOT NULL) WHERE rn = 1),
currency AS (
  SELECT coalesce(r.CurrencyCode, s.CurrencyCode) AS CurrencyCode,
         coalesce(s.CurrencyName, CASE r.CurrencyCode WHEN 'USD' THEN 'US Dollar' WHEN 'EUR' THEN 'Euro'
              WHEN 'GBP' THEN 'Pound Sterling' WHEN 'CAD' THEN 'Canadian Dollar'
              WHEN 'MXN' THEN 'Mexican Peso' ELSE r.CurrencyCode END) AS CurrencyName,
         CASE WHEN r.CurrencyCode IS NOT NULL THEN r.ExchangeRate ELSE s.ExchangeRate END AS ExchangeRate,
         CASE WHEN r.CurrencyCode IS NOT NULL THEN r.RateDate ELSE s.RateDate END AS RateDate,
         true AS IsCurrent
  FROM (SELECT 'USD' AS CurrencyCode, 'US Dollar' AS CurrencyName,
               CAST(1 AS DECIMAL(18,8)) AS ExchangeRate, CAST(NULL AS DATE) AS RateDate) s
  FULL OUTER JOIN rates r ON s.CurrencyCode = r.CurrencyCode)
SELECT * FROM currency
UNION ALL SELECT 'Unknown', 'Unknown', NULL, NULL, true
