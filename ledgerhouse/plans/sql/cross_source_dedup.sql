-- Crosswalk of current customer partners to one survivor per normalised name.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_system, partner_id ORDER BY modified_at DESC,
      partner_role DESC NULLS LAST, partner_name DESC NULLS LAST, partner_type DESC NULLS LAST,
      region DESC NULLS LAST, segment DESC NULLS LAST, category DESC NULLS LAST,
      payment_terms DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST,
      state DESC NULLS LAST, postal_code DESC NULLS LAST, country DESC NULLS LAST,
      phone DESC NULLS LAST, email DESC NULLS LAST, contact_name DESC NULLS LAST,
      is_deleted DESC NULLS LAST, landed_at DESC NULLS LAST) AS rn
    FROM partner_feed WHERE partner_role = 'customer') WHERE rn = 1),
keyed AS (
  SELECT source_system, partner_id, regexp_replace(lower(trim(partner_name)), '\s+', ' ', 'g') AS match_key,
         CASE source_system WHEN 'sage' THEN 0 WHEN 'sap' THEN 1 ELSE 2 END AS prio
  FROM cur WHERE NOT is_deleted AND partner_name IS NOT NULL),
surv AS (
  SELECT match_key, arg_min(source_system, (prio, partner_id)) AS survivor_source,
         arg_min(partner_id, (prio, partner_id)) AS survivor_id
  FROM keyed GROUP BY match_key)
SELECT k.source_system, k.partner_id, k.match_key, s.survivor_source, s.survivor_id
FROM keyed k JOIN surv s USING (match_key)
