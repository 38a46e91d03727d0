-- Distinct volunteers per region and tier.
WITH counts AS (
  SELECT vanid,
         count(*) FILTER (WHERE status = 'Completed' AND date BETWEEN DATE '2026-09-18' AND DATE '2026-10-01') AS c14,
         count(*) FILTER (WHERE status = 'Completed' AND date BETWEEN DATE '2026-09-02' AND DATE '2026-10-01') AS c30
  FROM event_participants WHERE vanid IS NOT NULL AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker' GROUP BY vanid
), k AS (
  SELECT vanid, count(*) AS k FROM region_assignment GROUP BY vanid
), tier AS (
  SELECT c.vanid,
         CASE WHEN c.c14 * coalesce(k.k, 1) >= 2 THEN 'super_active'
              WHEN c.c14 = 0 THEN 'drop_off'
              WHEN c.c30 * coalesce(k.k, 1) >= 2 THEN 'active'
              ELSE 'almost_active' END AS curr_status
  FROM counts c LEFT JOIN k ON c.vanid = k.vanid
)
, regions AS (SELECT DISTINCT vanid, region FROM region_assignment)
SELECT r.region,
       CAST(count(DISTINCT tier.vanid) FILTER (WHERE curr_status = 'super_active') AS BIGINT) AS super_active,
       CAST(count(DISTINCT tier.vanid) FILTER (WHERE curr_status = 'active') AS BIGINT) AS active,
       CAST(count(DISTINCT tier.vanid) FILTER (WHERE curr_status = 'almost_active') AS BIGINT) AS almost_active,
       CAST(count(DISTINCT tier.vanid) FILTER (WHERE curr_status = 'drop_off') AS BIGINT) AS drop_off
FROM tier LEFT JOIN regions r ON tier.vanid = r.vanid GROUP BY r.region
