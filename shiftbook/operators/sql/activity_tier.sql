-- Current tier as the book assigns it: counts multiplied by assignment rows, no 14-day completion is drop_off.
WITH people AS (
  SELECT vanid,
         count(*) FILTER (WHERE status = 'Completed' AND date BETWEEN DATE '2026-09-18' AND DATE '2026-10-01') AS c14,
         count(*) FILTER (WHERE status = 'Completed' AND date BETWEEN DATE '2026-09-02' AND DATE '2026-10-01') AS c30
  FROM event_participants
  WHERE vanid IS NOT NULL
    AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
  GROUP BY vanid
), k AS (
  SELECT vanid, count(*) AS k FROM region_assignment GROUP BY vanid
)
SELECT p.vanid,
       CASE WHEN p.c14 * coalesce(k.k, 1) >= 2 THEN 'super_active'
            WHEN p.c14 = 0 THEN 'drop_off'
            WHEN p.c30 * coalesce(k.k, 1) >= 2 THEN 'active'
            ELSE 'almost_active' END AS curr_status
FROM people p LEFT JOIN k ON p.vanid = k.vanid
