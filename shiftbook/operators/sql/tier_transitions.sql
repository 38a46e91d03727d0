-- People per (tier on 2026-09-01, tier on 2026-10-01), all 16 pairs.
WITH people AS (
  SELECT vanid,
         count(*) FILTER (WHERE status = 'Completed' AND date BETWEEN DATE '2026-09-01' - 13 AND DATE '2026-09-01') AS a14,
         count(*) FILTER (WHERE status = 'Completed' AND date BETWEEN DATE '2026-09-01' - 29 AND DATE '2026-09-01') AS a30,
         count(*) FILTER (WHERE status = 'Completed' AND date BETWEEN DATE '2026-10-01' - 13 AND DATE '2026-10-01') AS b14,
         count(*) FILTER (WHERE status = 'Completed' AND date BETWEEN DATE '2026-10-01' - 29 AND DATE '2026-10-01') AS b30
  FROM event_participants
  WHERE vanid IS NOT NULL
    AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
  GROUP BY vanid
), tiers AS (
  SELECT CASE WHEN a14 >= 2 THEN 'super_active' WHEN a30 >= 2 THEN 'active'
              WHEN a30 = 1 THEN 'almost_active' ELSE 'drop_off' END AS from_tier,
         CASE WHEN b14 >= 2 THEN 'super_active' WHEN b30 >= 2 THEN 'active'
              WHEN b30 = 1 THEN 'almost_active' ELSE 'drop_off' END AS to_tier
  FROM people
), names AS (
  SELECT * FROM (VALUES ('super_active'), ('active'), ('almost_active'), ('drop_off')) v(t)
)
SELECT f.t AS from_tier, o.t AS to_tier,
       CAST((SELECT count(*) FROM tiers WHERE from_tier = f.t AND to_tier = o.t) AS BIGINT) AS people
FROM names f, names o
