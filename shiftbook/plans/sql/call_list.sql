-- Unscheduled volunteers per organizer in calling order.
WITH elig AS (
  SELECT * FROM event_participants WHERE vanid IS NOT NULL AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
), lr AS (
  SELECT vanid, recruited_by AS last_recruit
  FROM (
    SELECT vanid, recruited_by,
           row_number() OVER (PARTITION BY vanid
                              ORDER BY date DESC NULLS FIRST, time DESC NULLS FIRST, recruited_by DESC) AS rn
    FROM event_participants
    WHERE vanid IS NOT NULL AND recruited_by IS NOT NULL AND role <> 'Textbanker'
  ) t WHERE rn = 1
), ov AS (
  SELECT DISTINCT organizer, last_recruit FROM organizer_overrides
), orgs AS (
  SELECT DISTINCT vanid, organizer FROM region_assignment
), po AS (
  SELECT DISTINCT p.vanid,
         CASE WHEN EXISTS (SELECT 1 FROM ov WHERE ov.organizer = o.organizer AND ov.last_recruit = lr.last_recruit)
                   THEN lr.last_recruit
              WHEN o.organizer IS NOT NULL THEN o.organizer
              WHEN lr.last_recruit IS NOT NULL THEN lr.last_recruit
              ELSE 'Not Assigned' END AS proper_organizer
  FROM (SELECT DISTINCT vanid FROM elig) p LEFT JOIN orgs o ON p.vanid = o.vanid LEFT JOIN lr ON p.vanid = lr.vanid
), counts AS (
  SELECT vanid,
         count(*) FILTER (WHERE status = 'Completed' AND date BETWEEN DATE '2026-09-18' AND DATE '2026-10-01') AS c14,
         count(*) FILTER (WHERE status = 'Completed' AND date BETWEEN DATE '2026-09-02' AND DATE '2026-10-01') AS c30
  FROM elig GROUP BY vanid
), k AS (
  SELECT vanid, count(*) AS k FROM region_assignment GROUP BY vanid
), tier AS (
  SELECT c.vanid,
         CASE WHEN c.c14 * coalesce(k.k, 1) >= 2 THEN 'super_active'
              WHEN c.c14 = 0 THEN 'drop_off'
              WHEN c.c30 * coalesce(k.k, 1) >= 2 THEN 'active'
              ELSE 'almost_active' END AS curr_status
  FROM counts c LEFT JOIN k ON c.vanid = k.vanid
), sched AS (
  SELECT vanid,
         CASE WHEN last_shift IS NOT NULL AND CAST(last_shift AS TIMESTAMP) > TIMESTAMP '2026-10-01 09:00:00'
              THEN 'True' ELSE 'False' END AS sched_bool
  FROM (
    SELECT vanid, CASE WHEN count(*) FILTER (WHERE date IS NULL) > 0 THEN NULL ELSE max(date) END AS last_shift
    FROM event_participants
    WHERE vanid IS NOT NULL AND status <> 'Cancelled' AND status <> 'Declined' AND role <> 'Textbanker'
    GROUP BY vanid
  ) s
), contact AS (
  SELECT vanid, name, phone, cell_phone
  FROM (
    SELECT vanid, name, phone, cell_phone,
           row_number() OVER (PARTITION BY vanid ORDER BY date DESC NULLS LAST, name DESC NULLS LAST,
                                                          phone DESC NULLS LAST, cell_phone DESC NULLS LAST) AS rn
    FROM elig
  ) t WHERE rn = 1
), roster AS (
  SELECT po.vanid, po.proper_organizer, tier.curr_status, sched.sched_bool,
         contact.name, contact.phone, contact.cell_phone,
         CASE WHEN po.vanid >= 0
              THEN 'https://contacts.example.org/record?id=EID' || reverse(hex(po.vanid)) || chr(65 + CAST(po.vanid % 17 AS INTEGER)) END AS myc_url
  FROM po LEFT JOIN tier ON po.vanid = tier.vanid LEFT JOIN sched ON po.vanid = sched.vanid
          LEFT JOIN contact ON po.vanid = contact.vanid
)
SELECT proper_organizer,
       CAST(row_number() OVER (PARTITION BY proper_organizer
                               ORDER BY CASE curr_status WHEN 'super_active' THEN 0 WHEN 'active' THEN 1
                                                         WHEN 'almost_active' THEN 2 ELSE 3 END, vanid) AS INTEGER) AS call_rank,
       vanid, curr_status, name, phone, cell_phone, myc_url
FROM roster WHERE sched_bool IS DISTINCT FROM 'True'
