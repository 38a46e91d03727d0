-- Responsible organizer per engaged person and distinct turf organizer value.
WITH people AS (
  SELECT DISTINCT vanid FROM event_participants
  WHERE vanid IS NOT NULL
    AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
), orgs AS (
  SELECT DISTINCT vanid, organizer FROM region_assignment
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
)
SELECT p.vanid, o.organizer, lr.last_recruit,
       CASE WHEN EXISTS (SELECT 1 FROM ov WHERE ov.organizer = o.organizer AND ov.last_recruit = lr.last_recruit)
                 THEN lr.last_recruit
            WHEN o.organizer IS NOT NULL THEN o.organizer
            WHEN lr.last_recruit IS NOT NULL THEN lr.last_recruit
            ELSE 'Not Assigned' END AS proper_organizer
FROM people p LEFT JOIN orgs o ON p.vanid = o.vanid LEFT JOIN lr ON p.vanid = lr.vanid
