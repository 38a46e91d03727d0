-- Standing shifts in the next 7 days with contact details and organizer.
WITH o AS (
  SELECT vanid, min(organizer) AS organizer FROM region_assignment WHERE organizer IS NOT NULL GROUP BY vanid
)
SELECT DISTINCT p.vanid, p.name, p.phone, p.cell_phone, p.event, p.date, p.time, p.status, o.organizer
FROM event_participants p LEFT JOIN o ON p.vanid = o.vanid
WHERE p.vanid IS NOT NULL AND p.date BETWEEN DATE '2026-10-02' AND DATE '2026-10-08'
  AND p.status IN ('Scheduled', 'Confirmed', 'Conf Twice', 'Sched-Web')
