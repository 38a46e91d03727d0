-- Latest standing shift day; NULL when a standing shift has no day.
SELECT vanid,
       CASE WHEN count(*) FILTER (WHERE date IS NULL) > 0 THEN NULL ELSE max(date) END AS last_shift
FROM event_participants
WHERE vanid IS NOT NULL AND status <> 'Cancelled' AND status <> 'Declined' AND role <> 'Textbanker'
GROUP BY vanid
