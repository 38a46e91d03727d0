-- 'True' when the latest standing shift day at midnight is after 2026-10-01 09:00.
SELECT vanid,
       CASE WHEN last_shift IS NOT NULL AND CAST(last_shift AS TIMESTAMP) > TIMESTAMP '2026-10-01 09:00:00'
            THEN 'True' ELSE 'False' END AS sched_bool
FROM (
  SELECT vanid,
         CASE WHEN count(*) FILTER (WHERE date IS NULL) > 0 THEN NULL ELSE max(date) END AS last_shift
  FROM event_participants
  WHERE vanid IS NOT NULL AND status <> 'Cancelled' AND status <> 'Declined' AND role <> 'Textbanker'
  GROUP BY vanid
) t
