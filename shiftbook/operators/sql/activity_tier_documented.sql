-- Current tier by the documented ladder; assignments play no part.
SELECT vanid,
       CASE WHEN c14 >= 2 THEN 'super_active' WHEN c30 >= 2 THEN 'active'
            WHEN c30 = 1 THEN 'almost_active' ELSE 'drop_off' END AS curr_status
FROM (
  SELECT vanid,
         count(*) FILTER (WHERE status = 'Completed' AND date BETWEEN DATE '2026-09-18' AND DATE '2026-10-01') AS c14,
         count(*) FILTER (WHERE status = 'Completed' AND date BETWEEN DATE '2026-09-02' AND DATE '2026-10-01') AS c30
  FROM event_participants
  WHERE vanid IS NOT NULL
    AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
  GROUP BY vanid
) t
