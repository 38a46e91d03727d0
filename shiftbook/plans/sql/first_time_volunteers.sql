-- People whose first completion fell in the last 14 days.
SELECT vanid, min(date) AS first_completion,
       CAST(count(*) FILTER (WHERE date <= DATE '2026-10-01') AS BIGINT) AS completions
FROM event_participants WHERE vanid IS NOT NULL AND date IS NOT NULL AND status = 'Completed' AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
GROUP BY vanid HAVING min(date) BETWEEN DATE '2026-09-18' AND DATE '2026-10-01'
