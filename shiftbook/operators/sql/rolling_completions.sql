-- Trailing 14- and 30-day completions on each completion day, by a range self-join.
WITH d AS (
  SELECT vanid, date, count(*) AS n
  FROM event_participants
  WHERE vanid IS NOT NULL AND date IS NOT NULL AND status = 'Completed'
    AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
  GROUP BY vanid, date
)
SELECT a.vanid, a.date,
       CAST(sum(b.n) FILTER (WHERE b.date >= a.date - 13) AS BIGINT) AS cnt_comp_14,
       CAST(sum(b.n) AS BIGINT) AS cnt_comp_30
FROM d a JOIN d b ON a.vanid = b.vanid AND b.date BETWEEN a.date - 29 AND a.date
GROUP BY a.vanid, a.date
