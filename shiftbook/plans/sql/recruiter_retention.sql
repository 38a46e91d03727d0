-- People credited to each recruiter and how many completed at least two eligible shifts.
WITH credited AS (
  SELECT DISTINCT recruited_by, vanid FROM event_participants
  WHERE vanid IS NOT NULL AND recruited_by IS NOT NULL
), done AS (
  SELECT vanid, count(*) AS n FROM event_participants
  WHERE vanid IS NOT NULL AND status = 'Completed'
    AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
  GROUP BY vanid
)
SELECT c.recruited_by, CAST(count(*) AS BIGINT) AS people,
       CAST(count(*) FILTER (WHERE d.n >= 2) AS BIGINT) AS retained,
       count(*) FILTER (WHERE d.n >= 2) / count(*)::DOUBLE AS retention_rate
FROM credited c LEFT JOIN done d ON c.vanid = d.vanid
GROUP BY c.recruited_by
