-- People, shifts and completions per recruiter.
SELECT recruited_by, CAST(count(DISTINCT vanid) AS BIGINT) AS people, CAST(count(*) AS BIGINT) AS shifts,
       CAST(count(*) FILTER (WHERE status = 'Completed') AS BIGINT) AS completed,
       count(*) FILTER (WHERE status = 'Completed') / count(*)::DOUBLE AS completion_rate
FROM event_participants WHERE recruited_by IS NOT NULL GROUP BY recruited_by
