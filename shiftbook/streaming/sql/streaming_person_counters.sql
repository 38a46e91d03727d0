-- Sign-ups, completions, flakes and latest day per person.
SELECT vanid, CAST(count(*) AS BIGINT) AS signups,
       CAST(count(*) FILTER (WHERE status = 'Completed') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE status IN ('No Show', 'Declined')) AS BIGINT) AS flakes,
       max(date) AS last_date
FROM event_participants WHERE vanid IS NOT NULL GROUP BY vanid
