-- Name split at the first comma, untrimmed; both parts the whole name without one.
SELECT vanid, name,
       CASE WHEN strpos(name, ',') > 0 THEN substr(name, 1, strpos(name, ',') - 1) ELSE name END AS last_name,
       CASE WHEN strpos(name, ',') > 0 THEN substr(name, strpos(name, ',') + 1) ELSE name END AS first_name
FROM event_participants
