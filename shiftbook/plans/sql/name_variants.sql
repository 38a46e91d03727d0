-- Ids seen under two or more names, with the first five names.
WITH n AS (SELECT DISTINCT vanid, name FROM event_participants WHERE vanid IS NOT NULL AND name IS NOT NULL)
SELECT vanid, CAST(count(*) AS BIGINT) AS names, list_slice(list_sort(list(name)), 1, 5) AS sample_names
FROM n GROUP BY vanid HAVING count(*) >= 2
