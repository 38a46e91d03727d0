-- People with two or more assignment rows.
SELECT vanid, CAST(count(*) AS BIGINT) AS assignment_rows,
       coalesce(list_sort(list(DISTINCT organizer) FILTER (WHERE organizer IS NOT NULL)), []) AS organizers
FROM region_assignment GROUP BY vanid HAVING count(*) >= 2
