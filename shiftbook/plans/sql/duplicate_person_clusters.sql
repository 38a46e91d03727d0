-- Components of people linked by shared phone numbers.
WITH RECURSIVE links AS (
  SELECT DISTINCT vanid, num FROM (
    SELECT vanid, CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 11 AND regexp_replace(phone, '[^0-9]', '', 'g') LIKE '1%' THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 2) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END AS num FROM event_participants WHERE vanid IS NOT NULL
    UNION ALL
    SELECT vanid, CASE WHEN length(regexp_replace(cell_phone, '[^0-9]', '', 'g')) = 11 AND regexp_replace(cell_phone, '[^0-9]', '', 'g') LIKE '1%' THEN substr(regexp_replace(cell_phone, '[^0-9]', '', 'g'), 2) ELSE regexp_replace(cell_phone, '[^0-9]', '', 'g') END AS num FROM event_participants WHERE vanid IS NOT NULL
  ) t WHERE length(num) = 10
), edges AS (
  SELECT DISTINCT a.vanid AS src, b.vanid AS dst FROM links a JOIN links b ON a.num = b.num
), reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT src AS vanid, min(dst) AS cluster_id, CAST(count(DISTINCT dst) AS BIGINT) AS cluster_size
FROM reach GROUP BY src HAVING count(DISTINCT dst) >= 2
