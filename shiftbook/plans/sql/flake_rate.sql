-- Lifetime completions, flakes and flake share per person.
WITH c AS (
  SELECT vanid, count(name) AS cnt_comp_tot FROM event_participants
  WHERE vanid IS NOT NULL AND status = 'Completed' AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker' GROUP BY vanid
), f AS (
  SELECT vanid, count(name) AS cnt_flake FROM event_participants
  WHERE vanid IS NOT NULL AND (status = 'Declined' OR (status = 'No Show' AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker')) GROUP BY vanid
)
SELECT coalesce(c.vanid, f.vanid) AS vanid, CAST(c.cnt_comp_tot AS BIGINT) AS cnt_comp_tot,
       CAST(f.cnt_flake AS BIGINT) AS cnt_flake,
       CASE WHEN coalesce(f.cnt_flake, 0) + coalesce(c.cnt_comp_tot, 0) > 0
            THEN coalesce(f.cnt_flake, 0) / (coalesce(f.cnt_flake, 0) + coalesce(c.cnt_comp_tot, 0))::DOUBLE END AS flake_rate
FROM c FULL JOIN f ON c.vanid = f.vanid
