-- The assignment snapshot: rows with a person id.
SELECT vanid, organizer, region FROM region_assignment WHERE vanid IS NOT NULL
