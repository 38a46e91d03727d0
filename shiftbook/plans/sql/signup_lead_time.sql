-- Shifts per role and days between sign-up entry and shift day.
SELECT role, CAST(date - signup_date AS INTEGER) AS lead_days, CAST(count(*) AS BIGINT) AS shifts
FROM event_participants WHERE date IS NOT NULL AND signup_date IS NOT NULL GROUP BY role, date - signup_date
