-- The report of a single listener who has everyone's plays.
WITH pooled AS (SELECT * REPLACE (0 AS listener_id) FROM plays)
SELECT * EXCLUDE (listener_id) FROM (WITH plays AS (FROM pooled) FROM (${listening_report}))
UNION ALL BY NAME
SELECT 'summary' AS section, 1 AS rank, 0 AS plays WHERE NOT EXISTS (FROM pooled)
