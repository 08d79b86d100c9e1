SELECT 'plays' AS target, * FROM plays
UNION ALL BY NAME
SELECT 'past_skips' AS target, * FROM past_skips
