-- What each month of plays and of skips holds.
SELECT target AS table_name, date_trunc('month', timezone('UTC', played_at))::DATE AS month,
       count(*) AS row_count, count(DISTINCT listener_id) AS listeners,
       min(played_at) AS first_at, max(played_at) AS last_at
FROM (${listens})
GROUP BY ALL
