-- The listeners of each starting month who are active so many months later.
WITH dated AS (
    SELECT listener_id, date_trunc('month', timezone('UTC', played_at))::DATE AS month,
           min(month) OVER (PARTITION BY listener_id) AS cohort
    FROM plays
), sizes AS (SELECT cohort, count(DISTINCT listener_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_since,
       count(DISTINCT listener_id) AS listeners, cohort_size, listeners / cohort_size AS retention
FROM dated JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
