-- Daily listening time with trailing totals.
WITH daily AS (
    SELECT listener_id, timezone('UTC', played_at)::DATE AS day, count(*) AS plays,
           coalesce(sum(duration_s) FILTER (isfinite(duration_s)), 0) AS seconds
    FROM plays GROUP BY ALL
)
SELECT today.*, sum(earlier.seconds) FILTER (today.day - earlier.day < 7) AS seconds_7d,
       sum(earlier.seconds) AS seconds_28d, count(*) AS active_days_28d
FROM daily today JOIN daily earlier USING (listener_id)
WHERE today.day - earlier.day BETWEEN 0 AND 27
GROUP BY ALL
