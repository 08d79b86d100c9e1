-- Each listener's longest stretch of consecutive days.
WITH days AS (SELECT DISTINCT listener_id, timezone('UTC', played_at)::DATE AS day FROM plays),
starts AS (SELECT * FROM days EXCEPT SELECT listener_id, day + 1 FROM days),
stretches AS (
    SELECT listener_id, starts.day AS first_day, max(days.day) AS last_day, count(*) AS length
    FROM days ASOF JOIN starts USING (listener_id, day)
    GROUP BY ALL
)
SELECT listener_id, sum(length) OVER listener::BIGINT AS active_days,
       count(*) OVER listener AS streaks, length AS longest_days, first_day, last_day
FROM stretches
WINDOW listener AS (PARTITION BY listener_id)
QUALIFY row_number() OVER (listener ORDER BY length DESC, first_day) = 1
