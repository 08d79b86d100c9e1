-- Counts the listens that are running at each instant at which one begins or ends.
WITH heard AS (${heard_intervals}),
instants AS (SELECT DISTINCT listener_id, unnest([began, ended]) AS instant FROM heard),
depths AS (
    SELECT instants.listener_id, instant, count(began) AS depth,
           lead(instant) OVER (PARTITION BY instants.listener_id ORDER BY instant) - instant AS lasts
    FROM instants
    LEFT JOIN heard
        ON heard.listener_id = instants.listener_id AND began <= instant AND instant < ended
    GROUP BY instants.listener_id, instant
)
FROM (SELECT listener_id, count(*) AS listens, sum(ms)::BIGINT AS summed_ms FROM heard GROUP BY ALL)
JOIN (SELECT listener_id, max(depth) AS peak,
             make_timestamptz(first(instant ORDER BY depth DESC, instant)) AS peak_at,
             (sum(if(depth > 0, lasts, 0)) // 1000)::BIGINT AS elapsed_ms,
             (sum(if(depth > 1, lasts, 0)) // 1000)::BIGINT AS overlap_ms
      FROM depths GROUP BY listener_id) USING (listener_id)
