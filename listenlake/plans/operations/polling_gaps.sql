-- Failed, empty and full polls, and full pages that do not overlap the page before.
WITH responses AS (
    SELECT DISTINCT *, [item.played_at FOR item IN items] AS times FROM recent_pages
), following AS (
    SELECT response_id,
           lag(times) OVER (PARTITION BY listener_id ORDER BY fetched_at, response_id) AS previous
    FROM responses WHERE status = 200 AND len(items) > 0
)
SELECT listener_id, count(*) AS polls, count(*) FILTER (status <> 200) AS failed,
       count(*) FILTER (status = 200 AND coalesce(len(items), 0) = 0) AS empty,
       count(*) FILTER (status = 200 AND len(items) >= 50) AS full_pages,
       count(*) FILTER (len(items) >= 50 AND NOT list_has_any(times, previous)) AS gaps
FROM responses LEFT JOIN following USING (response_id)
GROUP BY listener_id
