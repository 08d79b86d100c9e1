-- Every success after which the next one, or else the clock, comes more than a week later.
WITH polls AS (SELECT DISTINCT response_id, listener_id, fetched_at, status FROM recent_pages),
silences AS (
    SELECT listener_id, fetched_at AS silent_since,
           make_timestamptz(epoch_us(fetched_at) + 168 * 3600000000) AS alert_at,
           lead(fetched_at) OVER (PARTITION BY listener_id ORDER BY fetched_at) AS resumed_at
    FROM (SELECT DISTINCT listener_id, fetched_at FROM polls WHERE status = 200)
)
SELECT *, (SELECT count(*) FROM polls
           WHERE polls.listener_id = silences.listener_id AND status != 200
             AND fetched_at > silent_since
             AND (resumed_at IS NULL OR fetched_at < resumed_at)) AS failed_polls
FROM silences
WHERE coalesce(resumed_at, (SELECT max(fetched_at) FROM polls)) > alert_at
