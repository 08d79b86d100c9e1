-- The number of listens can only rise where one begins, or at midnight.
WITH pieces AS (
    SELECT number, greatest(began, number * 86400000000) AS since,
           least(ended, (number + 1) * 86400000000) AS until
    FROM (SELECT *, unnest(range(began // 86400000000 - 1, ended // 86400000000 + 1)) AS number
          FROM (${heard_intervals}))
    WHERE since < until
), depths AS (
    SELECT pieces.number, instant, count(*) AS depth
    FROM (SELECT DISTINCT number, since AS instant FROM pieces) instants
    JOIN pieces ON pieces.number = instants.number AND since <= instant AND instant < until
    GROUP BY ALL
)
SELECT DATE '1970-01-01' + number::INT AS day, listens, summed_ms, peak, peak_at
FROM (SELECT number, count(*) AS listens, (sum(until - since) // 1000)::BIGINT AS summed_ms
      FROM pieces GROUP BY number)
JOIN (SELECT number, max(depth) AS peak,
             make_timestamptz(first(instant ORDER BY depth DESC, instant)) AS peak_at
      FROM depths GROUP BY number) USING (number)
