-- Listening by platform and country, with subtotals.
SELECT ['both', 'platform', 'country', 'total'][grouping(platform, conn_country) + 1] AS level,
       platform, conn_country, count(*) FILTER (target = 'plays') AS plays,
       count(*) FILTER (target <> 'plays') AS skips, count(DISTINCT listener_id) AS listeners,
       coalesce(sum(ms_played), 0)::BIGINT AS ms_played
FROM (${listens})
GROUP BY CUBE (platform, conn_country)
HAVING count(*) > 0
