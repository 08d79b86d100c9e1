-- Every polled play with the closest of its listener's exported listens within a day.
SELECT p.listener_id, p.played_at, p.track_id, e.played_at AS seen_at, e.platform, e.conn_country
FROM (FROM plays WHERE ms_played IS NULL AND platform IS NULL AND conn_country IS NULL) p
LEFT JOIN (FROM (${listens}) WHERE platform IS NOT NULL) e
    ON e.listener_id = p.listener_id
   AND abs(epoch_us(e.played_at) - epoch_us(p.played_at)) <= 86400000000
QUALIFY row_number() OVER (
    PARTITION BY p.listener_id, p.played_at, p.track_id
    ORDER BY abs(epoch_us(e.played_at) - epoch_us(p.played_at)), e.played_at, e.platform DESC,
             e.conn_country DESC NULLS LAST) = 1
