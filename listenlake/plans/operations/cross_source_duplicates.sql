-- Each polled play with its nearest exported play of the same track within five seconds.
WITH sourced AS (
    SELECT *, ms_played IS NULL AND platform IS NULL AND conn_country IS NULL AS is_polled,
           epoch_us(played_at) AS micros
    FROM plays
)
SELECT listener_id, track_id, p.played_at AS polled_at, e.played_at AS exported_at, e.ms_played
FROM sourced p JOIN sourced e USING (listener_id, track_id)
WHERE p.is_polled AND NOT e.is_polled AND abs(p.micros - e.micros) <= 5000000
QUALIFY row_number() OVER (PARTITION BY listener_id, track_id, p.played_at
                           ORDER BY abs(p.micros - e.micros), e.played_at) = 1
