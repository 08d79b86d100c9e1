-- Each timed listen with the microseconds at which it began and ended.
SELECT listener_id, max(ms_played)::BIGINT AS ms,
       epoch_us(played_at) - 1000 * ms AS began, epoch_us(played_at) AS ended
FROM (${listens})
WHERE ms_played > 0
GROUP BY listener_id, played_at, track_id
