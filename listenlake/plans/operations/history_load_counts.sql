-- What the history load does with each listener's records.
WITH classed AS (
    SELECT r.listener_id, (r.played_at, r.track_id) AS listen, s.target IS NULL AS is_new,
           CASE WHEN NOT is_loaded THEN 'other_file' WHEN NOT is_music THEN 'not_music'
                WHEN r.played_at IS NULL THEN 'bad_time' ELSE r.target END AS class
    FROM (${export_records}) r
    LEFT JOIN (${listens}) s USING (target, listener_id, played_at, track_id)
)
SELECT listener_id, count(*) AS records,
       count(*) FILTER (class = 'other_file') AS other_file,
       count(*) FILTER (class = 'not_music') AS not_music,
       count(*) FILTER (class = 'bad_time') AS bad_time,
       count(*) FILTER (class = 'plays') AS plays_found,
       count(DISTINCT listen) FILTER (class = 'plays') AS plays_distinct,
       count(DISTINCT listen) FILTER (class = 'plays' AND is_new) AS plays_inserted,
       count(*) FILTER (class = 'past_skips') AS skips_found,
       count(DISTINCT listen) FILTER (class = 'past_skips') AS skips_distinct,
       count(DISTINCT listen) FILTER (class = 'past_skips' AND is_new) AS skips_inserted
FROM classed
GROUP BY listener_id
