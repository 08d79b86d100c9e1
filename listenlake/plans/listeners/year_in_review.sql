-- Each listener's calendar years.
WITH dated AS (
    SELECT *, timezone('UTC', played_at)::DATE AS day, year(day)::INT AS year FROM (${listens})
), played AS (SELECT * FROM dated WHERE target = 'plays'),
volume AS (
    SELECT listener_id, year, count(*) AS plays,
           coalesce(sum(duration_s) FILTER (isfinite(duration_s)), 0) / 3600 AS hours,
           count(DISTINCT day) AS active_days, count(DISTINCT artist_name) AS artists
    FROM played GROUP BY ALL
), skipped AS (
    SELECT listener_id, year, count(*) AS skips FROM dated WHERE target = 'past_skips' GROUP BY ALL
), artist AS (
    SELECT listener_id, year, artist_name AS top_artist
    FROM played WHERE artist_name IS NOT NULL
    GROUP BY listener_id, year, artist_name
    QUALIFY row_number() OVER (PARTITION BY listener_id, year
                               ORDER BY count(*) DESC, artist_name) = 1
), song AS (
    SELECT listener_id, year, track_name AS top_song, artist_name AS top_song_artist
    FROM played WHERE track_name IS NOT NULL AND artist_name IS NOT NULL
    GROUP BY listener_id, year, track_name, artist_name
    QUALIFY row_number() OVER (PARTITION BY listener_id, year
                               ORDER BY count(*) DESC, track_name, artist_name) = 1
)
SELECT listener_id, year, plays, hours, coalesce(skips, 0) AS skips, active_days, artists,
       top_artist, top_song, top_song_artist
FROM volume
LEFT JOIN skipped USING (listener_id, year)
LEFT JOIN artist USING (listener_id, year)
LEFT JOIN song USING (listener_id, year)
