-- Artists discovered per listener and month.
WITH dated AS (
    SELECT listener_id, artist_name, date_trunc('month', timezone('UTC', played_at))::DATE AS month,
           month = min(month) OVER artist AS is_new, month < max(month) OVER artist AS comes_back
    FROM plays
    WHERE artist_name IS NOT NULL
    WINDOW artist AS (PARTITION BY listener_id, artist_name)
)
SELECT listener_id, month, count(DISTINCT artist_name) AS artists,
       count(DISTINCT artist_name) FILTER (is_new) AS new_artists,
       count(*) FILTER (is_new) AS new_artist_plays,
       count(DISTINCT artist_name) FILTER (is_new AND comes_back) AS kept_artists
FROM dated
GROUP BY ALL
