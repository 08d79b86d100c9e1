-- Each listener's report figures.
WITH totals AS (
    SELECT listener_id, count(*) AS plays,
           sum(duration_s) FILTER (isfinite(duration_s)) / 3600 AS hours
    FROM plays GROUP BY ALL
), report AS (${listening_report})
SELECT totals.*, summary.peak_hour, artist.artist_name AS top_artist,
       artist.plays AS top_artist_plays
FROM totals JOIN report summary USING (listener_id) JOIN report artist USING (listener_id)
WHERE summary.section = 'summary' AND artist.section = 'artist' AND artist.rank = 1
