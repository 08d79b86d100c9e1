-- Each listener's median stream count and its percentile.
WITH medians AS (
    SELECT listener_id, count(*) AS plays, count(streams) AS rated_plays,
           median(streams::DOUBLE) AS median_streams
    FROM plays
    LEFT JOIN (SELECT track_id, max(stream_count) AS streams FROM stream_counts GROUP BY ALL)
        USING (track_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN rated_plays > 0
               THEN cume_dist() OVER (PARTITION BY rated_plays > 0 ORDER BY median_streams)
          END AS percentile
FROM medians
