WITH
-- One listener's five songs played most times in a row, and the size of each of their tables.
-- Each day is sorted on its own. Only its first and last run are sorted with those of other days.
dated AS (
    SELECT *, unix_seconds(played_at) DIV 86400 AS day FROM plays
), marked AS (
    SELECT *, if(track_name = lag(track_name) OVER in_day
                 AND artist_name = lag(artist_name) OVER in_day, 0, 1) AS starts
    FROM dated WINDOW in_day AS (PARTITION BY day ORDER BY played_at, track_id)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY day ORDER BY played_at, track_id) AS run,
           sum(starts) OVER (PARTITION BY day) AS runs
    FROM marked
), pieces AS (
    SELECT day, run, run IN (1, runs) AS at_edge, track_name, artist_name, count(*) AS plays
    FROM numbered GROUP BY ALL
), edges AS (
    SELECT *, if(run = 1 AND track_name = lag(track_name) OVER in_order
                 AND artist_name = lag(artist_name) OVER in_order, 0, 1) AS starts
    FROM pieces WHERE at_edge WINDOW in_order AS (ORDER BY day, run)
), whole_runs AS (
    SELECT track_name, artist_name, sum(plays) AS plays
    FROM (SELECT *, sum(starts) OVER (ORDER BY day, run) AS joined FROM edges)
    GROUP BY joined, track_name, artist_name
    UNION ALL
    SELECT track_name, artist_name, plays FROM pieces WHERE NOT at_edge
), longest AS (
    SELECT track_name, artist_name, max(plays) AS max_consecutive_plays
    FROM whole_runs GROUP BY ALL
    ORDER BY max_consecutive_plays DESC, track_name NULLS LAST, artist_name NULLS LAST
    LIMIT 5
)
SELECT row_number() OVER (ORDER BY max_consecutive_plays DESC, track_name NULLS LAST,
                                   artist_name NULLS LAST) AS rank,
       *,
       (SELECT count(*) FROM plays) AS plays_seen,
       (SELECT count(*) FROM past_skips) AS skips_seen,
       (SELECT count(*) FROM playlist_tracks) AS entries_seen,
       (SELECT count(*) FROM playlist_snapshots) AS snapshots_seen,
       (SELECT count(*) FROM stream_counts) AS stream_counts_seen
FROM longest
