-- Each listener's plays by decade of release.
WITH dated AS (
    SELECT listener_id, coalesce(release_date, track.album.release_date) AS released
    FROM plays LEFT JOIN (${latest_tracks}) ON track_id = asked_id
)
SELECT listener_id,
       CASE WHEN regexp_full_match(released, '\d{4}(-\d\d(-\d\d)?)?')
            THEN nullif(released[:4]::INT, 0) // 10 * 10 END AS decade,
       count(*) AS plays, count(*) / sum(count(*)) OVER (PARTITION BY listener_id) AS share
FROM dated
GROUP BY listener_id, decade
