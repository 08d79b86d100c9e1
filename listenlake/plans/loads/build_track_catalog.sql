-- Every track as its latest lookup has it, or else with the commonest stored value of each column.
WITH mentions AS (
    FROM (FROM plays UNION ALL BY NAME FROM past_skips UNION ALL BY NAME FROM playlist_tracks)
    WHERE track_id != ''
), commonest AS (
    SELECT track_id, field, value
    FROM (SELECT track_id, unnest([1, 2, 3, 4]) AS field,
                 unnest([track_name, album_name, release_date, artist_names]) AS value
          FROM mentions)
    WHERE value != ''
    GROUP BY track_id, field, value
    QUALIFY row_number() OVER (PARTITION BY track_id, field ORDER BY count(*) DESC, value) = 1
), stored AS (
    SELECT track_id, map(list(field), list(value)) AS usual FROM commonest GROUP BY track_id
), looked_up AS (
    SELECT asked_id, ${track_columns} FROM (${latest_tracks}) WHERE track IS NOT NULL
), tracks AS (
    SELECT track_id, count(*) AS spellings
    FROM (SELECT DISTINCT track_id, track_name, artist_names FROM mentions) GROUP BY track_id
)
SELECT t.track_id, if(asked_id IS NULL, 'stored', 'lookup') AS source,
       if(asked_id IS NULL, usual[1], track_name) AS track_name,
       if(asked_id IS NULL, usual[2], album_name) AS album_name,
       if(asked_id IS NULL, usual[3], release_date) AS release_date,
       if(asked_id IS NULL, usual[4], artist_names) AS artist_names,
       spellings,
       (SELECT max(stream_count) FROM stream_counts WHERE track_id = t.track_id) AS stream_count
FROM tracks t LEFT JOIN stored USING (track_id) LEFT JOIN looked_up ON asked_id = t.track_id
