track.id AS track_id,
track.name AS track_name,
track.album.name AS album_name,
track.album.release_date AS release_date,
coalesce(list_aggregate([a.id FOR a IN track.artists], 'string_agg', ','), '') AS artist_ids,
coalesce(list_aggregate([a.name FOR a IN track.artists], 'string_agg', ','), '') AS artist_names,
track.artists[1].id AS primary_artist_id,
track.artists[1].name AS artist_name,
printf('%.1f', coalesce(track.duration_ms, 0) / 1000)::DOUBLE AS duration_s
