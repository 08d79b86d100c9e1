-- Every play and skip as an export record.
SELECT listener_id,
       strftime(make_timestamp(epoch_us(played_at)), '%Y-%m-%dT%H:%M:%S.%gZ') AS ts,
       'music:track:' || track_id AS track_uri, skipped, track_name AS master_metadata_track_name,
       if(skipped, artist_names, artist_name) AS master_metadata_album_artist_name,
       album_name AS master_metadata_album_album_name, ms_played, platform, conn_country,
       reason_start, reason_end, shuffle, offline, incognito_mode
FROM (SELECT *, false AS skipped FROM plays
      UNION ALL BY NAME SELECT *, true AS skipped FROM past_skips)
