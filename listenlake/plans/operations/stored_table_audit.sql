-- A profile of every column. Each table gives one row of structs, which is then turned sideways.
WITH profiles AS (
    UNPIVOT (SELECT 'plays' AS table_name, ${column_profile} FROM plays)
    ON COLUMNS(* EXCLUDE table_name)
    UNION ALL
    UNPIVOT (SELECT 'past_skips' AS table_name, ${column_profile} FROM past_skips)
    ON COLUMNS(* EXCLUDE table_name)
    UNION ALL
    UNPIVOT (SELECT 'playlist_tracks' AS table_name, ${column_profile} FROM playlist_tracks)
    ON COLUMNS(* EXCLUDE table_name)
    UNION ALL
    UNPIVOT (SELECT 'playlist_snapshots' AS table_name, ${column_profile} FROM playlist_snapshots)
    ON COLUMNS(* EXCLUDE table_name)
    UNION ALL
    UNPIVOT (SELECT 'stream_counts' AS table_name, ${column_profile} FROM stream_counts)
    ON COLUMNS(* EXCLUDE table_name)
)
SELECT table_name, name AS column_name, value.* FROM profiles
