SELECT *, unnest(list_distinct([g FOR g IN string_split(artist_genres, ',') IF g <> ''])) AS genre
FROM plays
