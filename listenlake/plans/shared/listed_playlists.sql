-- Every mention of a playlist in a successful listing; the last one has age 1.
SELECT listener_id, item.id AS playlist_id, item.name AS playlist_name, item.snapshot_id,
       item.owner.id IS NOT DISTINCT FROM profile_id AS owned, fetched_at,
       row_number() OVER (PARTITION BY listener_id, item.id
                          ORDER BY fetched_at DESC, response_id DESC, position DESC) AS age
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS position
      FROM playlist_listings WHERE status = 200)
WHERE item.id IS NOT NULL
