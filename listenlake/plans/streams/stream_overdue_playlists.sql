-- Tries every time at which a page of a version landed: were all pages up to a final one there?
WITH pages AS (
    SELECT (listener_id, playlist_id, snapshot_id IS NULL, coalesce(snapshot_id, '')) AS version, *
    FROM playlist_pages WHERE status = 200
), due AS (
    SELECT listener_id, playlist_id, listed.snapshot_id, min(fetched_at) AS listed_at,
           make_timestamptz(epoch_us(listed_at) + 24 * 3600000000) AS deadline
    FROM (${listed_playlists}) listed
    LEFT JOIN playlist_snapshots synced USING (listener_id, playlist_id)
    WHERE owned AND listed.snapshot_id IS DISTINCT FROM synced.snapshot_id
    GROUP BY listener_id, playlist_id, listed.snapshot_id
), complete AS (
    SELECT tried.listener_id, tried.playlist_id, tried.snapshot_id, tried.fetched_at
    FROM pages tried
    JOIN pages closing ON closing.version = tried.version AND closing.fetched_at <= tried.fetched_at
    JOIN pages landed ON landed.version = tried.version AND landed.fetched_at <= tried.fetched_at
    WHERE coalesce(closing.next_url, '') = '' AND landed.page_no BETWEEN 0 AND closing.page_no
    GROUP BY 1, 2, 3, 4, closing.page_no
    HAVING count(DISTINCT landed.page_no) - 1 = closing.page_no
), timed AS (
    SELECT *,
           (SELECT min(fetched_at) FROM complete
            WHERE complete.listener_id = due.listener_id AND complete.playlist_id = due.playlist_id
              AND complete.snapshot_id IS NOT DISTINCT FROM due.snapshot_id) AS completed_at,
           greatest((SELECT max(fetched_at) FROM pages),
                    (SELECT max(fetched_at) FROM playlist_listings WHERE status = 200)) AS clock
    FROM due
)
SELECT listener_id, playlist_id, snapshot_id, listed_at, completed_at,
       CASE WHEN completed_at <= deadline THEN 'on_time' WHEN completed_at > deadline THEN 'late'
            WHEN clock > deadline THEN 'missing' ELSE 'waiting' END AS state
FROM timed
