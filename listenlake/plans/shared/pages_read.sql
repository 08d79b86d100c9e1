-- The pages of each playlist version that can be reached from page 0.
WITH latest AS (
    SELECT *, coalesce(next_url, '') = '' AS is_final
    FROM playlist_pages
    WHERE status = 200 AND page_no >= 0
    QUALIFY row_number() OVER (PARTITION BY listener_id, playlist_id, snapshot_id, page_no
                               ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT *
FROM latest
QUALIFY page_no = count(*) FILTER (NOT is_final) OVER (
    PARTITION BY listener_id, playlist_id, snapshot_id
    ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
