-- Podcasts and audiobooks per listener.
WITH spoken AS (
    SELECT *, if(episode_uri IS NULL, 'audiobook', 'podcast') AS kind,
           if(episode_uri IS NULL, audiobook_title, episode_show_name) AS title,
           coalesce(episode_uri, audiobook_chapter_uri) AS item
    FROM (${export_records})
    WHERE played_at IS NOT NULL AND item IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id, kind, item, played_at
                               ORDER BY file_name, record_no) = 1
)
SELECT listener_id, kind, title, count(*) AS listens, count(DISTINCT item) AS items,
       coalesce(sum(ms_played), 0)::BIGINT AS ms_played, max(played_at) AS last_at
FROM spoken
GROUP BY listener_id, kind, title
