-- How far each landed playlist version can be read.
SELECT v.*, coalesce(bool_or(is_final), false) AS complete, count(page_no) AS pages_read,
       coalesce(sum(len(items)), 0)::BIGINT AS items_read,
       coalesce(sum(len([e FOR e IN items IF e.item.id <> ''])), 0)::BIGINT AS valid_items
FROM (SELECT DISTINCT listener_id, playlist_id, snapshot_id FROM playlist_pages) v
LEFT JOIN (${pages_read}) p ON p.listener_id = v.listener_id AND p.playlist_id = v.playlist_id
                           AND p.snapshot_id IS NOT DISTINCT FROM v.snapshot_id
GROUP BY ALL
