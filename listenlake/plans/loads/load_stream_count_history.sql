-- For each song and day, the first count in the latest response that has one.
WITH responses AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.items[*]') AS items
    FROM popularity_lookups WHERE status = 200 AND feed = 'audience'
), items AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM responses
), observed AS (
    SELECT request_key AS song_uuid, try_cast(json_extract_string(item, '$.date') AS DATE) AS day,
           try_cast(json_extract_string(item, '$.plots[0].value') AS BIGINT) AS stream_count,
           fetched_at, response_id, place
    FROM items
    WHERE regexp_full_match(json_extract_string(item, '$.date'), '\d{4}-\d\d-\d\d')
      AND json_type(item, '$.plots[0].value') IN ('BIGINT', 'UBIGINT')
)
SELECT song_uuid, day, stream_count, fetched_at
FROM observed
WHERE day >= DATE '0001-01-01' AND stream_count IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_uuid, day
                           ORDER BY fetched_at DESC, response_id DESC, place) = 1
