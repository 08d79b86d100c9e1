SELECT feed, request_key, fetched_at,
       nullif(json_extract_string(parsed, '$.object.uuid'), '') AS uuid,
       CASE WHEN json_type(parsed, '$.items[0].plots[0].value') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(parsed, '$.items[0].plots[0].value') AS BIGINT)
       END AS first_value
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM popularity_lookups)
WHERE status = 200
QUALIFY row_number() OVER (PARTITION BY feed, request_key
                           ORDER BY fetched_at DESC, response_id DESC) = 1
