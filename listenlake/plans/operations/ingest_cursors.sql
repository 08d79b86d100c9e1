-- Each known listener's latest stored play.
SELECT listener_id, max(played_at) AS last_played_at,
       floor(epoch_us(max(played_at))::DECIMAL(30, 0) * 0.001)::BIGINT AS after_ms
FROM (SELECT listener_id FROM plays UNION SELECT listener_id FROM recent_pages)
LEFT JOIN plays USING (listener_id)
GROUP BY listener_id
