-- Skips by reasons and shuffle.
SELECT reason_start, reason_end, shuffle, count(*) AS skips,
       count(*) / sum(count(*)) OVER () AS share, count(DISTINCT listener_id) AS listeners,
       median(ms_played::DOUBLE) AS median_ms
FROM past_skips
GROUP BY reason_start, reason_end, shuffle
