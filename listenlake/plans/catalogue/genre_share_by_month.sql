-- Each genre's share of the month's plays that have a genre.
WITH genres AS (
    SELECT *, date_trunc('month', timezone('UTC', played_at))::DATE AS month FROM (${play_genres})
), totals AS (
    SELECT month, count(DISTINCT (listener_id, played_at, track_id)) AS total
    FROM genres GROUP BY ALL
), shares AS (
    SELECT month, genre, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
           count(*) / max(total) AS share
    FROM genres JOIN totals USING (month) GROUP BY ALL
)
SELECT this.*, previous.share AS previous_share
FROM shares this
LEFT JOIN shares previous
    ON previous.genre = this.genre AND previous.month + INTERVAL 1 MONTH = this.month
