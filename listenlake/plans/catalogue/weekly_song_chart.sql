-- The top 20 songs of every week.
WITH chart AS (
    SELECT date_trunc('week', timezone('UTC', played_at))::DATE AS week,
           row_number() OVER (PARTITION BY week
                              ORDER BY count(*) DESC, track_name, artist_name)::INT AS rank,
           track_name, artist_name, count(*) AS plays, count(DISTINCT listener_id) AS listeners
    FROM plays
    WHERE track_name IS NOT NULL AND artist_name IS NOT NULL
    GROUP BY week, track_name, artist_name
    QUALIFY rank <= 20
)
SELECT this.*, max(other.rank) FILTER (other.week = this.week - 7) AS previous_rank,
       count(*) AS weeks_on_chart
FROM chart this JOIN chart other USING (track_name, artist_name)
WHERE other.week <= this.week
GROUP BY ALL
