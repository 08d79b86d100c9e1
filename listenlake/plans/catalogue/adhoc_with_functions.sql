-- What hourly_habits.sql asks, without the library's functions.
WITH played AS (
    SELECT hour(played_at AT TIME ZONE 'UTC')::INT AS hour, count(*) AS plays,
           sum(${duration_ms}) AS ms, count(DISTINCT (played_at AT TIME ZONE 'UTC')::DATE) AS days,
           count(*) FILTER (list_unique([id FOR id IN split(artist_ids, ',') IF id != '']) > 1)
               AS collaborations,
           count(*) FILTER (regexp_full_match(release_date, '[01]\d{3}(-\d\d){0,2}')
                            AND release_date NOT LIKE '0000%') AS oldies
    FROM plays GROUP BY 1
), repeated AS (
    SELECT hour(first_at AT TIME ZONE 'UTC')::INT AS hour, count(*) AS songs_on_repeat
    FROM (${play_runs}) runs WHERE runs.plays >= 3 GROUP BY 1
), begun AS (
    SELECT hour(first_at AT TIME ZONE 'UTC')::INT AS hour, count(*) AS sessions
    FROM (${listening_sessions}) found WHERE found.plays >= 1 GROUP BY 1
)
SELECT hour, plays, (${rounded_hours})::DOUBLE AS hours, days, collaborations, oldies,
       coalesce(songs_on_repeat, 0) AS songs_on_repeat, coalesce(sessions, 0) AS sessions
FROM played LEFT JOIN repeated USING (hour) LEFT JOIN begun USING (hour)
