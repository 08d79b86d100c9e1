WITH played AS (
    SELECT hour_of_day(played_at) AS hour, count(*) AS plays,
           to_hours(sum(exact_seconds(duration_s)))::DOUBLE AS hours,
           count(DISTINCT utc_date(played_at)) AS days,
           count_if(size(split_list(artist_ids)) > 1) AS collaborations,
           count_if(release_decade(release_date) < 2000) AS oldies
    FROM plays GROUP BY ALL
), repeated AS (
    SELECT hour_of_day(first_at) AS hour, count(*) AS songs_on_repeat FROM play_runs(3) GROUP BY ALL
), begun AS (
    SELECT hour_of_day(first_at) AS hour, count(*) AS sessions
    FROM listening_sessions(min_plays => 1) GROUP BY ALL
)
SELECT hour, plays, hours, days, collaborations, oldies,
       coalesce(songs_on_repeat, 0) AS songs_on_repeat, coalesce(sessions, 0) AS sessions
FROM played LEFT JOIN repeated USING (hour) LEFT JOIN begun USING (hour)
ORDER BY hour
